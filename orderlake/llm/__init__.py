"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations; :mod:`orderlake.llm.queries` applies them to whole tables.
"""
