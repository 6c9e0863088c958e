"""Runnable jobs over a data folder of input tables.

Every function here takes ``(spark, data_dir)`` - ``data_dir`` holds one
Parquet dataset per input table - and returns a DataFrame.  They are the
entry points a scheduler or a notebook calls; the logic lives in
``orderlake.plans``, ``orderlake.operators`` and ``orderlake.jobs``.
"""
