"""Turn raw documents into a mixed, tokenized training corpus.

Each stage takes the documents that the one before it kept.  :func:`run`
writes every stage's result as a Parquet table in the session's shared folder
and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.host_quality import drop_low_quality
from orderlake.llm.simhash_dedup import drop_near_duplicates
from orderlake.llm.source_mix import mixed_documents
from orderlake.llm.token_shards import read_documents, write_shards
from orderlake.session import fresh_folder, stored
from orderlake.sources.tables import read_table


def passing_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or come from a failing host."""
    return drop_low_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the corpus asks for."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards; the result says where in the corpus each document stands."""
    path = fresh_folder(spark, "corpus")
    write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, path).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", passing_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token shards", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
