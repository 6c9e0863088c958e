"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (decontamination, host_quality, lexical_search, repeated_text, secret_scan, simhash_dedup, source_mix,
                           token_alignment, token_counts, token_shards, vector_search, warc)
from orderlake.session import fresh_folder, stored
from orderlake.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer, directly or over others."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    plan = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return plan.withColumn("_row", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    counted = host_quality.rule_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *host_quality.COUNTS, "base_failed")
    counted = stored(counted, "quality")
    return host_quality.judged(counted, host_quality.host_verdicts(counted))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontamination.contaminated_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json")).drop("text")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(docs).select("doc_id", "secrets.*")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report what the archives hold."""
    path = fresh_folder(spark, "archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    pages = warc.read_pages(spark, path, payloads=False)
    return pages.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and report each document's place and checksum from the files."""
    path = fresh_folder(spark, "shards")
    token_shards.write_shards(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_shards.read_documents(spark, path).withColumnRenamed("id", "doc_id")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left after passages of earlier documents are removed."""
    rows = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.highest_inner_products(vectors, F.col("vec_id") % 100 == 0)


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of every benchmark item best."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_alignment_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
