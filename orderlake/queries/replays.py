"""Replays of the daily cycle over the whole delivery span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.replay import FactReplay, incremental_vs_full, replayed_fact
from orderlake.queries.common import order_inputs, raw_orders, staged
from orderlake.session import fresh_folder


def _replay(spark: SparkSession, data_dir: str, purpose: str):
    folder = fresh_folder(spark, purpose)
    state = FactReplay(spark, folder).run(order_inputs(spark, data_dir))
    versions = spark.read.parquet(f"{folder}/versions")
    return state, versions


def daily_fact_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact after loading each day's files and refreshing incrementally, day by day."""
    state, versions = _replay(spark, data_dir, "daily_fact_replay")
    s = staged(spark, data_dir)
    return replayed_fact(state, versions, s["stg_customers"], s["stg_products"])


def full_vs_incremental_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose day-by-day incremental fact differs from a full rebuild on the final raw orders."""
    state, versions = _replay(spark, data_dir, "full_vs_incremental_diff")
    return incremental_vs_full(state, versions, raw_orders(spark, data_dir))
