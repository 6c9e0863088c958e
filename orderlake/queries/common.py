"""Shared derivations of the input tables used by many jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import staging
from orderlake.plans.order_load import final_raw_orders, now_utc
from orderlake.sources.tables import OrderInputs, read_table


def order_inputs(spark: SparkSession, data_dir: str) -> OrderInputs:
    return OrderInputs.read(spark, data_dir)


def raw_orders(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Final raw orders of the daily load over every delivery (one row per order_id)."""
    return final_raw_orders(order_inputs(spark, data_dir), loaded_at)


def raw_customers(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return staging.stamp_loaded_at(read_table(spark, data_dir, "customer_accounts"), loaded_at or now_utc())


def raw_products(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return staging.stamp_loaded_at(read_table(spark, data_dir, "catalog_products"), loaded_at or now_utc())


def raw_inventory(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return staging.stamp_loaded_at(read_table(spark, data_dir, "stock_levels"), loaded_at or now_utc())


def staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four staging models over the input tables, one load instant for all."""
    stamp = now_utc()
    return {
        "stg_orders": staging.stg_orders(raw_orders(spark, data_dir, stamp)),
        "stg_customers": staging.stg_customers(raw_customers(spark, data_dir, stamp)),
        "stg_products": staging.stg_products(raw_products(spark, data_dir, stamp)),
        "stg_inventory": staging.stg_inventory(raw_inventory(spark, data_dir, stamp)),
    }
