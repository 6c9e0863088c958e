"""Staging, dimension, fact and mart jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import incremental, models, staging
from orderlake.plans.order_load import final_raw_orders
from orderlake.queries.common import order_inputs, raw_customers, raw_inventory, raw_orders, raw_products, staged
from orderlake.warehouse import Warehouse

#: Deliveries before this instant make up the stored fact an incremental refresh starts from.
PRIOR_FACT_INSTANT = datetime(2026, 5, 1, tzinfo=timezone.utc)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_orders(raw_orders(spark, data_dir))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_customers(raw_customers(spark, data_dir))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_products(raw_products(spark, data_dir))


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_inventory(raw_inventory(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension as a gold table (replaced on each run) and read it back."""
    wh = Warehouse.fresh(spark, "dim_customers")
    wh.write("gold", "dim_customers", models.dim_customers(staging.stg_customers(raw_customers(spark, data_dir))))
    return wh.read("gold", "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension as a gold table (replaced on each run) and read it back."""
    wh = Warehouse.fresh(spark, "dim_products")
    wh.write("gold", "dim_products", models.dim_products(staging.stg_products(raw_products(spark, data_dir))))
    return wh.read("gold", "dim_products")


def order_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact in full, store it as a gold table and read it back."""
    s = staged(spark, data_dir)
    wh = Warehouse.fresh(spark, "order_fact_full")
    wh.write("gold", "fct_orders", models.fct_orders(s["stg_orders"], s["stg_customers"], s["stg_products"]))
    return wh.read("gold", "fct_orders")


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per category and customer state, stored as a gold table."""
    s = staged(spark, data_dir)
    fact = models.fct_orders(s["stg_orders"], s["stg_customers"], s["stg_products"])
    wh = Warehouse.fresh(spark, "daily_sales_mart")
    wh.write("gold", "mart_daily_sales", models.mart_daily_sales(fact))
    return wh.read("gold", "mart_daily_sales")


def inventory_health_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows classified OUT_OF_STOCK / LOW_STOCK / HEALTHY, stored as a gold table."""
    s = staged(spark, data_dir)
    wh = Warehouse.fresh(spark, "inventory_health_mart")
    wh.write("gold", "mart_inventory_health", models.mart_inventory_health(s["stg_inventory"], s["stg_products"]))
    return wh.read("gold", "mart_inventory_health")


def _prior_fact(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Store the fact as built from the deliveries before the prior-fact instant."""
    s = staged(spark, data_dir)
    prior_raw = final_raw_orders(order_inputs(spark, data_dir).delivered_before(PRIOR_FACT_INSTANT))
    wh.upsert_by_month(
        "gold", "fct_orders", incremental.full_refresh(prior_raw, s["stg_customers"], s["stg_products"]), replace=True)


def incremental_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback cutoff of the stored fact: newest update minus two days, floor 1900-01-01."""
    wh = Warehouse.fresh(spark, "incremental_cutoff")
    _prior_fact(spark, data_dir, wh)
    return incremental.cutoff_frame(wh.read("gold", "fct_orders"))


def order_fact_incremental(spark: SparkSession, data_dir: str, full_refresh: bool = False) -> DataFrame:
    """Refresh the stored fact from all raw orders: replace rows updated since the cutoff."""
    wh = Warehouse.fresh(spark, "order_fact_incremental")
    _prior_fact(spark, data_dir, wh)
    s = staged(spark, data_dir)
    raw = raw_orders(spark, data_dir)
    if full_refresh:
        changed = incremental.full_refresh(raw, s["stg_customers"], s["stg_products"])
    else:
        cutoff = incremental.cutoff_value(wh.read("gold", "fct_orders"))
        changed = incremental.changed_fact_rows(raw, s["stg_customers"], s["stg_products"], cutoff)
    wh.upsert_by_month("gold", "fct_orders", changed, replace=full_refresh)
    return wh.read("gold", "fct_orders")
