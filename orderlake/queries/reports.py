"""Business report jobs over the daily-loaded orders and the source snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import models, planning, reports
from orderlake.queries.common import raw_orders, staged
from orderlake.sources.tables import read_table


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return models.fct_orders(s["stg_orders"], s["stg_customers"], s["stg_products"])


def revenue_by_tier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_tier_month(_fact(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(_fact(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_summary(raw_orders(spark, data_dir))


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_category(_fact(spark, data_dir))


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_cover_days(raw_orders(spark, data_dir), read_table(spark, data_dir, "stock_levels"))


def warehouse_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_stock_summary(staged(spark, data_dir)["stg_inventory"])


def state_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_sales_rollup(_fact(spark, data_dir))


def discount_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_band_revenue(raw_orders(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning_daily(raw_orders(spark, data_dir))


def orphan_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_order_report(raw_orders(spark, data_dir), read_table(spark, data_dir, "customer_accounts"),
                                       read_table(spark, data_dir, "catalog_products"))


def price_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_mismatch_orders(raw_orders(spark, data_dir), staged(spark, data_dir)["stg_products"])


def amount_recompute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_recompute_audit(raw_orders(spark, data_dir))


def inactive_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_product_sales(raw_orders(spark, data_dir), read_table(spark, data_dir, "catalog_products"))


def customer_email_clash(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_email_clash(read_table(spark, data_dir, "customer_accounts"))


def approx_unique_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_unique_customers_daily(raw_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_order_value_quantiles(raw_orders(spark, data_dir))


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_orders(raw_orders(spark, data_dir))


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_order_profile(raw_orders(spark, data_dir))


def guest_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.guest_share_daily(raw_orders(spark, data_dir))


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_orders(raw_orders(spark, data_dir), staged(spark, data_dir)["stg_products"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first-time buyers of a month order again in later months, and what they spend."""
    return planning.cohort_retention(raw_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that belong to one person, going by shared email addresses."""
    return planning.customer_identity_groups(read_table(spark, data_dir, "customer_accounts"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit sales of each product in the next 28 days, with a backtest on the last 28."""
    return planning.demand_forecast(raw_orders(spark, data_dir))
