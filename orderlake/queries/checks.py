"""Quality check jobs, the quality report and the gated refresh."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.bootstrap import replace_table
from orderlake.jobs.daily_load import DailyOrderLoad
from orderlake.jobs.refresh import GatedRefresh, QuarantineRefresh
from orderlake.jobs.scheduled import FAILURES, RunFailed, load_and_refresh
from orderlake.operators import quality
from orderlake.plans import models
from orderlake.plans.order_load import final_raw_orders, now_utc
from orderlake.queries.common import order_inputs, raw_orders, staged
from orderlake.sources.tables import read_table
from orderlake.warehouse import Warehouse


def _all_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = staged(spark, data_dir)
    s["fct_orders"] = models.fct_orders(s["stg_orders"], s["stg_customers"], s["stg_products"])
    return s


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_key_violations(_all_models(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(_all_models(spark, data_dir))


def check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    check = next(c for c in quality.CHECKS if c.kind == "accepted")
    return quality.violations(check, _all_models(spark, data_dir)["stg_orders"])


def check_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    check = next(c for c in quality.CHECKS if c.kind == "negative_amount")
    return quality.violations(check, _all_models(spark, data_dir)["fct_orders"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen checks on fully built models; the report is written, then a failure is raised.

    Returns the written report; the gate's failure is reported by the job
    (:class:`~orderlake.operators.quality.QualityGateFailed`) and handled here.
    """
    wh = Warehouse.fresh(spark, "quality_report")
    try:
        run_quality_gate(wh, _all_models(spark, data_dir))
    except quality.QualityGateFailed:
        pass
    return wh.read("gold", "quality_report")


def run_quality_gate(wh: Warehouse, built: dict[str, DataFrame]) -> DataFrame:
    """Write the quality report, then raise when any check failed."""
    wh.write("gold", "quality_report", quality.quality_report(built))
    report = wh.read("gold", "quality_report")
    failed = report.where("status = 'fail'").select("node").collect()
    if failed:
        raise quality.QualityGateFailed(f"{len(failed)} checks failed", report)
    return report


def load_raw_tables(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Raw orders from the daily load plus the three replaced source snapshots."""
    wh.write("raw", "orders", raw_orders(spark, data_dir))
    load_source_snapshots(spark, data_dir, wh)


def load_source_snapshots(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Replace the raw customers, products and inventory by their current snapshots."""
    stamp = now_utc()
    replace_table(wh, "raw", "customers", read_table(spark, data_dir, "customer_accounts"), stamp)
    replace_table(wh, "raw", "products", read_table(spark, data_dir, "catalog_products"), stamp)
    replace_table(wh, "raw", "inventory", read_table(spark, data_dir, "stock_levels"), stamp)


def scheduled_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything waiting and refresh the warehouse; one row per failed file, failed check and skipped model."""
    inputs = order_inputs(spark, data_dir)
    wh = Warehouse.fresh(spark, "scheduled_run", catalog=True)
    load_source_snapshots(spark, data_dir, wh)
    load = DailyOrderLoad(wh)
    load.seed_ledger(inputs.ledger)
    try:
        load_and_refresh(load, inputs.landing, inputs.feed)
    except RunFailed:
        pass  # the failures are stored
    return wh.read(*FAILURES)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine models behind the fourteen checks; one outcome row per node."""
    wh = Warehouse.fresh(spark, "gated_refresh", catalog=True)
    load_raw_tables(spark, data_dir, wh)
    try:
        return GatedRefresh(wh).run()
    except quality.QualityGateFailed as failure:
        return failure.report


#: Instant of the first of the two refreshes of :func:`quarantine_refresh`.
FIRST_REFRESH = datetime(2026, 5, 1, tzinfo=timezone.utc)


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh on the raw orders of May 1 and again on the final ones, bad rows set aside; return the daily sales."""
    inputs = order_inputs(spark, data_dir)
    wh = Warehouse.fresh(spark, "quarantine_refresh", catalog=True)
    load_source_snapshots(spark, data_dir, wh)
    for known in (inputs.delivered_before(FIRST_REFRESH), inputs):
        wh.write("raw", "orders", final_raw_orders(known))
        QuarantineRefresh(wh).run()
    return wh.read("gold", "mart_daily_sales")
