"""Daily order load jobs and the reports over deliveries and the ledger."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.daily_load import DailyOrderLoad, LoadFailed
from orderlake.operators.keys import continue_keys
from orderlake.plans import batches, history, planning
from orderlake.plans.order_load import final_raw_orders
from orderlake.queries.common import order_inputs, raw_orders
from orderlake.schemas import ORDER_COLUMNS
from orderlake.streaming.order_stream import OrderFileLoader
from orderlake.warehouse import Warehouse

#: Audit instant of the as-of reconstruction.
AS_OF_INSTANT = datetime(2026, 4, 1, tzinfo=timezone.utc)

RAW_COLUMNS = ORDER_COLUMNS + ("delivery_id",)


def daily_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery into a fresh raw orders table, keeping the ledger; return the table."""
    inputs = order_inputs(spark, data_dir)
    job = DailyOrderLoad(Warehouse.fresh(spark, "daily_order_load"))
    job.seed_ledger(inputs.ledger)
    job.run(inputs.landing, inputs.feed)
    return job.raw_orders()


def daily_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after the daily load processed every delivery, starting from the given ledger."""
    inputs = order_inputs(spark, data_dir)
    job = DailyOrderLoad(Warehouse.fresh(spark, "daily_load_ledger"))
    job.seed_ledger(inputs.ledger)
    try:
        job.run(inputs.landing, inputs.feed, raise_on_failure=True)
    except LoadFailed:
        pass  # the ledger names every rejected file
    return job.ledger()


def order_changes_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the order change log into a snapshot, in two steps, the second after further deliveries."""
    inputs = order_inputs(spark, data_dir)
    loader = OrderFileLoader(Warehouse.fresh(spark, "order_changes"))
    loader.seed_ledger(inputs.ledger)
    for files in (inputs.landing.where(F.col("delivered_at") < AS_OF_INSTANT), inputs.landing):
        loader.load_deliveries(files, inputs.feed.join(files, "delivery_id", "left_semi"))
        loader.log.fold()
    return loader.log.snapshot().select(*RAW_COLUMNS, "rows_folded")


def missing_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days of each store feed without a loaded order file."""
    return planning.missing_order_days(order_inputs(spark, data_dir))


def raw_orders_as_of(spark: SparkSession, data_dir: str, instant: datetime = AS_OF_INSTANT) -> DataFrame:
    """Raw orders as they stood at ``instant``: only deliveries that arrived before it applied."""
    return final_raw_orders(order_inputs(spark, data_dir).delivered_before(instant)).select(*RAW_COLUMNS)


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = order_inputs(spark, data_dir)
    return batches.validation_report(inputs.landing, inputs.feed)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = order_inputs(spark, data_dir)
    return batches.batch_row_counts(inputs.landing, inputs.feed)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = order_inputs(spark, data_dir)
    return batches.pending_files(inputs.landing, inputs.ledger)


def next_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.next_landing_file(order_inputs(spark, data_dir).landing)


def parse_batch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.parse_batch_timestamps(order_inputs(spark, data_dir).feed)


def replayed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = order_inputs(spark, data_dir)
    return batches.replayed_file_report(inputs.landing, inputs.feed)


def feed_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.feed_volume_daily(order_inputs(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_status_history(order_inputs(spark, data_dir))


def stale_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stale_update_report(order_inputs(spark, data_dir))


def landing_backlog_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.backlog_by_name(order_inputs(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_arrival_report(order_inputs(spark, data_dir))


def continue_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys after the highest raw order_id for every feed line that arrived without one."""
    inputs = order_inputs(spark, data_dir)
    keyless = inputs.feed.where(F.col("order_id").isNull()).select("delivery_id", "customer_id", "product_id")
    numbered = continue_keys(raw_orders(spark, data_dir).select("order_id"), keyless, "delivery_id",
                             "new_order_id", Warehouse.fresh(spark, "continue_order_keys"))
    return numbered.select("new_order_id", "delivery_id", "customer_id", "product_id")
