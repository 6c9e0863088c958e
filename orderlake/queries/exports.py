"""Export and upsert jobs over the raw orders table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.upsert import upsert
from orderlake.operators.validation import batch_verdicts
from orderlake.plans.order_load import final_raw_orders, parsed_order_columns
from orderlake.queries.common import order_inputs, raw_orders
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import fresh_folder
from orderlake.sinks.files import write_csv_per_value, write_json_array
from orderlake.sources.csv_files import ORDER_FILE_COLUMNS, parse_by_header, records, text_lines
from orderlake.sources.tables import OrderInputs, read_table
from orderlake.warehouse import Warehouse


def export_daily_files(raw: DataFrame, out_dir: str) -> list[str]:
    """Write raw orders as one header CSV per order day, ``orders_YYYY-MM-DD.csv``.

    Orders without an order_date go to ``orders_unknown.csv``.
    """
    day = F.coalesce(F.date_format("order_date", "yyyy-MM-dd"), F.lit("unknown"))
    return write_csv_per_value(raw.select(*ORDER_COLUMNS, day.alias("file_day")), "file_day", out_dir,
                               "orders_{}.csv")


def export_products_json(products: DataFrame, target: str) -> str:
    """The product catalog as one JSON array of records (price digits kept as written)."""
    return write_json_array(products.select("product_id", "product_name", "category", "active", "price"),
                            target, number_text={"price": "price"})


def export_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw orders per order day (and the catalog as JSON); one row per file with its line count."""
    out = fresh_folder(spark, "export_daily_batches")
    written = export_daily_files(raw_orders(spark, data_dir), out)
    export_products_json(read_table(spark, data_dir, "catalog_products"), f"{out}/products.json")
    if not written:
        return spark.createDataFrame([], "file_name string, row_count bigint")
    # Counting needs no field of a line, so the text isn't stored once more for it.
    return (parse_by_header(records(text_lines(spark, written)), ORDER_FILE_COLUMNS)
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")))


#: Deliveries from this instant on are candidates for the one batch that is upserted.
UPSERT_INSTANT = datetime(2026, 5, 1, tzinfo=timezone.utc)


def upsert_orders(spark: SparkSession, data_dir: str, instant: datetime = UPSERT_INSTANT) -> DataFrame:
    """Upsert the largest valid delivery since ``instant`` into raw orders as they stood then."""
    return upsert_largest_delivery(Warehouse.fresh(spark, "upsert_orders"), order_inputs(spark, data_dir), instant)


def upsert_largest_delivery(wh: Warehouse, inputs: OrderInputs, instant: datetime) -> DataFrame:
    """Raw orders as of ``instant`` with one later delivery upserted.

    The delivery is the one with the most lines among those that pass
    validation, the smallest id if several have as many.  Its lines are staged
    once, so validation and merge see the same rows; they win in every column.
    The merge writes a new table version, and a failed write leaves the old one.
    """
    wh.write("raw", "orders", final_raw_orders(inputs.delivered_before(instant)).select(*ORDER_COLUMNS))
    later = inputs.landing.where(F.col("delivered_at") >= F.lit(instant))
    valid = batch_verdicts(later, inputs.feed.join(later.select("delivery_id"), "delivery_id", "left_semi")).where(
        "failed_check is null")
    largest = valid.orderBy(F.col("row_count").desc(), "delivery_id").select("delivery_id").limit(1)
    wh.write("staging", "order_batch", inputs.feed.join(largest, "delivery_id", "left_semi").select(*parsed_order_columns()))
    wh.write("raw", "orders", upsert(wh.read("raw", "orders"), wh.read("staging", "order_batch")))
    return wh.read("raw", "orders")
