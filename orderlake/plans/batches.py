"""Reports over delivered order files and the lines they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import is_bad_timestamp, parse_iso_timestamp
from orderlake.functions.dates import utc_date
from orderlake.operators.validation import batch_verdicts
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import OrderInputs

ORDER_FILE_PATTERN = r"^orders_.*\.csv$"


def validation_report(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """One verdict per delivery: row_count, the first failed check and the missing header names."""
    return batch_verdicts(landing, feed).select("delivery_id", "file_name", "row_count", "failed_check", "missing")


def batch_row_counts(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Lines, distinct non-NULL order ids and NULL-key lines per delivery (0 for header-only files)."""
    return batch_verdicts(landing, feed).select("delivery_id", "row_count", "distinct_orders", "null_keys")


def pending_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries whose name is not SUCCESS in the ledger, with the name's ledger status."""
    status = ledger.select("file_name", F.col("status").alias("ledger_status"))
    return (landing.join(status, "file_name", "left")
            .where(F.col("ledger_status").isNull() | (F.col("ledger_status") != "SUCCESS"))
            .select("delivery_id", "file_name", "delivered_at", "ledger_status"))


def next_landing_file(landing: DataFrame) -> DataFrame:
    """The delivery a scheduled run takes: smallest matching name, newest copy of it.

    A distributed top-1; raises when no file matches, like a run that finds
    an empty landing zone.
    """
    picked = (landing.where(F.col("file_name").rlike(ORDER_FILE_PATTERN))
              .orderBy(F.col("file_name").asc(), F.col("delivered_at").desc(), F.col("delivery_id").desc())
              .select("delivery_id", "file_name")
              .limit(1))
    if picked.isEmpty():
        raise FileNotFoundError("no order file matching orders_*.csv in the landing zone")
    return picked


def parse_batch_timestamps(feed: DataFrame) -> DataFrame:
    """Parsed order_date and updated_at of the lines of deliveries whose date texts all parse."""
    bad = (feed.select("delivery_id", (is_bad_timestamp("order_date") | is_bad_timestamp("updated_at")).alias("bad"))
           .where("bad").select("delivery_id").distinct())
    return (feed.join(bad, "delivery_id", "left_anti")
            .select("delivery_id", "order_id",
                    parse_iso_timestamp("order_date").alias("order_date"),
                    parse_iso_timestamp("updated_at").alias("updated_at")))


def delivery_sequence(landing: DataFrame) -> DataFrame:
    """Deliveries with their rank among the deliveries of the same name and the preceding one."""
    by_name = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    return (landing.select("delivery_id", "file_name", "feed", "delivered_at")
            .withColumn("name_rank", F.row_number().over(by_name))
            .withColumn("previous_delivery_id", F.lag("delivery_id").over(by_name)))


def replayed_file_report(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Re-deliveries of a name and whether each repeats the preceding copy's lines exactly.

    Multiset equality without hashing: lines are counted per distinct content
    in each delivery, the two copies are inner-joined on content with
    null-safe equality, and the copies are equal when every distinct line of
    both matches with the same count.  Only the lines of re-sent names are
    compared, a small part of all.
    """
    seq = delivery_sequence(landing).where(F.col("name_rank") > 1)
    pairs = seq.select("delivery_id", "previous_delivery_id")
    compared = pairs.select("delivery_id").union(pairs.select("previous_delivery_id")).distinct()
    content = feed.join(F.broadcast(compared), "delivery_id", "left_semi").groupBy("delivery_id", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    distinct_lines = content.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("kinds"),
                                                        F.sum("n").alias("lines"))
    this = pairs.join(content, "delivery_id")
    prev = (pairs.join(content.withColumnRenamed("delivery_id", "previous_delivery_id"), "previous_delivery_id")
            .select("delivery_id", *[F.col(c).alias(f"p_{c}") for c in ORDER_COLUMNS], F.col("n").alias("p_n")))
    cond = [this["delivery_id"] == prev["delivery_id"]] + [this[c].eqNullSafe(prev[f"p_{c}"]) for c in ORDER_COLUMNS]
    matched = (this.join(prev, cond, "inner").where(this["n"] == prev["p_n"])
               .groupBy(this["delivery_id"]).agg(F.count(F.lit(1)).alias("matched")))
    kinds = distinct_lines.select("delivery_id", F.col("kinds").alias("this_kinds"), "lines")
    prev_kinds = distinct_lines.select(F.col("delivery_id").alias("previous_delivery_id"),
                                       F.col("kinds").alias("prev_kinds"))
    return (seq.join(kinds, "delivery_id", "left").join(prev_kinds, "previous_delivery_id", "left")
            .join(matched, "delivery_id", "left")
            .select("delivery_id", "file_name", "previous_delivery_id",
                    ((F.coalesce("this_kinds", F.lit(0)) == F.coalesce("prev_kinds", F.lit(0)))
                     & (F.coalesce("matched", F.lit(0)) == F.coalesce("this_kinds", F.lit(0)))).alias("same_content"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def feed_volume_daily(inputs: OrderInputs) -> DataFrame:
    """Per feed and UTC arrival day: deliveries, lines, rejected files and re-sent names."""
    verdicts = batch_verdicts(inputs.landing, inputs.feed).select("delivery_id", "row_count", "failed_check")
    seq = delivery_sequence(inputs.landing)
    return (seq.join(verdicts, "delivery_id")
            .groupBy("feed", utc_date("delivered_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum("row_count").cast("bigint").alias("lines"),
                 F.count_if(F.col("failed_check").isNotNull()).alias("rejected"),
                 F.count_if(F.col("name_rank") > 1).alias("resent")))
