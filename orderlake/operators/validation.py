"""Whole-batch validation of delivered order files.

A delivery is rejected whole by the first failing check, in this order:

* ``empty``            - the file has no data lines;
* ``missing_columns``  - the header lacks one of the ten order columns (exact, case-sensitive);
* ``null_key``         - a line has a NULL order_id;
* ``duplicate_key``    - an order_id occurs twice, even on identical lines;
* ``bad_timestamp``    - a non-NULL order_date or updated_at is not an ISO date-time of a real date.

The load also rejects a file whose money or discount text is not a decimal
number, or that has other text where an id or a quantity belongs
(``bad_decimal``), see :func:`load_verdicts`.

All verdicts come from one distributed pass: lines are first combined per
(delivery, order_id) - map-side partial aggregation keeps the shuffle small -
and then per delivery.  No delivery is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import is_bad_decimal, is_bad_timestamp
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.csv_files import UNREADABLE, header_names

CHECKS = ("empty", "missing_columns", "null_key", "duplicate_key", "bad_timestamp")


def line_flags(feed: DataFrame) -> DataFrame:
    """Per line: delivery_id, order_id and whether its date or number text is unparsable."""
    bad_ts = is_bad_timestamp("order_date") | is_bad_timestamp("updated_at")
    bad_num = (is_bad_decimal("unit_price", 12, 2) | is_bad_decimal("total_amount", 12, 2)
               | is_bad_decimal("discount_pct", 5, 2))
    if UNREADABLE in feed.columns:
        bad_num = bad_num | F.col(UNREADABLE)
    return feed.select("delivery_id", "order_id", bad_ts.alias("bad_ts"), bad_num.alias("bad_num"))


def missing_columns(header_line) -> F.Column:
    """Order columns absent from a header line, in their required order."""
    required = F.array(*[F.lit(c) for c in ORDER_COLUMNS])
    return F.array_except(required, header_names(header_line))


def batch_verdicts(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """One verdict row per delivery.

    Columns: delivery_id, file_name, feed, delivered_at, row_count,
    distinct_orders, null_keys, missing, failed_check (NULL when every check passes), bad_decimal.
    """
    per_key = (line_flags(feed)
               .groupBy("delivery_id", "order_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max("bad_ts").alias("bad_ts"),
                    F.max("bad_num").alias("bad_num")))
    per_delivery = (per_key.groupBy("delivery_id")
                    .agg(F.sum("n").alias("row_count"),
                         F.count("order_id").alias("distinct_orders"),
                         F.sum(F.when(F.col("order_id").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
                         F.max(F.when(F.col("order_id").isNotNull(), F.col("n"))).alias("max_per_key"),
                         F.max("bad_ts").alias("bad_ts"),
                         F.max("bad_num").alias("bad_num")))
    v = (landing.select("delivery_id", "file_name", "feed", "delivered_at", "header_line")
         .join(per_delivery, "delivery_id", "left")
         .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
         .withColumn("distinct_orders", F.coalesce("distinct_orders", F.lit(0)).cast("bigint"))
         .withColumn("null_keys", F.coalesce("null_keys", F.lit(0)).cast("bigint"))
         .withColumn("missing", missing_columns(F.col("header_line"))))
    failed = (F.when(F.col("row_count") == 0, F.lit("empty"))
              .when(F.size("missing") > 0, F.lit("missing_columns"))
              .when(F.col("null_keys") > 0, F.lit("null_key"))
              .when(F.col("max_per_key") > 1, F.lit("duplicate_key"))
              .when(F.coalesce("bad_ts", F.lit(False)), F.lit("bad_timestamp")))
    return (v.withColumn("failed_check", failed).withColumn("bad_decimal", F.coalesce("bad_num", F.lit(False)))
            .drop("max_per_key", "bad_ts", "bad_num", "header_line"))


def load_verdicts(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """:func:`batch_verdicts` as the load applies them: text that is no decimal number fails a file too."""
    failed = F.coalesce("failed_check", F.when(F.col("bad_decimal"), F.lit("bad_decimal")))
    return batch_verdicts(landing, feed).withColumn("failed_check", failed).drop("bad_decimal")


def failure_message() -> F.Column:
    """Error text recorded in the ledger for a rejected delivery."""
    return F.concat(F.lit("Validation failed: "), F.col("failed_check"),
                    F.when(F.col("failed_check") == "missing_columns",
                           F.concat(F.lit(" "), F.array_join("missing", ", "))).otherwise(F.lit("")))
