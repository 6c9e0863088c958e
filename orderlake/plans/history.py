"""What the daily load did to each order over time.

All of these follow from the applied lines (lines of loaded deliveries) in
processing order, so they are window functions partitioned by order_id; an
order has a handful of versions, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_iso_timestamp
from orderlake.functions.dates import utc_date
from orderlake.functions.text import clean_status
from orderlake.operators.validation import batch_verdicts
from orderlake.plans.order_load import ARRIVAL_ORDER, NAME_ORDER, applied_lines
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import OrderInputs


def order_status_history(inputs: OrderInputs) -> DataFrame:
    """Per order: number of applied versions, their cleaned statuses in order, first and last delivery."""
    lines = applied_lines(inputs)
    version = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], clean_status("status").alias("status"))
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sort_array(F.collect_list(version)).alias("v"),
                 F.min_by("delivery_id", F.struct(*ARRIVAL_ORDER)).alias("first_delivery_id"),
                 F.max_by("delivery_id", F.struct(*ARRIVAL_ORDER)).alias("last_delivery_id"))
            .select("order_id", "versions", F.col("v.status").alias("statuses"),
                    "first_delivery_id", "last_delivery_id"))


def stale_update_report(inputs: OrderInputs) -> DataFrame:
    """Applied lines that replaced a row whose updated_at was later than their own."""
    w = Window.partitionBy("order_id").orderBy(*ARRIVAL_ORDER)
    lines = (applied_lines(inputs)
             .withColumn("previous_delivery_id", F.lag("delivery_id").over(w))
             .withColumn("previous_updated_at", F.lag("updated_at").over(w)))
    return (lines.where(F.col("previous_updated_at") > F.col("updated_at"))
            .select("order_id", "delivery_id", "updated_at", "previous_delivery_id", "previous_updated_at"))


def backlog_by_name(inputs: OrderInputs) -> DataFrame:
    """Final raw orders when the backlog is walked in file-name order, flagged where arrival order differs.

    Both walks come out of one aggregation per order_id (two ``max_by``), so
    comparing them costs a single shuffle.  Lines are shuffled before they are
    combined: two candidates an order would make them twice as wide.
    """
    payload = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("delivery_id"))
    both = (applied_lines(inputs).repartition("order_id").groupBy("order_id")
            .agg(F.max_by(payload, F.struct(*NAME_ORDER)).alias("by_name"),
                 F.max_by(payload, F.struct(*ARRIVAL_ORDER)).alias("by_arrival")))
    differs = F.lit(False)
    for c in ORDER_COLUMNS + ("delivery_id",):
        differs = differs | ~F.col(f"by_name.{c}").eqNullSafe(F.col(f"by_arrival.{c}"))
    return both.select(*[F.col(f"by_name.{c}").alias(c) for c in ORDER_COLUMNS],
                       F.col("by_name.delivery_id").alias("delivery_id"),
                       differs.alias("differs_from_arrival"))


def late_arrival_report(inputs: OrderInputs) -> DataFrame:
    """How many days after its order day each order first arrives in a valid delivery.

    Each line is cut down to its days and arrival before it is shuffled, and an
    order's lines are compared only after that, so that tasks need little memory.
    """
    valid = (batch_verdicts(inputs.landing, inputs.feed).where(F.col("failed_check").isNull())
             .select("delivery_id", "delivered_at"))
    lines = (inputs.feed.join(F.broadcast(valid), "delivery_id")
             .select("order_id", *ARRIVAL_ORDER, F.to_date(parse_iso_timestamp("order_date")).alias("order_day")))
    precedes = F.lag(F.lit(True)).over(Window.partitionBy("order_id").orderBy(*ARRIVAL_ORDER))
    first = lines.withColumn("_precedes", precedes).where("_precedes is null")
    return (first.where(F.col("order_day").isNotNull())
            .groupBy(F.datediff(utc_date("delivered_at"), "order_day").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("orders")))
