"""The daily order load as one set-based plan.

Operationally the load walks the delivered files one at a time in arrival
order (``delivered_at``, then ``delivery_id``): a file whose name is already
SUCCESS is skipped, a file failing validation is rejected whole, and every
line of an accepted file overwrites the row with its order_id (last arrival
wins, whatever ``updated_at`` says).

That walk has a closed form, which is what runs here, so a backlog of any
size is one Spark job instead of one job per file:

1. validation verdicts do not depend on the walk (:func:`load_verdicts`);
2. a delivery is *loaded* when it is valid, its name is not SUCCESS in the
   prior ledger, and it is the first valid delivery of its name - a window over
   the small delivery table, partitioned by file name;
3. the final row of an order is its line from the loaded delivery that comes
   last in processing order - a window keyed by order_id, so the shuffle is
   spread over order keys (a hot customer or product does not matter) and
   holds only the columns that are used.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_decimal, parse_iso_timestamp
from orderlake.operators.validation import load_verdicts, failure_message
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import OrderInputs

#: Processing orders a backlog can be walked in.
ARRIVAL_ORDER = ("delivered_at", "delivery_id")
NAME_ORDER = ("file_name", "delivered_at", "delivery_id")


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def parsed_order_columns(prefix: str = "") -> list[Column]:
    """The ten order columns parsed from order-file text into their raw types."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        c("order_id").cast("bigint").alias("order_id"),
        c("customer_id").cast("bigint").alias("customer_id"),
        c("product_id").cast("bigint").alias("product_id"),
        c("quantity").cast("int").alias("quantity"),
        parse_decimal(c("unit_price"), 12, 2).alias("unit_price"),
        parse_decimal(c("discount_pct"), 5, 2).alias("discount_pct"),
        parse_decimal(c("total_amount"), 12, 2).alias("total_amount"),
        c("status").alias("status"),
        parse_iso_timestamp(c("order_date")).alias("order_date"),
        parse_iso_timestamp(c("updated_at")).alias("updated_at"),
    ]


def delivery_outcomes(inputs: OrderInputs, verdicts: DataFrame | None = None) -> DataFrame:
    """One row per delivery with its validation verdict and outcome.

    ``outcome`` is ``loaded``, ``failed`` or ``skipped`` (name already SUCCESS
    in the prior ledger, or loaded by an earlier delivery of the same name).
    """
    verdicts = verdicts if verdicts is not None else load_verdicts(inputs.landing, inputs.feed)
    done = (inputs.ledger.where(F.col("status") == "SUCCESS")
            .select("file_name").distinct().withColumn("ledger_success", F.lit(True)))
    by_name = Window.partitionBy("file_name").orderBy(*ARRIVAL_ORDER)
    per_name = Window.partitionBy("file_name")
    v = (verdicts.join(done, "file_name", "left")
         .withColumn("ledger_success", F.coalesce("ledger_success", F.lit(False)))
         .withColumn("name_rank", F.row_number().over(by_name))
         .withColumn("first_valid_rank",
                     F.min(F.when(F.col("failed_check").isNull(), F.col("name_rank"))).over(per_name)))
    outcome = (F.when(F.col("ledger_success"), F.lit("skipped"))
               .when(F.col("name_rank") > F.col("first_valid_rank"), F.lit("skipped"))
               .when(F.col("failed_check").isNotNull(), F.lit("failed"))
               .otherwise(F.lit("loaded")))
    return v.withColumn("outcome", outcome)


def applied_lines(inputs: OrderInputs, outcomes: DataFrame | None = None) -> DataFrame:
    """Parsed lines of the loaded deliveries, with the keys of their processing order.

    Deliveries are few beside their lines, so they are sent to the lines: a join
    planned without that knowledge would shuffle the text of every line first.
    """
    outcomes = outcomes if outcomes is not None else delivery_outcomes(inputs)
    loaded = outcomes.where(F.col("outcome") == "loaded").select("delivery_id", "file_name", "delivered_at")
    return (inputs.feed.join(F.broadcast(loaded), "delivery_id", "inner")
            .select(*parsed_order_columns(), "delivery_id", "file_name", "delivered_at"))


def latest_versions(lines: DataFrame, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Upsert semantics over many batches: per order_id, the line applied last in ``order``.

    An order has few versions, so combining them before the shuffle would sort
    all lines to save little; the last line is the one that no other follows.
    """
    follows = F.lead(F.lit(True)).over(Window.partitionBy("order_id").orderBy(*order))
    return lines.withColumn("_follows", follows).where("_follows is null").select(*ORDER_COLUMNS, "delivery_id")


def final_raw_orders(inputs: OrderInputs, loaded_at: datetime | None = None,
                     order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The raw orders table after every delivery is processed (one row per order_id).

    Columns: the ten parsed order columns, ``delivery_id`` of the last writer and
    ``loaded_at``.  Processing order only changes which line wins, never which
    deliveries load: a name's deliveries keep their arrival order in both walks.
    """
    stamp = loaded_at or now_utc()
    return (latest_versions(applied_lines(inputs), order)
            .withColumn("loaded_at", F.lit(stamp).cast("timestamp")))


def final_ledger(inputs: OrderInputs, clock: datetime | None = None,
                 outcomes: DataFrame | None = None) -> DataFrame:
    """The ingestion ledger after the load: one row per file name in the prior ledger or landing.

    A name that loaded is SUCCESS with the line count of its loaded delivery; a
    processed name that never loaded is FAILED with the last error and its prior
    row_count; names that were not processed keep their prior row.
    """
    stamp = F.lit(clock or now_utc()).cast("timestamp")
    outcomes = outcomes if outcomes is not None else delivery_outcomes(inputs)
    failed = F.col("outcome") == "failed"
    processed = (outcomes.where(F.col("outcome") != "skipped")
                 .groupBy("file_name")
                 .agg(F.max(F.when(F.col("outcome") == "loaded", F.col("row_count"))).alias("loaded_rows"),
                      F.max(F.when(F.col("outcome") == "loaded", F.lit(1))).alias("loaded"),
                      F.max_by(F.when(failed, failure_message()),
                               F.when(failed, F.struct(*ARRIVAL_ORDER))).alias("last_error")))
    prior = inputs.ledger.select("file_name", "source_name", "status", "started_at", "completed_at",
                                 "row_count", "error_message")
    joined = processed.join(prior.select("file_name", F.col("row_count").alias("prior_rows")), "file_name", "left")
    succeeded = F.col("loaded") == 1
    updated = joined.select(
        "file_name",
        F.lit("orders").alias("source_name"),
        F.when(succeeded, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        stamp.alias("started_at"),
        stamp.alias("completed_at"),
        F.when(succeeded, F.col("loaded_rows")).otherwise(F.col("prior_rows")).cast("bigint").alias("row_count"),
        F.when(succeeded, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("error_message"),
    )
    untouched = prior.join(processed.select("file_name"), "file_name", "left_anti")
    return untouched.unionByName(updated)
