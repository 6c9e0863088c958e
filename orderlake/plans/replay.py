"""Day-by-day replay of the daily cycle: load the day's files, then refresh the fact incrementally.

The refresh of day d reads the fact left by day d-1 (its newest updated_at
gives the cutoff) and replaces every order whose *current* raw row is
updated at or after the cutoff.  Customers and products are fixed inputs, so
a fact row is a function of the raw row it was derived from.  Two logs hold
the raw orders and the fact between days, and both grow by a day's changes
only, never by all orders:

* ``versions`` - each order's raw row after a day that changed it;
* ``fact``     - per day, the orders that the refresh replaced, with the day and the
  delivery of the raw row taken (``fact_day``, ``delivery_id``) and its updated_at (``fact_u``).

An order's fact row is its last entry.  While the cutoff doesn't fall, only the
day's own changes can enter the fact: rows of other orders at or after the cutoff
entered it before.  If replaced rows take the newest updated_at back, the cutoff
falls, and the current rows of all orders are looked at again.  A stopped replay
resumes at the first day without a committed entry.  The fact rows themselves
are materialised once at the end.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import ntz_literal, utc_date
from orderlake.plans.incremental import FLOOR
from orderlake.plans.models import fct_orders
from orderlake.plans.order_load import ARRIVAL_ORDER, applied_lines
from orderlake.plans.staging import stg_orders
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import shuffles_deleted, stored
from orderlake.sources.tables import OrderInputs

LOOKBACK = timedelta(days=2)
#: Tasks, and so files, that write the versions of one day at most.
FILES_PER_DAY = 4
_ENTRY = "order_id bigint, fact_day date, delivery_id bigint, fact_u timestamp_ntz, day date"


def daily_versions(inputs: OrderInputs) -> DataFrame:
    """Per order and UTC load day: the raw row after that day's loads, the rows of a day in few tasks."""
    lines = applied_lines(inputs).withColumn("day", utc_date("delivered_at")).withColumn(
        "part", F.pmod(F.hash("order_id"), F.lit(FILES_PER_DAY)))
    follows = F.lead(F.lit(True)).over(Window.partitionBy("day", "part", "order_id").orderBy(*ARRIVAL_ORDER))
    return (lines.repartition("day", "part").withColumn("_follows", follows).where("_follows is null")
            .select(*ORDER_COLUMNS, "delivery_id", "day"))


class FactReplay:
    """Runs the replay, persisting the changes of each day under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _committed(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))

    def entry_path(self, day: date) -> str:
        return f"{self.folder}/fact/day={day.isoformat()}"

    def _entries(self, days: list[date]) -> DataFrame:
        """What the refreshes of ``days`` replaced."""
        return self.spark.read.schema(_ENTRY).option("basePath", f"{self.folder}/fact").parquet(*map(self.entry_path, days))

    def run(self, inputs: OrderInputs) -> DataFrame:
        """Replay every UTC day from the first to the last delivery.

        Returns a row per order in the final fact: ``order_id``, ``fact_day``, ``delivery_id`` and ``in_fact``.
        """
        versions_path = f"{self.folder}/versions"
        if not self._committed(versions_path):
            # partitioned by day, so each day's step reads only that day's folder
            with shuffles_deleted(self.spark):
                daily_versions(inputs).write.mode("overwrite").partitionBy("day").parquet(versions_path)
        versions = self.spark.read.parquet(versions_path)
        span = inputs.landing.agg(F.min(utc_date("delivered_at")).alias("a"),
                                  F.max(utc_date("delivered_at")).alias("b")).first()
        if span["a"] is None:
            raise ValueError("no deliveries to replay")
        days = [span["a"] + timedelta(days=n) for n in range((span["b"] - span["a"]).days + 1)]
        done = next((n for n, day in enumerate(days) if not self._committed(self.entry_path(day))), len(days))
        newest_of: dict[date, datetime] = {}  # newest updated_at among the entries of a day
        newest, previous_cutoff = None, FLOOR
        if 0 < done < len(days):
            newest_of = dict(self._entries(days[:done]).where("fact_u is not null").groupBy("day").agg(F.max("fact_u")).collect())
            newest, previous_cutoff = self._newest(days[:done]), None
        for n, day in enumerate(days[done:], done):
            cutoff = (newest - LOOKBACK) if newest is not None else FLOOR
            taken = versions.where(F.col("day") == F.lit(day))
            if n > 0:
                if previous_cutoff is None or cutoff < previous_cutoff:
                    taken = self._current(versions.where(F.col("day") <= F.lit(day)))
                taken = taken.where(F.col("updated_at") >= ntz_literal(cutoff))
            previous_cutoff = cutoff
            observed = Observation(f"fact_{day.isoformat()}")
            (taken.select("order_id", F.col("day").alias("fact_day"), "delivery_id", F.col("updated_at").alias("fact_u"))
             .observe(observed, F.max("fact_u").alias("newest")).write.mode("overwrite").parquet(self.entry_path(day)))
            top = observed.get.get("newest")
            if top is None:
                continue
            newest_of[day] = top
            if newest is None or top >= newest:
                newest = top
            else:  # the newest row may have been replaced; rows newer than today's are among these days' entries
                first = min(d for d, u in newest_of.items() if u > top)
                newest = self._newest(days[days.index(first):n + 1])
        return self._entries(days).groupBy("order_id").agg(
            F.max("fact_day").alias("fact_day"), F.max_by("delivery_id", "fact_day").alias("delivery_id"),
        ).withColumn("in_fact", F.lit(True))

    @staticmethod
    def _current(versions: DataFrame) -> DataFrame:
        """The last of each order's versions."""
        return versions.groupBy("order_id").agg(F.max("day").alias("day"), F.max_by("delivery_id", "day").alias("delivery_id"),
                                                F.max_by("updated_at", "day").alias("updated_at"))

    def _newest(self, days: list[date]) -> datetime | None:
        """Newest updated_at of the fact rows whose orders were replaced on one of ``days``, the last ones so far."""
        last = self._entries(days).groupBy("order_id").agg(F.max_by("fact_u", "day").alias("u"))
        return last.agg(F.max("u")).first()[0]


def replayed_fact(state: DataFrame, versions: DataFrame, stg_customers: DataFrame,
                  stg_products: DataFrame) -> DataFrame:
    """The fact rows the replay ends with, materialised from the fact pointers."""
    raw = (state.where("in_fact").select("order_id", F.col("fact_day").alias("day"))
           .join(versions, ["order_id", "day"])
           .select(*ORDER_COLUMNS).withColumn("loaded_at", F.lit(None).cast("timestamp")))
    return fct_orders(stg_orders(raw), stg_customers, stg_products)


FACT_KEY_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price", "discount_pct", "total_amount",
                    "order_status", "order_date", "updated_at")


def incremental_vs_full(state: DataFrame, versions: DataFrame, final_raw: DataFrame) -> DataFrame:
    """Orders whose replayed fact rows differ from a full rebuild on ``final_raw``, the raw orders after the last day.

    Fact rows are a function of the raw row, so two orders' row multisets are
    equal exactly when the raw rows agree on the columns the fact keeps
    (status compared after cleaning); fan-out affects both sides alike.  A
    delivery has one line per order, so where both sides have the line of the same
    delivery, they are equal.  Only for the other orders are the rows looked up; they
    are stored first, so that few of them are sent to the versions and not the versions to them.
    """
    taken = state.where("in_fact").select("order_id", F.col("delivery_id").alias("i_delivery"))
    last = final_raw.select("order_id", F.col("delivery_id").alias("f_delivery"))
    unlike = stored(taken.join(last, "order_id", "full_outer")
                    .where(~F.col("i_delivery").eqNullSafe(F.col("f_delivery"))), "unlike_orders")
    in_i, in_f = (F.coalesce(F.col("delivery_id") == F.col(side), F.lit(False)) for side in ("i_delivery", "f_delivery"))
    rows = (versions.withColumn("order_status", F.lower(F.trim("status")))
            .select("order_id", "delivery_id", "updated_at", F.struct(*FACT_KEY_COLUMNS).alias("row"))
            .join(unlike, "order_id").where(in_i | in_f))
    return (rows.groupBy("order_id")
            .agg(F.max(in_i).alias("in_incremental"), F.max(in_f).alias("in_full"),
                 F.max(F.when(in_i, F.col("updated_at"))).alias("updated_at_incremental"),
                 F.max(F.when(in_f, F.col("updated_at"))).alias("updated_at_full"),
                 F.size(F.collect_set("row")).alias("different"))
            .where("different > 1 or not (in_incremental and in_full)").drop("different"))
