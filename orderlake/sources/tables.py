"""Input tables as delivered: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Tables of the retail order flow, as the loaders receive them.
INPUT_TABLES = (
    "landing_files", "order_feed", "customer_accounts", "catalog_products", "stock_levels",
    "load_ledger",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class OrderInputs:
    """The three inputs of the daily order load."""

    landing: DataFrame
    feed: DataFrame
    ledger: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderInputs":
        return cls(
            landing=read_table(spark, data_dir, "landing_files"),
            feed=read_table(spark, data_dir, "order_feed"),
            ledger=read_table(spark, data_dir, "load_ledger"),
        )

    def delivered_before(self, instant) -> "OrderInputs":
        """The same inputs restricted to deliveries that arrived before ``instant``."""
        from pyspark.sql import functions as F

        landing = self.landing.where(F.col("delivered_at") < F.lit(instant))
        feed = self.feed.join(F.broadcast(landing.select("delivery_id")), "delivery_id", "left_semi")
        return OrderInputs(landing=landing, feed=feed, ledger=self.ledger)
