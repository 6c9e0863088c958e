"""Relational sources and sinks over JDBC, configured from the session.

Connection settings come from Spark configuration
(``spark.orderlake.jdbc.url``, ``.user``, ``.password``, ``.driver``), never
from code.  Reads are split into ranges of a numeric key read in parallel:
Spark's JDBC partitioning sends keys below the lower bound (and NULL keys)
to the first range and keys above the upper bound to the last, so nothing is
lost or repeated at the edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.orderlake.jdbc."


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = CONF_PREFIX) -> "JdbcSettings":
        url = spark.conf.get(prefix + "url", None)
        if not url:
            raise ValueError(f"set {prefix}url to the database's JDBC URL")
        return cls(url=url, user=spark.conf.get(prefix + "user", None),
                   password=spark.conf.get(prefix + "password", None),
                   driver=spark.conf.get(prefix + "driver", None))

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def read_key_ranges(spark: SparkSession, settings: JdbcSettings, table: str, key: str,
                    num_partitions: int = 8) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel ranges of ``key``."""
    props = settings.properties()
    quoted = f'"{key}"'
    bounds = spark.read.jdbc(settings.url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(settings.url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    parts = max(1, min(num_partitions, hi - lo + 1))
    return spark.read.jdbc(settings.url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=parts, properties=props)


def replace_rows(df: DataFrame, settings: JdbcSettings, table: str, column_types: str | None = None,
                 batch_size: int = 1000) -> None:
    """Replace the table's rows, keeping its definition (TRUNCATE, then batched INSERTs)."""
    writer = (df.write.format("jdbc").mode("overwrite")
              .option("url", settings.url).option("dbtable", table)
              .option("truncate", "true").option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in settings.properties().items():
        writer = writer.option(k, v)
    writer.save()


def read_table(spark: SparkSession, settings: JdbcSettings, table: str) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", settings.url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for k, v in settings.properties().items():
        reader = reader.option(k, v)
    return reader.load()
