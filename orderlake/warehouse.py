"""Warehouse tables stored as versioned Parquet folders.

Parquet has no in-place UPDATE or MERGE, and overwriting a path that a job
is reading destroys its input.  So every write of a table goes to a new
version folder; a version counts only once Spark's commit marker
(``_SUCCESS``) is in it, and readers always take the newest committed
version.  A write that dies half way leaves an uncommitted folder that is
ignored, so a retried job sees the table as it was.  Optionally each table is
also registered in the session catalog (``<namespace><layer>.<name>``) and
repointed at its newest version, and staging views are published as SQL views
that resolve the current raw tables on every query.

A table that changes by key can be kept by month instead
(:meth:`Warehouse.upsert_by_month`): its versions only list where each month's
rows are, so a new version writes the months with changed rows and takes over
all others as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import fresh_folder, stored

_COMMIT_MARKER = "_SUCCESS"
#: End of the names of versions that list months.
_BY_MONTH = "-months"
#: Tasks, and so files, that write one month of a table at most.
FILES_PER_MONTH = 32


class Warehouse:
    """Raw, staging and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()
        self._written: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, catalog: bool = False) -> "Warehouse":
        """A new empty warehouse under the session's checkpoint folder."""
        root = fresh_folder(spark, purpose)
        namespace = f"ol_{uuid.uuid4().hex[:8]}_" if catalog else None
        return cls(spark, root, namespace)

    # -- file-system helpers (metadata only; data never passes the driver) -------------------
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._hconf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def committed_versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        base = self.table_dir(layer, name)
        if not self._exists(base):
            return []
        fs = self._fs(base)
        names = sorted(s.getPath().getName() for s in fs.listStatus(self._path(base)) if s.isDirectory())
        return [f"{base}/{v}" for v in names
                if v.startswith("v") and fs.exists(self._path(f"{base}/{v}/{_COMMIT_MARKER}"))]

    def current_version(self, layer: str, name: str) -> str | None:
        versions = self.committed_versions(layer, name)
        return versions[-1] if versions else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    # -- reads and writes ----------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        months = self._months(version)
        return self.spark.read.parquet(*([version] if months is None else months.values()))

    def _months(self, version: str | None) -> dict[str, str] | None:
        """Folder of each month's rows; None for a version that holds the rows itself."""
        if version is None or not version.endswith(_BY_MONTH):
            return None
        return dict(sorted(map(tuple, self.spark.read.parquet(version).collect())))

    def upsert_by_month(self, layer: str, name: str, rows: DataFrame, key: str = "order_id", date_column: str = "order_date",
                        replace: bool = False) -> list[str]:
        """Replace the stored rows that have a key of ``rows`` by ``rows``; returns the months written.

        Written are the months of the new rows and those that their keys were in
        before, so a row whose date has changed moves.  To find the latter, only
        the key and date columns are read.  With ``replace`` all old rows go.
        """
        month = F.coalesce(F.substring(F.col(date_column).cast("string"), 1, 7), F.lit("none"))
        current = None if replace else self.current_version(layer, name)
        months = self._months(current) or {}
        if current:
            rows = stored(rows, "changes")
            keys = rows.select(key).distinct()
            before = self.read(layer, name).join(keys, key, "left_semi").select(month)
            touched = {m for m, in before.union(rows.select(month)).distinct().collect()}
            # A table that was written as a whole so far is cut into months.
            old = [path for m, path in months.items() if m in touched] if months else [current]
            if old:
                rows = self.spark.read.parquet(*old).join(keys, key, "left_anti").unionByName(rows)
            months = {m: path for m, path in months.items() if m not in touched}
        folder = f"{self.table_dir(layer, name)}/months/{uuid.uuid4().hex}"
        split = rows.withColumn("part_month", month)
        split.repartition("part_month", F.pmod(F.hash(key), F.lit(FILES_PER_MONTH))).write.partitionBy("part_month").parquet(folder)
        written = {s.getPath().getName().split("=", 1)[1]: f"{folder}/{s.getPath().getName()}"
                   for s in self._fs(folder).listStatus(self._path(folder)) if s.isDirectory()}
        if not written and not months:  # an empty table still has columns
            rows.write.parquet(f"{folder}/none")
            written = {"none": f"{folder}/none"}
        self.write(layer, name, self.spark.createDataFrame(sorted((months | written).items()), "month string, path string"),
                   suffix=_BY_MONTH)
        return sorted(written)

    def write(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None,
              suffix: str = "") -> str:
        """Write ``df`` as the next version of the table and make it current."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"{self.table_dir(layer, name)}/v{stamp}-{uuid.uuid4().hex[:8]}{suffix}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        self._written.add(version)
        self._register(layer, name, version, df)
        return version

    def drop_old_versions(self, layer: str, name: str, keep: int = 2) -> None:
        """Delete superseded versions that this object wrote itself, keeping the newest ``keep``."""
        versions = self.committed_versions(layer, name)
        for old in versions[:-keep] if keep > 0 else versions:
            if old in self._written:
                self._fs(old).delete(self._path(old), True)
                self._written.discard(old)

    # -- catalog -------------------------------------------------------------------------
    def qualified(self, layer: str, name: str) -> str:
        return f"{self.namespace}{layer}.{name}"

    def _ensure_database(self, layer: str) -> None:
        db = f"{self.namespace}{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/_catalog/{layer}'")

    def _register(self, layer: str, name: str, version: str, df: DataFrame) -> None:
        if self.namespace is None:
            return
        self._ensure_database(layer)
        table = self.qualified(layer, name)
        months = self._months(version)
        if self.spark.catalog.tableExists(table) and (self.spark.catalog.getTable(table).tableType == "VIEW") != bool(months):
            self.spark.sql(f"DROP {'TABLE' if months else 'VIEW'} {table}")
        if months:
            selects = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in months.values())
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {selects}")
            return
        if self.spark.catalog.tableExists(table):
            same_schema = self.spark.table(table).schema == self.spark.read.parquet(version).schema
            if same_schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
                self.spark.sql(f"REFRESH TABLE {table}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")

    def publish_view(self, layer: str, name: str, select_sql: str) -> str:
        """Publish a SQL view, resolved against the current tables at every query."""
        if self.namespace is None:
            raise ValueError("views need a warehouse with a catalog namespace")
        self._ensure_database(layer)
        view = self.qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
        return view
