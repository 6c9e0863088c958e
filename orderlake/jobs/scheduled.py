"""Scheduled run over everything waiting: load all deliveries, refresh the warehouse, report what failed.

One bad file or failed check doesn't hide the others.  Every outcome is stored
before the run ends; a run with failures then ends in an error that names
them all, so a scheduler sees it and can retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.jobs.daily_load import DailyOrderLoad
from orderlake.jobs.refresh import MODEL_PARENTS, GatedRefresh

FAILURES = ("raw", "run_failures")


class RunFailed(RuntimeError):
    """A run had rejected files, failed checks or skipped models."""


def load_and_refresh(load: DailyOrderLoad, landing: DataFrame, feed: DataFrame) -> None:
    """Load the deliveries, refresh all models and store the failures; raise when there are any."""
    load.run(landing, feed)
    outcomes = GatedRefresh(load.wh).run(raise_on_failure=False)
    rejected = load.ledger().where("status = 'FAILED'").select("file_name")
    files = (landing.join(rejected, "file_name", "left_semi").groupBy(F.col("file_name").alias("name"))
             .agg(F.count("*").alias("failures")).select(F.lit("file").alias("kind"), "name", "failures"))
    checks = outcomes.where("outcome = 'fail'").select(F.lit("check").alias("kind"), F.col("node").alias("name"), "failures")
    models = (outcomes.where((F.col("outcome") == "skipped") & F.col("node").isin(list(MODEL_PARENTS)))
              .select(F.lit("model").alias("kind"), F.col("node").alias("name"), "failures"))
    load.wh.write(*FAILURES, files.unionByName(checks).unionByName(models))
    failed = load.wh.read(*FAILURES).orderBy("kind", "name").collect()
    if failed:
        raise RunFailed("; ".join(f"{f['kind']} {f['name']}" for f in failed))
