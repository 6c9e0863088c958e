"""Upsert by key on immutable Parquet: anti-join the target, union the batch.

The incoming row wins in every column, NULLs included, and ``updated_at`` is
not compared (last arrival wins).  Within one batch of several files the
line applied last in processing order wins (``latest_versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame | None, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus every row of ``batch``."""
    if target is None:
        return batch
    incoming_keys = batch.select(key)
    kept = target.join(incoming_keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns), allowMissingColumns=False)
