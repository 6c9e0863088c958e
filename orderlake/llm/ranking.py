"""Shared by the searches: keeping the best results of every query, and tables of packed blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_ranked(hits: DataFrame, query: str, row: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` of every query with their ``rank``; equal scores by ascending ``row``.

    Spark drops rows beyond the kth before it shuffles them.
    """
    order = Window.partitionBy(query).orderBy(F.col("score").desc(), F.col(row).asc_nulls_last())
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query, "rank", row, "score")


def first_best(scores: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller ``order``."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        held = np.flatnonzero(scores >= kth)
    else:
        held = np.arange(len(scores))
    return held[np.lexsort((order[held], -scores[held]))][:k]


def nullable(ids: np.ndarray, missing: np.ndarray) -> pd.Series:
    """Long ids with nulls where ``missing`` is set."""
    return pd.Series(ids, dtype="Int64").mask(missing)
