"""Product catalog as one JSON document: an array of flat objects spread over many lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import PRODUCT_FEED_SCHEMA


def read_json_array(spark: SparkSession, path: str, schema=PRODUCT_FEED_SCHEMA) -> DataFrame:
    """One row per array element; prices parse to exact decimals.

    ``multiLine`` is required - without it a pretty-printed array silently
    becomes NULL rows - and ``FAILFAST`` turns an unreadable element into an
    error instead of a NULL row.
    """
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .json(path))
