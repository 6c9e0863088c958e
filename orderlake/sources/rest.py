"""REST source: a JSON array fetched from an HTTP endpoint, read on the executors.

Implemented as a Python data source: one input partition per URL, fetched
inside the task (not on the driver), parsed with exact decimals.  One GET per
URL, a timeout, no paging or authentication.  An HTTP error status, a
timeout or an empty array fails the read.  ``file://`` URLs work too, which
is how it is exercised without a server.
"""

from __future__ import annotations

import decimal
import json
import sys
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderlake.schemas import PRODUCT_FEED_SCHEMA

DEFAULT_TIMEOUT_SECONDS = 30

# Ship this module's classes to the Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EmptyFeed(ValueError):
    """The endpoint returned an empty array."""


def fetch_json(url: str, timeout: float = DEFAULT_TIMEOUT_SECONDS):
    """GET ``url`` and parse the body; non-2xx statuses and timeouts raise."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if status is not None and not 200 <= status < 300:
            raise OSError(f"GET {url} returned HTTP {status}")
        body = response.read()
    return json.loads(body, parse_float=decimal.Decimal, parse_int=int)


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class RestJsonReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.urls = [u for u in options.get("url", "").split(",") if u]
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.fields = [f.name for f in schema.fields]

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        records = fetch_json(partition.url, self.timeout)
        if not isinstance(records, list):
            raise ValueError(f"{partition.url} did not return a JSON array")
        if not records:
            raise EmptyFeed(f"{partition.url} returned an empty catalog")
        for record in records:
            yield tuple(record.get(name) for name in self.fields)


class RestJsonDataSource(DataSource):
    """``spark.read.format("rest_json").option("url", ...)``; schema defaults to the product feed."""

    @classmethod
    def name(cls):
        return "rest_json"

    def schema(self):
        return PRODUCT_FEED_SCHEMA

    def reader(self, schema):
        return RestJsonReader(self.options, schema)


def read_rest_json(spark: SparkSession, url: str, schema=PRODUCT_FEED_SCHEMA,
                   timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    spark.dataSource.register(RestJsonDataSource)
    return (spark.read.format("rest_json").schema(schema)
            .option("url", url).option("timeout", str(timeout)).load())
