"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen friendly)."""

from orderlake.functions.casts import (
    ISO_TIMESTAMP_PATTERN, is_bad_decimal, is_bad_timestamp, parse_decimal, parse_iso_timestamp,
)
from orderlake.functions.text import clean_status, is_sales_status, trim_spaces

__all__ = [
    "ISO_TIMESTAMP_PATTERN", "clean_status", "is_bad_decimal",
    "is_bad_timestamp", "is_sales_status", "parse_decimal", "parse_iso_timestamp",
    "trim_spaces",
]
