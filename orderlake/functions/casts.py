"""Strict parsing of order-file text into typed values.

Order files carry timestamps and money as text.  A batch is rejected whole
when any non-NULL value does not parse, so each parser comes with a
matching ``is_bad_*`` predicate used by validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO 8601 date-time without zone: date, 'T' or one space, time, optional 1-6 fraction digits.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from ISO text; NULL for NULL or text that is not a real date-time."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_bad_timestamp(text: Column | str) -> Column:
    """True when the text is non-NULL but not an accepted ISO date-time."""
    t = _col(text)
    return t.isNotNull() & parse_iso_timestamp(t).isNull()


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Decimal from text, rounding extra digits half away from zero; NULL if unparsable or too large."""
    return _col(text).try_cast(f"decimal({precision},{scale})")


def is_bad_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """True when the text is non-NULL but not a decimal that fits the type."""
    t = _col(text)
    return t.isNotNull() & parse_decimal(t, precision, scale).isNull()
