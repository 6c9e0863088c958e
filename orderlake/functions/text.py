"""Text cleaning used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def clean_status(col: Column | str) -> Column:
    """Order status as the models compare it: space-trimmed, then lower-cased."""
    return F.lower(trim_spaces(col))


def is_sales_status(cleaned: Column) -> Column:
    """True for a cleaned status that counts as a sale: not NULL and not cancelled."""
    return cleaned.isNotNull() & (cleaned != F.lit("cancelled"))
