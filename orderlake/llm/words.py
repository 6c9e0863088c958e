"""Column expressions for the words of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space and the five ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Maximal runs of characters outside :data:`SPACES`; an empty array for null and blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def characters_in(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column that is worked out once per row.

    The optimizer copies a plain column's expression into every later filter on
    it, even into functions that run per array element.  It never does so with
    the output of a generator, here one that makes a single row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def numbered(docs: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns named by position, so that none clashes with a helper column, and the new names of ``columns``."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), [names[docs.columns.index(c)] for c in columns]
