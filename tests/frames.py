"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(left, right, limit=5):
    """Rows only on the left and only on the right (as multisets), each capped for display."""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = sorted((lc - rc).elements(), key=_key)
    only_right = sorted((rc - lc).elements(), key=_key)
    return only_left[:limit], only_right[:limit], len(list((lc - rc).elements())), len(list((rc - lc).elements()))


def assert_same(spark_df, con, sql, columns=None, ignore=()):
    columns = [c for c in (columns or spark_df.columns) if c not in ignore]
    left = spark_rows(spark_df, columns)
    right = duck_rows(con, sql, columns)
    ol, orr, nl, nr = diff(left, right)
    assert nl == 0 and nr == 0, f"{nl} rows only in Spark, e.g. {ol}; {nr} only in SQL, e.g. {orr}"
    return len(left)
