"""Row comparison helpers: Spark and DuckDB results as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(left, right, label: str = ""):
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        assert a == b, f"{label}: {a} != {b}"
