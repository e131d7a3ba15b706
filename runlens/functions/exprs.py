"""Column-expression helpers shared by every job.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing Unicode white space (Python's str.strip semantics; Java's
# \s is ASCII-only unless (?U) is given).
_OUTER_WS = r"(?U)^\s+|\s+\z"

# ISO-8601 timestamp accepted in ledger text: date, 'T' or space, time with
# seconds, optional fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Batch ids are the UTC start time of a batch, e.g. 20260102T224148Z.
BATCH_ID = r"^\d{8}T\d{6}Z$"
BATCH_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# Plain decimal number text (no NaN / Infinity words).
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Run-state vocabulary after normalisation.
SUCCESS_STATES = ("SUCCEEDED", "COMPLETED")
TERMINAL_STATES = ("SUCCEEDED", "FAILED", "CANCELLED", "COMPLETED", "ERROR", "SKIPPED")
FAILED_STATES = ("FAILED", "ERROR", "SYSTEM_ERROR")

# Run ids are UUIDs (8-4-4-4-12 lower-case hex).
RUN_ID_SEGMENT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def blank_null(c: str | Column) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c: str | Column) -> Column:
    return F.coalesce(strip(c) == "", F.lit(True))


def norm_state(c: str | Column) -> Column:
    """'RunState.succeeded ' -> 'SUCCEEDED'."""
    return F.upper(F.regexp_replace(strip(c), r"^RunState\.", ""))


def is_success(state: str | Column) -> Column:
    return col(state).isin(*SUCCESS_STATES)


def parse_iso_ts(c: str | Column) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else NULL."""
    s = strip(c)
    return F.when(s.rlike(ISO_TIMESTAMP), s.try_cast("timestamp"))


def parse_number(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))


def batch_ok(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(BATCH_ID), F.lit(False))


def batch_time(c: str | Column) -> Column:
    """The UTC instant a well-formed batch id encodes (NULL when not a real time)."""
    return F.when(batch_ok(c), F.try_to_timestamp(col(c), F.lit(BATCH_ID_FORMAT)))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +-Inf read as NULL."""
    v = col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(INF)), v)


def clean_metric_map(c: str | Column) -> Column:
    """Drop NULL, NaN and infinite values from a metric map."""
    return F.map_filter(
        col(c), lambda k, v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF))
    )


def order_rank(c: str | Column, order: Sequence[str]) -> Column:
    """Position of a value in a preference list; unknown values after all."""
    expr = F.lit(len(order))
    for i, value in reversed(list(enumerate(order))):
        expr = F.when(col(c) == value, F.lit(i)).otherwise(expr)
    return expr


def first_present_key(m: str | Column, preferred: Sequence[str]) -> Column:
    """First preferred key that the map holds (even with a NULL value), else
    the least key of the map, else NULL."""
    picks = [F.when(F.map_contains_key(col(m), k), F.lit(k)) for k in preferred]
    return F.coalesce(*picks, F.array_min(F.map_keys(col(m))))


def ordered_distinct_stripped(arr: str | Column) -> Column:
    """Strip every element, drop blanks, keep first occurrences in order."""
    stripped = F.transform(col(arr), lambda x: strip(x))
    return F.array_distinct(F.filter(stripped, lambda x: x.isNotNull() & (x != "")))


def split_paragraphs(text: str | Column) -> Column:
    """Split text on blank lines; each part stripped, empty parts dropped."""
    parts = F.split(col(text), r"\n\n")
    stripped = F.transform(parts, lambda p: strip(p))
    return F.filter(stripped, lambda p: p != "")


def pct_change(delta: Column, base: Column) -> Column:
    """delta / base * 100, NULL when base is 0 or NULL (signed base kept)."""
    return F.when(base != 0, delta / base * 100)


def md5_order(seed: int | str, key: str | Column) -> Column:
    """Seeded, repeatable pseudo-random order key: md5 of seed || ':' || key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
