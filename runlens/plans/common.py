"""Shared inputs of the ready-made jobs: typed ledger, long leaderboard and
default parameters derived from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.exprs import batch_ok
from runlens.operators.leaderboard import long_leaderboard
from runlens.operators.ledger import typed_ledger
from runlens.session import apply_defaults
from runlens.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, base, name)


def ledger(spark: SparkSession, base: str, batches: Sequence[str] | None = None) -> DataFrame:
    """The typed ledger; with ``batches``, only rows of those batch ids.

    The batch filter is applied to the raw rows: copies of a row share its
    batch id, so filtering before the per-key dedupe is exact, and it reaches
    the Parquet scan (a filter above the dedupe on a non-key column cannot).
    """
    raw = table(spark, base, "run_ledger")
    if batches is not None:
        raw = raw.filter(F.col("batch_id").isin(*batches))
    return typed_ledger(raw)


def long_lb(spark: SparkSession, base: str, batches: Sequence[str] | None = None) -> DataFrame:
    return long_leaderboard(ledger(spark, base, batches), table(spark, base, "leaderboard_rows"))


def newest_batches(spark: SparkSession, base: str, suite: str = "tabular", k: int = 2) -> list[str]:
    """The k newest well-formed batch ids of a suite, oldest first.

    A single small aggregate; only k ids reach the driver.
    """
    raw = table(spark, base, "run_ledger")
    rows = (
        raw.filter((F.col("suite") == suite) & batch_ok("batch_id"))
        .select("batch_id").distinct()
        .orderBy(F.col("batch_id").desc()).limit(k).collect()
    )
    ids = sorted(r.batch_id for r in rows)
    while len(ids) < k:
        ids.insert(0, ids[0] if ids else "")
    return ids


def baseline_and_candidate(spark: SparkSession, base: str, suite: str = "tabular") -> tuple[str, str]:
    b, c = newest_batches(spark, base, suite, 2)
    return b, c
