"""Time-series splits: early/late by time per series, the two-stage
train/test then selection/extra split, and serving samples.

Positions within a series are exact ranks computed with bucketed prefix
counts (hour buckets), so a very long series is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.sampling import exact_rank

SERIES = ["dataset_id", "item_id"]

def time_order() -> list[Column]:
    """Order of points within a series: time, then target (NULL last), prices."""
    return [F.col("timestamp"), F.col("target").asc_nulls_last(), F.col("price_min"), F.col("price_max")]


def positioned(points: DataFrame) -> DataFrame:
    """Rows with a series id, numbered 1..n in time order (ties by target,
    NULL last, then price_min, price_max); adds ``position`` and ``n``."""
    rows = points.filter(F.col("item_id").isNotNull())
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    ranked = exact_rank(rows, SERIES, time_order(), bucket)
    return ranked.withColumnRenamed("_rank", "position").withColumnRenamed("_n", "n")


def early_count(n: Column, f: float) -> Column:
    """max(1, min(floor(n * f), n - 1)) with f a binary double; n = 1 -> 1."""
    k = F.greatest(F.lit(1), F.least(F.floor(n * F.lit(float(f))), n - 1))
    return F.when(n == 1, F.lit(1)).otherwise(k)


def temporal_split(points: DataFrame, f: float = 0.8) -> DataFrame:
    p = positioned(points)
    part = F.when(F.col("position") <= early_count(F.col("n"), f), F.lit("early")).otherwise(F.lit("late"))
    return p.select("dataset_id", "item_id", "timestamp", F.col("position").cast("int").alias("position"), part.alias("part"),
                    "target", "price_min", "price_max", "n")


def two_stage_split(points: DataFrame, train: float = 0.8, selection: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """(rows, failed datasets): train/test by time with ``train``, then the
    train rows of each series into selection/extra with ``selection``."""
    p = temporal_split(points, train)
    n_train = early_count(F.col("n"), train)
    is_train = F.col("part") == "early"
    split = (
        F.when(~is_train, F.lit("test"))
        .when(F.col("position") <= early_count(n_train, selection), F.lit("selection"))
        .otherwise(F.lit("extra"))
    )
    rows = p.withColumn("split", split)
    per_ds = rows.groupBy("dataset_id").agg(
        F.count_if(F.col("split") != "test").alias("n_train"), F.count_if(F.col("split") == "selection").alias("n_sel")
    )
    failed = per_ds.filter((F.col("n_train") == 0) | (F.col("n_sel") == 0)).select("dataset_id")
    ok = rows.join(failed, "dataset_id", "left_anti")
    return ok, failed


def series_sample_rows(split_rows: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` test rows of each series (greatest positions)."""
    test = split_rows.filter(F.col("split") == "test")
    return test.filter(F.col("position") > F.col("n") - F.lit(k)).select(
        "dataset_id", "item_id", "timestamp", "target", "price_min", "price_max"
    )
