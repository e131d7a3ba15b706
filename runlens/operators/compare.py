"""Batch comparison on the long leaderboard: latest-run collapse, first-row
dedupe, baseline-vs-candidate join, key differences, coverage, score matrix,
and cross-batch deltas / history.

Every per-group "pick one row" is an aggregate (min_by / max) rather than a
window, so it is partially aggregated before the shuffle and a hot dataset or
model does not gather all its rows in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import batch_time, pct_change, strip
from runlens.operators.onerow import attach_row

# Metric names whose scores read lower-is-better (as labels only; stored
# scores are already higher-is-better).
LOWER_IS_BETTER = r"rmse|mse|mae|error|loss|nll"

ORDER_KEY = ["source_file", "row_seq", "rank"]


def lower_is_better(metric: str) -> bool:
    return re.search(LOWER_IS_BETTER, metric, flags=re.IGNORECASE) is not None


def latest_per_dataset(rows: DataFrame) -> DataFrame:
    """Per (batch_id, dataset_name), NULL name being one group: keep every row
    at the group's greatest finished_at; groups with no finished_at keep all.

    A semi join, because Spark can move it below the join of runs and model
    lines, so that only the latest runs meet their lines."""
    mx = rows.groupBy("batch_id", "dataset_name").agg(F.max("finished_at").alias("_mx"))
    group = (rows.batch_id == mx.batch_id) & rows.dataset_name.eqNullSafe(mx.dataset_name)
    return rows.join(mx, group & (mx["_mx"].isNull() | (rows.finished_at == mx["_mx"])), "left_semi")


def first_per_model(rows: DataFrame, score: Column, carry: Sequence[str] = ("run_id", "task_type", "finished_at")) -> DataFrame:
    """One row per (batch_id, dataset_name, model): the first by
    (source_file, row_seq, rank), with its score and the columns ``carry``;
    n_dropped counts the other rows of the key."""
    keep = F.struct(score.alias("score"), *carry)
    agg = rows.groupBy("batch_id", "dataset_name", "model").agg(
        F.min_by(keep, F.struct(*ORDER_KEY)).alias("k"),
        (F.count(F.lit(1)) - 1).alias("n_dropped"),
    )
    return agg.select("batch_id", "dataset_name", "model", "k.*", "n_dropped")


def batch_rows(long_lb: DataFrame, batch: str) -> DataFrame:
    return long_lb.filter(F.col("batch_id") == batch)


def dedupe_side(long_lb: DataFrame, batch: str, metric: str) -> DataFrame:
    """Collapse to the latest run (all rows of the batch), then keep the first
    row per (dataset, model) among rows with a model."""
    latest = latest_per_dataset(batch_rows(long_lb, batch))
    return first_per_model(latest.filter(F.col("model").isNotNull()), F.col("metrics")[metric])


def latest_lines(long_lb: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """The model lines of both batches, of each dataset's latest runs only."""
    return latest_per_dataset(long_lb.filter(F.col("batch_id").isin(baseline, candidate) & F.col("model").isNotNull()))


def line_pairs(long_lb: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """Datasets and models that both batches have: dataset_name, model and each
    side's line, b and c. Each batch is collapsed to its datasets' latest runs
    and then to a model's first line; both go through one pass."""
    both = latest_lines(long_lb, baseline, candidate).groupBy("batch_id", "dataset_name", "model").agg(
        F.min_by(F.struct("task_type", "metrics"), F.struct(*ORDER_KEY)).alias("line")
    )
    of = lambda batch: F.first(F.when(F.col("batch_id") == batch, F.col("line")), ignorenulls=True)
    pairs = both.groupBy("dataset_name", "model").agg(of(baseline).alias("b"), of(candidate).alias("c"))
    return pairs.filter(F.col("b").isNotNull() & F.col("c").isNotNull())


def compare_batches(long_lb: DataFrame, baseline: str, candidate: str, metric: str = "accuracy") -> DataFrame:
    delta = F.col("candidate_score") - F.col("baseline_score")
    return (
        line_pairs(long_lb, baseline, candidate)
        .withColumn("baseline_score", F.col("b.metrics")[metric])
        .withColumn("candidate_score", F.col("c.metrics")[metric])
        .select(
            "dataset_name", "model", "baseline_score", "candidate_score",
            delta.alias("delta"),
            pct_change(delta, F.col("baseline_score")).alias("pct_change"),
            F.lit(lower_is_better(metric)).alias("lower_is_better"),
            F.when(delta.isNotNull(), delta > 0).alias("improved"),
            F.lit(baseline).alias("baseline_batch_id"),
            F.lit(candidate).alias("candidate_batch_id"),
            F.col("c.task_type").alias("candidate_task_type"),
        )
    )


# The metric that counts for each kind of task.
TASK_METRICS = {"binary": "accuracy", "multiclass": "accuracy", "regression": "r2", "timeseries": "MASE"}


def compare_batches_metric_by_task(long_lb: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """The pairs of ``compare_batches``, each scored by the metric of its task.

    The candidate line's task decides for both sides; a side without that metric
    has no score.
    """
    task = F.lower(strip("c.task_type"))
    metric = F.create_map(*[F.lit(x) for pair in TASK_METRICS.items() for x in pair])[F.col("task_type")]
    delta = F.col("candidate_score") - F.col("baseline_score")
    return (
        line_pairs(long_lb, baseline, candidate)
        .withColumn("task_type", F.when(task != "", task))
        .withColumn("metric", metric)
        .withColumn("baseline_score", F.col("b.metrics")[F.col("metric")])
        .withColumn("candidate_score", F.col("c.metrics")[F.col("metric")])
        .select(
            "dataset_name", "model", "task_type", "metric", "baseline_score", "candidate_score",
            delta.alias("delta"), pct_change(delta, F.col("baseline_score")).alias("pct_change"), (delta > 0).alias("improved"),
            F.lit(baseline).alias("baseline_batch_id"), F.lit(candidate).alias("candidate_batch_id"),
        )
    )


def unmatched_keys(long_lb: DataFrame, baseline: str, candidate: str, metric: str = "accuracy") -> DataFrame:
    """Keys present in exactly one side's deduped rows."""
    b = dedupe_side(long_lb, baseline, metric).select("dataset_name", "model", F.col("score").alias("b_score"), F.lit(True).alias("in_b"))
    c = dedupe_side(long_lb, candidate, metric).select(
        F.col("dataset_name").alias("c_ds"), F.col("model").alias("c_model"), F.col("score").alias("c_score"), F.lit(True).alias("in_c")
    )
    j = b.join(c, b.dataset_name.eqNullSafe(c.c_ds) & (b.model == c.c_model), "full_outer")
    only = j.filter(F.col("in_b").isNull() | F.col("in_c").isNull())
    return only.select(
        F.when(F.col("in_b").isNull(), F.lit("candidate_only")).otherwise(F.lit("baseline_only")).alias("side"),
        F.when(F.col("in_b").isNull(), F.col("c_ds")).otherwise(F.col("dataset_name")).alias("dataset_name"),
        F.coalesce("model", "c_model").alias("model"),
        F.when(F.col("in_b").isNull(), F.col("c_score")).otherwise(F.col("b_score")).alias("score"),
    )


def comparison_coverage(long_lb: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """One row: matched pairs and distinct dataset counts per side, in one pass
    over both batches. A dataset name is counted as a one-field struct, so NULL
    counts as one value."""
    held = lambda batch: F.bool_or(F.col("batch_id") == batch)
    keys = latest_lines(long_lb, baseline, candidate).groupBy("dataset_name", "model").agg(held(baseline).alias("b"), held(candidate).alias("c"))
    datasets = lambda side: F.count_distinct(F.when(side, F.struct("dataset_name")))
    both = F.col("b") & F.col("c")
    counts = keys.agg(
        F.count_if(both).alias("matched_pairs"), datasets(F.col("b")).alias("baseline_datasets"),
        datasets(F.col("c")).alias("candidate_datasets"), datasets(both).alias("matched_datasets"),
    )
    share = F.when(F.col("baseline_datasets") > 0, F.col("matched_datasets") / F.col("baseline_datasets") * 100)
    return counts.withColumn("pct_baseline_matched", share)


def changed_scores(compared: DataFrame, task_type: str = "all") -> DataFrame:
    out = compared.filter(F.coalesce(F.col("delta"), F.lit(0.0)) != 0)
    if task_type != "all":
        out = out.filter(F.lower(strip("candidate_task_type")) == task_type)
    return out.select("dataset_name", "model", "baseline_score", "candidate_score", "delta", "pct_change")


def matrix_cells(long_lb: DataFrame, batches: Sequence[str], metric: str, latest: bool = True, task_type: str = "all") -> DataFrame:
    """The scored cells of each batch: batch_id, dataset_name, model, score."""
    rows = long_lb.filter(F.col("batch_id").isin(*batches))
    if latest:
        rows = latest_per_dataset(rows)
    if task_type != "all":
        rows = rows.filter(F.lower(strip("task_type")) == task_type)
    rows = rows.filter(
        F.col("dataset_name").isNotNull() & F.col("model").isNotNull() & F.col("metrics")[metric].isNotNull()
    ).withColumn("dataset_name", strip("dataset_name"))
    return first_per_model(rows, F.col("metrics")[metric]).select("batch_id", "dataset_name", "model", "score")


def score_matrix(long_lb: DataFrame, batch: str, metric: str = "accuracy", latest: bool = True, task_type: str = "all") -> DataFrame:
    """Dataset x model cells of one batch, long form, with the colour range."""
    cells = matrix_cells(long_lb, [batch], metric, latest, task_type).drop("batch_id")
    rng = cells.agg(F.min("score").alias("value_min"), F.max("score").alias("value_max"))
    rng = rng.select(
        "value_min",
        F.when(F.col("value_min") == F.col("value_max"), F.col("value_max") + 0.000001).otherwise(F.col("value_max")).alias("value_max"),
    )
    return attach_row(cells, rng)


def aligned_score_matrix(long_lb: DataFrame, baseline: str, candidate: str, metric: str = "accuracy") -> DataFrame:
    """Both batches' scores over the baseline's full grid of datasets and models.

    Each dataset holds its scores in a map by model and is laid out over the
    baseline's models. Without any baseline cell the candidate's own cells remain.
    """
    score = lambda batch: F.max(F.when(F.col("batch_id") == batch, F.col("score")))
    cells = matrix_cells(long_lb, [baseline, candidate], metric).groupBy("dataset_name", "model").agg(
        score(baseline).alias("b"), score(candidate).alias("c")
    )
    datasets = cells.groupBy("dataset_name").agg(
        F.map_from_entries(F.collect_list(F.struct("model", F.struct("b", "c")))).alias("scores"), F.count("b").alias("n")
    )
    grid = cells.agg(F.collect_set(F.when(F.col("b").isNotNull(), F.col("model"))).alias("models"))
    no_grid = F.size("models") == 0
    laid_out = attach_row(datasets, grid).filter(no_grid | (F.col("n") > 0)).select(
        "dataset_name", "scores", F.explode(F.when(no_grid, F.map_keys("scores")).otherwise(F.col("models"))).alias("model")
    )
    return laid_out.select(
        "dataset_name", "model",
        F.col("scores")[F.col("model")]["b"].alias("baseline_score"), F.col("scores")[F.col("model")]["c"].alias("candidate_score"),
        F.lit(baseline).alias("baseline_batch_id"), F.lit(candidate).alias("candidate_batch_id"),
    )


def batch_entries(long_lb: DataFrame, metric: str = "accuracy") -> DataFrame:
    """dedupe per (well-formed batch, dataset, model) with a score, all batches
    at once (the grouping carries batch_id).

    Only columns that decide which row counts are selected, so both uses of the
    ledger need the same ones and share its shuffle. The score is computed after
    the latest runs are chosen: Spark moves a semi join only below columns that
    are passed on as they are."""
    rows = long_lb.filter(batch_time("batch_id").isNotNull()).select(
        "batch_id", "dataset_name", "finished_at", "model", *ORDER_KEY, "metrics"
    )
    latest = latest_per_dataset(rows).filter(F.col("model").isNotNull())
    scored = latest.withColumn("score", F.col("metrics")[metric]).drop("metrics")
    firsts = first_per_model(scored, F.col("score"), carry=())
    return firsts.filter(F.col("score").isNotNull() & F.col("dataset_name").isNotNull())


def consecutive_batch_deltas(entries: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset_name", "model").orderBy("batch_id")
    prev = entries.select(
        "dataset_name", "model", "batch_id", "score",
        F.lag("batch_id").over(w).alias("previous_batch_id"),
        F.lag("score").over(w).alias("previous_score"),
    ).filter(F.col("previous_batch_id").isNotNull())
    delta = F.col("score") - F.col("previous_score")
    return prev.select(
        "dataset_name", "model", "batch_id", "previous_batch_id", "score", "previous_score",
        delta.alias("delta"), pct_change(delta, F.col("previous_score")).alias("pct_change"),
    )


def tabular_score_history(entries: DataFrame, last: int = 10) -> DataFrame:
    w = Window.partitionBy("dataset_name", "model").orderBy(F.col("batch_id").desc())
    ranked = entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last)
    return ranked.select(
        "dataset_name", "model", (F.lit(last + 1) - F.col("_rn")).cast("int").alias("run_index"),
        "batch_id", batch_time("batch_id").alias("run_time"), "score",
    )
