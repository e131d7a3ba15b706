"""Leaderboards: rank model lines of each document, pick one document per run,
join it to the ledger (the long leaderboard), and derive per-run views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import (
    clean_metric_map,
    finite_or_null,
    first_present_key,
    order_rank,
    strip,
)

# Metrics tried, in this order, to rank a leaderboard document.
RANK_METRICS = [
    "accuracy", "r2", "roc_auc", "f1", "score_test", "score_val", "MASE", "WQL",
    "root_mean_squared_error", "mean_absolute_error",
]

# Preferred leaderboard document of a run: source first, then task folder.
SOURCE_ORDER = ["scores_json", "html", "models_artifact"]
FOLDER_ORDER = ["models-training", "models-training-2", "leaderboard-evaluation"]

DOC_KEY = ["run_id", "source", "folder"]

LONG_COLUMNS = [
    "source_file", "row_seq", "batch_id", "run_id", "dataset_name", "state",
    "leaderboard_source", "model", "rank", "rank_metric", "metrics",
]


def rank_documents(lines: DataFrame, doc_key: Sequence[str] = DOC_KEY) -> DataFrame:
    """Rank the lines of every document by its ranking metric.

    The metric comes from the document's first line (least position, entry_id):
    the first of RANK_METRICS among its keys, else its least key. Lines rank by
    that value descending, missing / NaN / infinite values last, ties by
    (position, entry_id). Both windows share one hash partitioning of the
    document key, so this is a single shuffle.
    """
    doc = Window.partitionBy(*doc_key)
    first_metrics = F.min_by("metrics", F.struct("position", "entry_id")).over(doc)
    with_metric = lines.withColumn("rank_metric", first_present_key(first_metrics, RANK_METRICS))
    value = finite_or_null(F.col("metrics")[F.col("rank_metric")])
    with_value = with_metric.withColumn("value", value)
    order = doc.orderBy(F.col("value").desc_nulls_last(), "position", "entry_id")
    return with_value.withColumn("rank", F.row_number().over(order))


def chosen_documents(lines: DataFrame) -> DataFrame:
    """Keep only the lines of each run's preferred document.

    The run's lines are sorted by document, which ``rank_documents`` needs too,
    so that one sort serves both.
    """
    pref = F.struct(
        order_rank("source", SOURCE_ORDER).alias("s"),
        order_rank("folder", FOLDER_ORDER).alias("f"),
        F.col("folder").alias("folder_name"),
        F.col("source").alias("source_name"),
    )
    w = Window.partitionBy("run_id").orderBy("source", "folder").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        lines.withColumn("_pref", pref)
        .withColumn("_best", F.min("_pref").over(w))
        .filter(F.col("_pref") == F.col("_best"))
        .drop("_pref", "_best")
    )


def long_leaderboard(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger rows (with a run id) joined 1:N to the ranked lines of their
    preferred document. A run without documents gives one row with NULL
    model / rank / metrics and leaderboard_source 'no_file'.

    Carries finished_at, task_type and top_n of the ledger row for the
    comparison jobs.
    """
    chosen = rank_documents(chosen_documents(lines)).select(
        "run_id",
        F.col("source").alias("leaderboard_source"),
        "folder",
        strip("model").alias("model"),
        F.col("rank").cast("int").alias("rank"),
        "rank_metric",
        clean_metric_map("metrics").alias("metrics"),
        F.col("value").alias("rank_value"),
    )
    runs = ledger.filter(F.col("run_id").isNotNull()).select(
        "source_file", "row_seq", "batch_id", "run_id", "dataset_name", "state",
        "finished_at", "task_type", "top_n", "suite",
    )
    joined = runs.join(chosen, "run_id", "left")
    return joined.withColumn(
        "leaderboard_source", F.coalesce("leaderboard_source", F.lit("no_file"))
    )


def long_leaderboard_table(long_lb: DataFrame) -> DataFrame:
    return long_lb.select(*LONG_COLUMNS)


def top_n_models(long_lb: DataFrame, default_n: int = 3) -> DataFrame:
    """The N best models of each run's document, N from the run's top_n."""
    n = F.when(F.col("top_n") >= 1, F.col("top_n")).otherwise(F.lit(default_n))
    return (
        long_lb.filter(F.col("model").isNotNull())
        .withColumn("top_n", n.cast("int"))
        .filter(F.col("rank") <= F.col("top_n"))
        .select("source_file", "row_seq", "run_id", "model", "rank", "top_n")
    )


def best_model_per_run(long_lb: DataFrame) -> DataFrame:
    """Best line of each ledger row flattened: model, metrics rounded to 4
    decimals half-to-even, document size."""
    grouped = long_lb.groupBy("source_file", "row_seq").agg(
        F.first("run_id").alias("run_id"),
        F.first("leaderboard_source").alias("leaderboard_source"),
        F.max_by("model", F.when(F.col("rank") == 1, 1)).alias("best_model"),
        F.max_by("metrics", F.when(F.col("rank") == 1, 1)).alias("best_metrics"),
        F.count("model").cast("int").alias("n_models"),
    )
    # Half-to-even on the decimal value; a value too large for the decimal
    # type is kept as it is.
    best_metrics = F.transform_values(
        "best_metrics",
        lambda k, v: F.coalesce(F.bround(v.try_cast("decimal(38,18)"), 4).cast("double"), v),
    )
    return grouped.select(
        "source_file", "row_seq", "run_id", "leaderboard_source", "best_model",
        F.when(F.col("best_model").isNotNull(), best_metrics).alias("best_metrics"),
        "n_models",
    )


def widen_metrics(long_lb: DataFrame, names: Sequence[str]) -> DataFrame:
    """Chosen metrics as one column each (exact, case-sensitive names)."""
    return long_lb.select(
        "source_file", "row_seq", "rank", "run_id", "model",
        *[F.col("metrics")[n].alias(n) for n in names],
    )


def model_win_counts(long_lb: DataFrame) -> DataFrame:
    """How often each model ranks first, per stripped lower-cased task type."""
    tt = F.lower(strip("task_type"))
    with_doc = long_lb.filter(F.col("leaderboard_source") != "no_file").withColumn("tt", tt)
    runs = with_doc.groupBy("tt").agg(F.count_distinct("source_file", "row_seq").alias("runs"))
    wins = (
        with_doc.filter((F.col("rank") == 1) & F.col("model").isNotNull())
        .groupBy("tt", "model")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    return wins.join(runs, wins.tt.eqNullSafe(runs.tt)).select(
        wins.tt.alias("task_type"), "model", "wins", "runs",
        (F.col("wins") / F.col("runs")).alias("win_share"),
    )


def run_acceptance_checks(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Each successful tabular run: models present, primary metric finite on
    some line, and a leaderboard path recorded."""
    tt = F.lower(strip("task_type"))
    primary = (
        F.when(tt.isin("binary", "multiclass"), F.lit("accuracy"))
        .when(tt == "regression", F.lit("r2"))
        .when(tt == "timeseries", F.lit("MASE"))
    )
    runs = ledger.filter((F.col("suite") == "tabular") & F.col("is_success")).select(
        "source_file", "row_seq", "run_id", "task_type", primary.alias("primary"),
        (
            (strip("leaderboard_html_path") != "") | (strip("leaderboard_scores_path") != "")
        ).alias("has_leaderboard"),
    )
    # Per (run_id, metric name): does any line hold a finite value for it.
    per_run = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_distinct(
            F.flatten(
                F.collect_list(
                    F.map_keys(F.map_filter("metrics", lambda k, v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))))
                )
            )
        ).alias("finite_keys"),
    )
    j = runs.join(per_run, "run_id", "left")
    has_models = F.coalesce(F.col("n_lines") > 0, F.lit(False))
    has_primary = F.coalesce(F.array_contains("finite_keys", F.col("primary")), F.lit(False))
    has_lb = F.coalesce("has_leaderboard", F.lit(False))
    return j.select(
        "source_file", "row_seq", "run_id", "task_type",
        has_models.alias("has_models"),
        has_primary.alias("has_primary_metric"),
        has_lb.alias("has_leaderboard"),
        (has_models & has_primary & has_lb).alias("passed"),
    )


def dataset_run_health(ledger: DataFrame, long_lb: DataFrame) -> DataFrame:
    """Per (suite, dataset): run counts, success share, last finish, and the
    best rank-1 score (finite) with its model over all batches."""
    runs = ledger.filter(F.col("dataset_name").isNotNull())
    counts = runs.groupBy("suite", "dataset_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("is_success")).alias("n_success"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.max("finished_at").alias("last_finished_at"),
    )
    tops = long_lb.filter((F.col("rank") == 1) & F.col("rank_value").isNotNull() & F.col("dataset_name").isNotNull())
    # Greatest score; ties by least (batch_id, source_file, row_seq).
    best = tops.groupBy("suite", "dataset_name").agg(
        F.max("rank_value").alias("best_score"),
    )
    tied = tops.join(best, ["suite", "dataset_name"]).filter(F.col("rank_value") == F.col("best_score"))
    best_model = tied.groupBy("suite", "dataset_name").agg(
        F.min_by("model", F.struct("batch_id", "source_file", "row_seq")).alias("best_model"),
        F.first("best_score").alias("best_score"),
    )
    return counts.join(best_model, ["suite", "dataset_name"], "left").select(
        "suite", "dataset_name", "n_runs", "n_success",
        (F.col("n_success") / F.col("n_runs")).alias("success_share"),
        "n_batches", "last_finished_at", "best_score", "best_model",
    )
