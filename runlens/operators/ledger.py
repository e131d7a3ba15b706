"""Run ledger: raw batch result rows -> typed rows, and ledger-wide summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import (
    FAILED_STATES,
    SUCCESS_STATES,
    TERMINAL_STATES,
    batch_ok,
    batch_time,
    blank_null,
    is_success,
    norm_state,
    parse_iso_ts,
    parse_number,
    strip,
)

LEDGER_COLUMNS = [
    "source_file", "row_seq", "batch_id", "batch_ok", "suite", "dataset_id", "dataset_name",
    "run_name", "preset", "top_n", "run_id", "state", "is_success", "started_at",
    "finished_at", "duration_seconds", "error", "metrics_blob",
]

# Columns kept beside the typed ledger columns for downstream jobs.
LEDGER_EXTRA = [
    "task_type", "label_column", "train_data_file_key", "optimization_metric",
    "leaderboard_html_path", "leaderboard_scores_path", "experiment_fingerprint",
]


def typed_ledger(raw: DataFrame, extra: bool = True) -> DataFrame:
    """One typed row per delivered (source_file, row_seq).

    Exact re-deliveries collapse to one row. Text is stripped and blank means
    NULL; states map to one vocabulary; timestamps parse from every ISO form
    (no zone = UTC); bad timestamps and malformed batch ids are kept, flagged
    or NULL, never dropped.
    """
    d = raw.dropDuplicates(["source_file", "row_seq"])
    ds_id = blank_null("dataset_id")
    ds_name = blank_null("dataset_name")
    state = norm_state("state")
    duration = parse_number("duration_seconds")
    cols = [
        F.col("source_file"),
        F.col("row_seq"),
        F.col("batch_id"),
        batch_ok("batch_id").alias("batch_ok"),
        F.col("suite"),
        F.coalesce(ds_id, ds_name).alias("dataset_id"),
        F.coalesce(ds_name, ds_id).alias("dataset_name"),
        F.col("run_name"),
        F.col("preset"),
        F.col("top_n"),
        blank_null("run_id").alias("run_id"),
        state.alias("state"),
        F.coalesce(state.isin(*SUCCESS_STATES), F.lit(False)).alias("is_success"),
        parse_iso_ts("started_at").alias("started_at"),
        parse_iso_ts("finished_at").alias("finished_at"),
        F.when(duration < 0, F.lit(0.0)).otherwise(duration).alias("duration_seconds"),
        F.when(strip("error") != "", F.col("error")).alias("error"),
        F.when(strip("metrics_blob") != "", F.col("metrics_blob")).alias("metrics_blob"),
    ]
    if extra:
        cols += [F.col(c) for c in LEDGER_EXTRA]
    return d.select(*cols)


def ledger_table(raw: DataFrame) -> DataFrame:
    """The typed ledger with exactly the published columns."""
    return typed_ledger(raw, extra=False).select(*LEDGER_COLUMNS)


def blob_is_object(blob_col: str = "metrics_blob"):
    """The blob, stripped, starts with '{' and parses as a JSON object."""
    s = strip(blob_col)
    v = F.try_parse_json(s)
    return s.startswith("{") & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def ledger_summary_counts(ledger: DataFrame) -> DataFrame:
    """Headline counts per suite; one pass with partial aggregation."""
    unreadable = F.col("metrics_blob").isNotNull() & ~blob_is_object("metrics_blob")
    return ledger.groupBy("suite").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(strip("dataset_name")).alias("n_datasets"),
        F.count_if(F.col("state").isin(*SUCCESS_STATES)).alias("n_success"),
        F.count_if(F.col("state").isin("FAILED", "ERROR")).alias("n_failed"),
        F.count_if(~F.coalesce(F.col("state").isin(*SUCCESS_STATES, "FAILED", "ERROR"), F.lit(False))).alias("n_other"),
        F.count_if(unreadable).alias("n_blob_unreadable"),
    )


_RESULT_PATH = r"^results/([^/]+)/([^/]+)/aggregated/results\.csv$"


def list_batches(raw: DataFrame) -> DataFrame:
    """Well-formed batches per suite from the result file paths, newest first."""
    parsed = raw.select(
        F.regexp_extract("source_file", _RESULT_PATH, 1).alias("suite"),
        F.regexp_extract("source_file", _RESULT_PATH, 2).alias("batch_id"),
        "source_file",
        "row_seq",
    ).filter(F.col("source_file").rlike(_RESULT_PATH) & batch_ok("batch_id"))
    counted = parsed.groupBy("suite", "batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file", "row_seq").alias("n_distinct_rows"),
    )
    with_time = counted.withColumn("batch_time", batch_time("batch_id")).filter(
        F.col("batch_time").isNotNull()
    )
    w = Window.partitionBy("suite").orderBy(F.col("batch_id").desc())
    return with_time.select(
        "suite", "batch_id", "batch_time", "n_rows", "n_distinct_rows",
        F.row_number().over(w).alias("newest_rank"),
    )


def normalize_run_states(ledger_raw: DataFrame, events: DataFrame) -> DataFrame:
    """Every raw state spelling of ledger and events mapped to one vocabulary."""
    led = ledger_raw.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("n_ledger"))
    ev = events.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("n_events"))
    both = led.join(ev, "raw_state", "full_outer").filter(F.col("raw_state").isNotNull())
    state = norm_state("raw_state")
    return both.select(
        "raw_state",
        state.alias("state"),
        state.isin(*TERMINAL_STATES).alias("is_terminal"),
        state.isin(*SUCCESS_STATES).alias("is_success"),
        state.isin(*FAILED_STATES).alias("is_failed"),
        F.coalesce("n_ledger", F.lit(0)).alias("n_ledger"),
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
    )


def run_duration_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of successful run durations per suite and preset.

    percentile_approx keeps a bounded sketch per group (partial aggregation),
    so a hot preset does not gather its rows in one task.
    """
    ok = ledger.filter(is_success("state") & F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("suite", "preset").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "suite", "preset", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
