"""Cross-batch rolling results table: every batch appended, full-row
duplicates dropped, first occurrence kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.growing import append_new, month_of_batch

ROLLING_COLUMNS = [
    "batch_id", "suite", "dataset_id", "dataset_name", "run_name", "preset", "top_n", "run_id",
    "state", "started_at", "finished_at", "duration_seconds", "error", "metrics_blob",
]


def rolling_rows(ledger: DataFrame) -> DataFrame:
    """Rows of the typed ledger as the rolling table stores them."""
    return ledger.select(*ROLLING_COLUMNS)


def append_batches(spark: SparkSession, path: str, ledger: DataFrame) -> None:
    """Append the rows of ``ledger`` that the table doesn't hold, all in one commit.

    Call it with a batch's rows as the batch arrives, or with those of many to
    catch up. Rows that come late for a batch are added, repeated ones aren't,
    and an append that a stop cut short can simply be repeated.
    """
    append_new(spark, path, rolling_rows(ledger), month_of_batch(), ROLLING_COLUMNS)


def read_rolling(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ROLLING_COLUMNS)
