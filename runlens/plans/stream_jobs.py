"""Streaming jobs run to the end of their input (available-now trigger), and
the rolling results table.

Outputs and stream checkpoints go to a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``, shared on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import rolling as R
from runlens.plans.common import ledger, table
from runlens.session import scratch_path
from runlens.sources.tables import stream_path
from runlens.streaming import live_monitor, rolling_ledger, run_monitor


def _run_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def rolling_results_table(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct typed ledger row once, read from a rolling table to which the ledger was appended."""
    folder = _run_folder(spark, "rolling-results")
    R.append_batches(spark, folder, ledger(spark, base))
    return R.read_rolling(spark, folder)


def rolling_ledger_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows streamed into the typed ledger table, re-deliveries dropped."""
    folder = _run_folder(spark, "rolling-ledger")
    schema = table(spark, base, "run_ledger").schema
    q = rolling_ledger.start(spark, stream_path(base, "run_ledger"), schema, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return rolling_ledger.stream_columns(rolling_ledger.read(spark, f"{folder}/table"))


def run_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run events streamed into one terminal outcome (or TIMEOUT) per run."""
    folder = _run_folder(spark, "run-monitor")
    schema = table(spark, base, "run_events").schema
    q = run_monitor.start(spark, stream_path(base, "run_events"), schema, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return run_monitor.read(spark, f"{folder}/table")


def reported_run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes and timeouts that a live monitor has reported by the end of the event feed.

    Runs whose outcome could still change by then aren't reported yet.
    """
    folder = _run_folder(spark, "live-monitor")
    schema = table(spark, base, "run_events").schema
    q = live_monitor.start(spark, stream_path(base, "run_events"), schema, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/table")
