"""Streams equal their batch queries: the run monitor against the batch run
outcomes, and the streamed rolling ledger against the typed ledger, with the
input landed as several files that the stream reads in order."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from runlens.operators.ledger import typed_ledger
from runlens.sources.tables import read_table
from runlens.streaming import rolling_ledger, run_monitor
from tests.frames import spark_rows


def land_in_slices(df, folder, n=3):
    """Write the table as ``n`` files, one after another, in row order slices."""
    with_slice = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        with_slice.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def land(rows, folder, name):
    """Land rows as one more file of a stream's source, and say so to its reader by a new file name."""
    rows.coalesce(1).write.parquet(os.path.join(folder, name))


def data_files(folder):
    found = [os.path.join(at, x) for at, _, files in os.walk(folder) for x in files if x.endswith(".parquet")]
    return {x: os.stat(x).st_mtime_ns for x in found}


def test_stopped_ledger_stream_goes_on_without_lost_or_repeated_rows(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "run_ledger")
    source, out = str(tmp_path / "landed"), str(tmp_path / "out")
    early = F.pmod(F.xxhash64("source_file", "row_seq"), F.lit(2)) == 0

    def run():
        rolling_ledger.start(spark, f"{source}/*", raw.schema, out, str(tmp_path / "checkpoint")).awaitTermination()

    land(raw.filter(early), source, "a")
    run()
    before = data_files(out)
    land(raw, source, "b")  # the rest, and everything before once more
    run()
    assert before.items() <= data_files(out).items()
    streamed = rolling_ledger.stream_columns(rolling_ledger.read(spark, out))
    assert spark_rows(streamed) == spark_rows(typed_ledger(raw).select(*streamed.columns))


def test_monitor_reports_no_timeout_before_the_deadline(spark, tmp_path):
    schema = "event_id string, run_id string, task_name string, state string, event_time timestamp"
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    source, out = str(tmp_path / "landed"), str(tmp_path / "out")

    def outcomes(name, rows):
        events = spark.createDataFrame(rows, schema)
        land(events, source, name)
        run_monitor.start(spark, f"{source}/*", events.schema, out, str(tmp_path / "checkpoint")).awaitTermination()
        return {r.run_id: r.state for r in run_monitor.read(spark, out, timeout_seconds=7200, ended=False).collect()}

    assert outcomes("a", [("1", "r1", None, "RUNNING", at(0)), ("2", "r2", None, "RUNNING", at(1))]) == {}
    assert outcomes("b", [("3", "r2", None, "SUCCEEDED", at(2))]) == {"r2": "SUCCEEDED"}
    assert outcomes("c", [("4", "r3", None, "RUNNING", at(2.5))]) == {"r1": "TIMEOUT", "r2": "SUCCEEDED"}
    assert {r.run_id: r.state for r in run_monitor.read(spark, out, 7200).collect()}["r3"] == "TIMEOUT"


def test_rolling_ledger_stream_equals_batch(spark, sf0001):
    raw = read_table(spark, sf0001, "run_ledger")
    run = tempfile.mkdtemp(prefix="rolling-test-")
    src = os.path.join(run, "landed")
    land_in_slices(raw, src)
    q = rolling_ledger.start(spark, src, raw.schema, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    q.awaitTermination()
    streamed = rolling_ledger.stream_columns(rolling_ledger.read(spark, os.path.join(run, "out")))
    batch = typed_ledger(raw).select(*streamed.columns)
    assert spark_rows(streamed) == spark_rows(batch)
