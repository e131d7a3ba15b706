"""The live monitor: outcomes as they become certain, across stops."""

import datetime as dt
from runlens.streaming import live_monitor

EVENT = "event_id long, run_id string, task_name string, state string, event_time timestamp"


def at(hour):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


def test_runs_are_reported_once_when_their_outcome_is_certain(spark, tmp_path):
    source, out, number = str(tmp_path / "landed"), str(tmp_path / "out"), iter(range(100))

    def after(name, *events):
        """The outcomes that exist after more events landed; the stream is stopped in between."""
        rows = [(next(number), run, task, state, at(hour)) for run, task, state, hour in events]
        frame = spark.createDataFrame(rows, EVENT)
        frame.coalesce(1).write.parquet(f"{source}/{name}")
        live_monitor.start(spark, f"{source}/*", frame.schema, out, str(tmp_path / "checkpoint"), 7200, "1 hour", 1).awaitTermination()
        found = [(r.run_id, r.state, r.finished_at and r.finished_at.hour, r.duration_seconds) for r in spark.read.parquet(out).collect()]
        assert len(found) == len({x[0] for x in found})
        return {x[0]: x[1:] for x in found}

    assert after("a", ("lost", None, "RUNNING", 0), ("quick", "step", "SUCCEEDED", 0), ("quick", None, "SUCCEEDED", 1)) == {}
    # An earlier end arrives late and wins; the watermark is at 1:30, the first run's deadline at 2:00.
    assert after("b", ("early", None, "FAILED", 2), ("early", None, "RUNNING", 1), ("new", None, "RUNNING", 2.5)) == {
        "quick": ("SUCCEEDED", 1, 3600.0)
    }
    known = after("c", ("early", None, "SUCCEEDED", 1.75), ("new", None, "RUNNING", 4))
    assert known == {"quick": ("SUCCEEDED", 1, 3600.0), "lost": ("TIMEOUT", None, 7200.0), "early": ("SUCCEEDED", 1, 2700.0)}
    # Stragglers of reported runs, and an end after the deadline.
    known = after("d", ("quick", None, "FAILED", 5), ("lost", None, "SUCCEEDED", 5), ("new", None, "SUCCEEDED", 5), ("x", None, "RUNNING", 9))
    assert known.pop("new") == ("TIMEOUT", None, 7200.0)
    assert set(known) == {"quick", "lost", "early"}
