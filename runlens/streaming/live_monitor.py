"""A monitor that reports each run's outcome as soon as it is certain.

Every run keeps its first event time and its earliest terminal event as keyed
state with an event-time timer. The timer fires when the watermark passes the
terminal event, or the run's deadline if none came: then no earlier event can
follow, and the monitor appends the outcome or a TIMEOUT. State and output are
bound to the stream's checkpoint, so a stop neither loses nor repeats a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runlens.functions.exprs import TERMINAL_STATES, norm_state
from runlens.operators.events import DEFAULT_TIMEOUT_SECONDS
from runlens.streaming.run_monitor import OUTCOME_COLUMNS

# Times are microseconds since 1970; a run without a terminal event has none of its fields.
RUN_STATE = "first long, ended long, ended_id string, ended_state string, reported boolean"
REPORT = "run_id string, state string, first long, ended long"
NONE = (None, None, None)
DAY = 86_400_000_000


def follow(timeout: int, memory: int):
    """The state function, with the time until a deadline and for which a reported run is remembered."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, *end, reported = state.get if state.exists else (None, *NONE, False)
        if state.hasTimedOut:
            if reported:
                state.remove()
                return
            in_time = end[0] is not None and end[0] <= first + timeout
            outcome = (end[2], end[0]) if in_time else ("TIMEOUT", None)
            reported = True
            report = pd.DataFrame({"run_id": [key[0]], "state": [outcome[0]], "first": [first], "ended": pd.array([outcome[1]], "Int64")})
            yield report
        for batch in batches:
            if reported or batch.empty:
                continue
            times = [int(batch["time"].min()), *([] if first is None else [first])]
            first = min(times)
            ends = batch[batch["terminal"].notna()]
            found = [(int(t), i, s) for t, i, s in zip(ends["time"], ends["event_id"], ends["terminal"])]
            if found or end[0] is not None:
                end = min([*found, *([tuple(end)] if end[0] is not None else [])], key=lambda x: x[:2])
        state.update((first, *end, reported))
        due = first + timeout
        if reported:
            due += memory
        elif end[0] is not None:
            due = min(due, end[0])
        state.setTimeoutTimestamp(max(due // 1000, state.getCurrentWatermarkMs()) + 1)

    return step


def reports(events: DataFrame, timeout_seconds: int, lateness: str, memory_days: int) -> DataFrame:
    """The outcomes of a stream of events, each appended once it is certain."""
    state = norm_state("state")
    terminal = F.when(F.col("task_name").isNull() & state.isin(*TERMINAL_STATES), state)
    noted = events.withWatermark("event_time", lateness).select(
        "run_id", "event_time", F.unix_micros("event_time").alias("time"), F.col("event_id").cast("string").alias("event_id"), terminal.alias("terminal")
    )
    found = noted.groupBy("run_id").applyInPandasWithState(
        follow(timeout_seconds * 1_000_000, memory_days * DAY), REPORT, RUN_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    seconds = F.greatest(F.lit(0.0), (F.col("ended") - F.col("first")) / 1e6)
    return found.select(
        "run_id", "state", F.timestamp_micros("first").alias("first_event_time"), F.timestamp_micros("ended").alias("finished_at"),
        F.when(F.col("ended").isNull(), float(timeout_seconds)).otherwise(seconds).alias("duration_seconds"),
    )


def start(
    spark: SparkSession, source: str, schema, output: str, checkpoint: str, timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS,
    lateness: str = "8 days", memory_days: int = 30, available_now: bool = True,
):
    """Follow the event files that land in ``source`` and append outcomes to the table at ``output``.

    Events that come later than ``lateness`` after newer ones are left out. A
    reported run is remembered for ``memory_days`` after its deadline, so that
    stragglers don't report it again.
    """
    events = spark.readStream.schema(schema).parquet(source)
    found = reports(events, timeout_seconds, lateness, memory_days).select(*OUTCOME_COLUMNS)
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)
