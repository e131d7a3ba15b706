"""Run monitor as a stream: state events -> one terminal outcome per run,
TIMEOUT when no terminal run-level event falls within ``timeout_seconds`` of
the run's first event.

Each micro-batch is reduced to one note per run (first event time, earliest
terminal run-level event), and the notes are appended. Reading the outcomes takes
the least of each run's notes, so late and repeated events, and a micro-batch
that is repeated after a stop, leave every run right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.exprs import TERMINAL_STATES, norm_state
from runlens.operators.events import DEFAULT_TIMEOUT_SECONDS

OUTCOME_COLUMNS = ["run_id", "state", "first_event_time", "finished_at", "duration_seconds"]


def reduce_events(events: DataFrame) -> DataFrame:
    """Per run: least and greatest event time and the earliest terminal run-level event."""
    st = norm_state("state")
    terminal = F.col("task_name").isNull() & st.isin(*TERMINAL_STATES)
    return events.groupBy("run_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.min(F.when(terminal, F.struct("event_time", "event_id", st.alias("state")))).alias("terminal"),
    )


def with_outcome(reduced: DataFrame, timeout_seconds: int) -> DataFrame:
    """Each run's outcome, and the time until which a terminal event counts."""
    deadline = F.col("first_event_time") + F.make_interval(secs=F.lit(timeout_seconds))
    inside = F.col("terminal").isNotNull() & (F.col("terminal.event_time") <= deadline)
    secs = (F.unix_micros("terminal.event_time") - F.unix_micros("first_event_time")) / 1e6
    return reduced.select(
        "run_id", "first_event_time", deadline.alias("deadline"),
        F.when(inside, F.col("terminal.state")).otherwise(F.lit("TIMEOUT")).alias("state"),
        F.when(inside, F.col("terminal.event_time")).alias("finished_at"),
        F.when(inside, F.greatest(F.lit(0.0), secs)).otherwise(F.lit(float(timeout_seconds))).alias("duration_seconds"),
    )


def start(spark: SparkSession, source: str, schema, output: str, checkpoint: str, available_now: bool = True):
    """Start the monitor from ``source`` (folder or glob of landed event
    files, read in arrival order); its notes go to the table at ``output``."""
    events = spark.readStream.schema(schema).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        reduce_events(batch).write.mode("append").parquet(output)

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read(spark: SparkSession, output: str, timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS, ended: bool = True) -> DataFrame:
    """One outcome per run. While events still come (``ended`` false), runs
    without an outcome are left out until event time has passed their deadline."""
    notes = spark.read.parquet(output)
    least = notes.groupBy("run_id").agg(F.min("first_event_time").alias("first_event_time"), F.min("terminal").alias("terminal"))
    outcomes = with_outcome(least, timeout_seconds)
    if not ended:
        now = notes.agg(F.max("last_event_time")).first()[0]
        outcomes = outcomes.filter(F.col("finished_at").isNotNull() | (F.col("deadline") < F.lit(now)))
    return outcomes.select(*OUTCOME_COLUMNS)
