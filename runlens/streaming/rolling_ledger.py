"""Rolling ledger as a stream: result rows are typed as they land and appended
to a ledger table; a re-delivered row adds nothing, whenever it arrives.

Each micro-batch is compared with the stored rows of its own months, so no
streaming state grows, and one that is repeated after a stop writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators.ledger import LEDGER_COLUMNS, typed_ledger
from runlens.sources.growing import append_new, month_of_batch

KEYS = ["source_file", "row_seq"]


def start(spark: SparkSession, source: str, schema, output: str, checkpoint: str, available_now: bool = True):
    """Start the stream from ``source`` (folder or glob of landed files) into
    the ledger table at ``output``; returns the StreamingQuery."""
    raw = spark.readStream.schema(schema).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = typed_ledger(batch, extra=False).select(*LEDGER_COLUMNS)
        append_new(batch.sparkSession, output, typed, month_of_batch(), KEYS)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*LEDGER_COLUMNS)


def stream_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "source_file", "row_seq", "batch_id", "suite", "dataset_name", "run_id", "state",
        "finished_at", "duration_seconds", "metrics_blob",
    )
