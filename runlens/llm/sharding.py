"""Contiguous shards of near-equal size.

Each partition adds up the sizes of its own rows. The totals of all partitions,
one number each, give the bytes before every partition and so before every row,
and the shards are cut where equal shares of all bytes end. No row is shuffled
or sorted, so neither a frequent source nor a text with many copies matters.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.frames import saved

PLACE = [T.StructField("part", T.IntegerType()), *(T.StructField(x, T.LongType()) for x in ("row", "before", "size"))]


def number_rows(batches):
    """Adds each row's partition, its number there, and the bytes before it there."""
    part, row, before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column(0).to_numpy(zero_copy_only=False)
        ends = before + np.cumsum(sizes)
        places = [np.full(len(sizes), part, "i4"), np.arange(row, row + len(sizes)), ends - sizes]
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), *batch.columns], [*(x.name for x in PLACE), "doc"])
        row, before = row + len(sizes), int(ends[-1]) if len(sizes) else before


def write_shards(docs: DataFrame, path: str, shards: int, row_bytes: int = 16) -> DataFrame:
    """Write ``docs`` to ``path`` in ``shards`` folders of near-equal size and read them back.

    A row's size is the UTF-8 bytes of its ``text`` (none for a null) plus
    ``row_bytes``, at least 1. Shards follow the order of the rows in ``docs``;
    sort them first for another one. A row lies in the shard that holds its
    middle byte, so a shard misses its share by at most one row's size at either
    end. Returns ``shard``, ``slot`` (from 0 without gaps), ``size`` and the whole
    row as ``doc``, whatever its columns are called. Repeated rows are placed one
    by one; an empty table gives no rows; a shard smaller than a row may be empty.
    """
    if shards < 1 or row_bytes < 1:
        raise ValueError("shards and row_bytes must be at least 1")
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + row_bytes).cast("long").alias("size")
    rows = docs.select(size, F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("doc"))
    numbered = saved(rows.mapInArrow(number_rows, T.StructType([*PLACE, rows.schema["doc"]])), "numbered")

    totals = sorted(numbered.groupBy("part").agg(F.sum("size"), F.count("*")).collect())  # a row per partition
    bytes_before = list(itertools.accumulate((x[1] for x in totals), initial=0))
    rows_before = itertools.accumulate((x[2] for x in totals), initial=0)
    starts = [(part, *start) for (part, _, _), start in zip(totals, zip(bytes_before, rows_before))]
    starts = spark.createDataFrame(starts, "part int, bytes_before long, rows_before long")

    middle = (F.col("bytes_before") + F.col("before")).cast("decimal(19,0)") * 2 + F.col("size")
    placed = numbered.join(F.broadcast(starts), "part").select(
        F.floor(middle * shards / (2 * max(1, bytes_before[-1]))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("place"), "size", "doc",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row per shard
    placed = placed.join(F.broadcast(first), "shard").select("shard", (F.col("place") - F.col("first")).alias("slot"), "size", "doc")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path).select("shard", "slot", "size", "doc")
