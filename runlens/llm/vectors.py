"""Vector tables: which rows can be searched, and searching them in blocks.

A search compares a set of queries with every row. Rows and queries are dealt
into blocks of bounded size and every row block meets every query block in one
task, so neither side has to fit into a task or be broadcast, and a vector that
a third of the rows share is spread over as many tasks as its rows need.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
LEAST_BLOCKS = 32


def finite(vector: str) -> Column:
    """The vector and all its components are there and finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, number)


def of_usual_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """Rows whose vector has the most frequent length (ties: the shorter one),
    with that length and their number; distances between lengths don't exist."""
    usual = (
        rows.groupBy(F.size(vector).alias("length")).count()
        .orderBy(F.col("count").desc(), "length").limit(1).collect()
    )
    if not usual:
        return rows, 0, 0
    return rows.filter(F.size(vector) == usual[0]["length"]), usual[0]["length"], usual[0]["count"]


def matrix(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(dtype)


def block_count(rows: int) -> int:
    return max(LEAST_BLOCKS, -(-rows // ROWS_PER_BLOCK))


def search_in_blocks(
    rows: DataFrame,
    row_blocks: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``search(row block, query block)`` for every pair of blocks.

    ``rows`` carry their block number in ``row_block``. Each row is sent once
    per query block and each query once per row block.
    """
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    left = rows.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")
    ).withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    keys = ["row_block", "query_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: search(a, b), schema)


def first_per_query(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` finds of each query, numbered from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
