"""Tables that only grow.

New rows are appended by month; stored files are never rewritten, so a stop at any
moment loses nothing. Rows that the table already holds aren't added again, which
makes it safe to repeat an append that a stop cut short.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from runlens.sources.sinks import write_partitioned
from runlens.sources.tables import path_exists

MONTH = "stored_month"
NO_MONTH = "other"


def month_of_batch(batch_id: str = "batch_id") -> Column:
    """The month that a batch id starts with."""
    return F.regexp_extract(F.coalesce(batch_id, F.lit("")), r"^\d{6}", 0)


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows with their month; none before the first append."""
    whole = StructType(list(schema)).add(MONTH, StringType())
    return spark.read.schema(whole).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], whole)


def append_new(spark: SparkSession, path: str, rows: DataFrame, month: Column, keys: Sequence[str] | None = None) -> None:
    """Append the rows whose ``keys`` the table doesn't hold yet, one for each key.

    Without keys whole rows are compared and repeats count: a row that comes
    three times is stored three times, and not again by the same append.
    ``month`` must follow from the compared columns; only months between the least
    and the greatest of ``rows`` are read.
    """
    new = rows.withColumn(MONTH, F.when(month != "", month).otherwise(NO_MONTH))
    first, last = new.agg(F.min(MONTH), F.max(MONTH)).first()
    if first is None:
        return
    old = stored_rows(spark, path, rows.schema).filter(F.col(MONTH).between(first, last))
    if keys is None:
        added = new.exceptAll(old)
    else:
        held = old.select(*[F.col(k).alias(f"held_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys])
        added = new.dropDuplicates(list(keys)).join(held, same, "left_anti")
    write_partitioned(added, path, [MONTH], mode="append")
