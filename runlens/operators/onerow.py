"""Attach the columns of a one-row aggregate (a total, a range, a count) to
every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` added to each row.

    ``one_row`` is a global aggregate (exactly one row), so it is broadcast
    and matched on a constant key: the join adds columns and never
    multiplies rows.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
