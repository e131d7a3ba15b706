"""Small DataFrame helpers shared by the operators of this subpackage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from runlens.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so losing
    an executor costs no earlier step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)
