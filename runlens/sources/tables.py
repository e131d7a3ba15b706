"""Readers for the tables the jobs consume.

Every table is one Parquet dataset ``<table_dir>/<name>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the scan, so callers
simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files of a folder or glob, each whole: object_key (its path) and body."""
    return spark.read.text(path, wholetext=True).selectExpr("_metadata.file_path as object_key", "value as body")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_path(table_dir: str, name: str) -> str:
    """Path a file stream reads for a table: its folder of landed files, or a
    one-file glob when the table is a single Parquet file."""
    import os

    path = table_path(table_dir, name)
    if os.path.isfile(path):
        return path[:-1] + "[t]"
    return path
