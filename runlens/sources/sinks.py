"""Writers. Outputs are tables, partitioned for pruning, never one file per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TEXT_END = "\x1e\n"  # the ASCII record separator before the line's end


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Parquet table partitioned by ``by``.

    Rows are brought together by the partition columns, so each value gets few
    files; adaptive execution splits a value that holds very many rows.
    """
    df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).partitionBy(*by).parquet(path)


def write_csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV, NULL written as an empty cell, JSON-safe quoting, outer white space kept."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_text_by(df: DataFrame, path: str, text_col: str, by: str, mode: str = "overwrite") -> None:
    """One text output per value of ``by`` (for example per format).

    Texts of several lines end with ``TEXT_END``; read them back with it as ``lineSep``.
    """
    df.select(by, F.col(text_col).alias("value")).write.mode(mode).partitionBy(by).text(path, lineSep=TEXT_END)
