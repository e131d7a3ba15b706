"""Result CSV files of many batches read together by column name.

Files differ in their columns and the order of them. Each record keeps its cells
in a map keyed by its own file's header, and is numbered within its own file, so
a file that lands later changes no row of the others.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells may be as long as a file.
csv.field_size_limit(2**31 - 1)


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text without its byte-order mark, blank lines left out."""
    return filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))


def distinct_names(names: Iterable[str], fold: Callable[[str], str] = str) -> list[str]:
    """``names``, of which those that repeat get '.1', '.2' and so on, skipping names in use."""
    names = list(names)
    given, used, out = {fold(x) for x in names}, set(), []
    for name in names:
        new, n = name, 0
        while fold(new) in used or (n and fold(new) in given):
            n += 1
            new = f"{name}.{n}"
        used.add(fold(new))
        out.append(new)
    return out


def csv_files(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("object_key").endswith(".csv") & F.col("body").isNotNull()).select("object_key", "body")


def result_headers(objects: DataFrame) -> DataFrame:
    """object_key and column names, in order, of each '.csv' object with a body."""

    def parse(batches):
        for batch in batches:
            names = [distinct_names(next(csv_records(body), [])) for body in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string()))], ["object_key", "names"])

    return csv_files(objects).mapInArrow(parse, "object_key string, names array<string>")


def result_records(objects: DataFrame) -> DataFrame:
    """object_key, record_no (from 1) and cells of each record in the '.csv' objects.

    ``objects`` has object_key and body. Empty and missing cells are left out of
    the map. A record with more cells than its header has null cells: no column
    can be named for them. Objects without a body give no rows.
    """

    def parse(batches):
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                records = csv_records(body)
                names = distinct_names(next(records, []))
                rows = [[(k, v) for k, v in zip(names, x) if v] if len(x) <= len(names) else None for x in records]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(rows), pa.string()), pa.array(range(1, len(rows) + 1), pa.int64()), pa.array(rows, pa.map_(pa.string(), pa.string()))],
                    ["object_key", "record_no", "cells"],
                )

    return csv_files(objects).mapInArrow(parse, "object_key string, record_no bigint, cells map<string,string>")


# Columns of a batch's result file. Every cell is text: one that looks numeric in
# one file and not in another can't change a column's type between batches.
LEDGER_TEXT_COLUMNS = (
    "batch_id suite dataset_id dataset_name task_type label_column train_data_file_key "
    "optimization_metric run_name top_n preset run_id state started_at finished_at "
    "duration_seconds error metrics_blob leaderboard_html_path leaderboard_scores_path "
    "experiment_fingerprint"
).split()


def ledger_rows(records: DataFrame) -> DataFrame:
    """Records of result files as raw ledger rows, ready for typing; ``row_seq`` counts from 0 in each file."""
    return records.filter("cells is not null").select(
        F.col("object_key").alias("source_file"), (F.col("record_no") - 1).alias("row_seq"),
        *[F.col("cells")[c].alias(c) for c in LEDGER_TEXT_COLUMNS if c != "top_n"],
        F.col("cells")["top_n"].try_cast("int").alias("top_n"),
    )


def with_named_columns(records: DataFrame) -> DataFrame:
    """Records with a text column for every header name, null where a file lacks it.

    Names that equal another one, or differ from it only in case, get '.1', '.2'.
    """
    names = sorted(r.name for r in records.select(F.explode(F.map_keys("cells")).alias("name")).distinct().collect())
    columns = distinct_names(["object_key", "record_no", *names], str.lower)[2:]
    return records.select("object_key", "record_no", *[F.col("cells")[n].alias(c) for n, c in zip(names, columns)])
