"""Documents kept as one file each, found through an index of their ids.

Other programs read such folders file by file. The index is a table, so a few
documents are found without listing the folder or opening any other file.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_name(doc_id: Column, suffix: str = ".txt") -> Column:
    """A document's file: its id and the suffix, with slashes (and percent signs) written as in addresses."""
    safe = F.replace(F.replace(doc_id, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    return F.concat(safe, F.lit(suffix))


def write_document_files(docs: DataFrame, folder: str, suffix: str = ".txt") -> DataFrame:
    """Write each ``body`` of ``docs`` (doc_id, body) to a file of its own in ``folder``.

    ``doc_id`` must be unique. The folder is a path or address that Arrow opens too
    (local, hdfs, s3, gs). Writing a file again changes nothing, so a repeated task
    does no harm. Returns the index, doc_id and file, which lies beside the folder.
    """

    def write(batches):
        files, at = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(at)
        for batch in batches:
            for name, body in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                with files.open_output_stream(f"{at}/{name}") as out:
                    out.write((body or "").encode())
            yield batch.select([0, 1])

    named = docs.select("doc_id", file_name(F.col("doc_id"), suffix).alias("file"), "body")
    index = f"{folder.rstrip('/')}-index"
    named.mapInArrow(write, "doc_id string, file string").write.parquet(index)
    return docs.sparkSession.read.schema("doc_id string, file string").parquet(index)


def read_document_files(index: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """doc_id and body of the ``wanted`` documents (doc_id) that the index names; no other file is opened."""

    def read(batches):
        files, at = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for doc_id, name in zip(*(x.to_pylist() for x in batch.columns)):
                with files.open_input_stream(f"{at}/{name}") as source:
                    body = source.read().decode()
                yield pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.array([body])], ["doc_id", "body"])

    found = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    return found.select("doc_id", "file").mapInArrow(read, "doc_id string, body string")
