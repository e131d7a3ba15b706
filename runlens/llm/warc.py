"""Web pages as WARC archives, and a reader that splits archives by byte range.

Each record is a gzip member of its own. The reader's tasks scan a byte range
for the gzip magic number, check a candidate by decoding it up to the WARC
version line, and own the records that start inside their range, so an archive
of any size is read by many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.frames import saved

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 16
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def record_id(page_id: int | None) -> str:
    """A page's id as a UUID, from which the reader takes it back."""
    return f"<urn:uuid:{uuid.UUID(int=(1 << 127) if page_id is None else page_id % (1 << 64))}>"


def page_of(name: str) -> int | None:
    value = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    return None if value >> 127 else value - (1 << 64 if value >> 63 else 0)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; with ``original``, a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head["WARC-Refers-To"] = record_id(original)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str, least_revisit: int = 1000) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in ``path``.

    Of equal payloads of at least ``least_revisit`` bytes the one with the largest
    page_id is stored, the others revisit it. A null html is an empty payload, a
    null url ``about:blank``; rows that repeat a page_id are records each, and
    those of the stored page's id are all stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.filter(F.length("payload") >= least_revisit)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    repeated = saved(repeated.filter("copies > 1").select("digest", "original"), "repeated-payloads")
    original = F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("original")
    linked = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", original)

    def records(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    found = member(record(*row.values(), date))
                    # Spark's text writer ends each row with one byte. A member of less than 16 MB
                    # ends with a zero byte, so that byte is left to the writer; after a larger one
                    # comes an empty member, which does too.
                    out.append((found if found[-1] == 0 else found + member(b""))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    text = linked.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", "\0").text(path)


def decode_member(file: io.BufferedReader, at: int) -> tuple[bytes | None, int]:
    """The WARC record in the gzip member at ``at`` and the member's length; (None, 1) if there is none."""
    file.seek(at)
    unpacker, parts, read, size = zlib.decompressobj(31), [], 0, 0
    while not unpacker.eof:
        packed = file.read(READ)
        try:
            part = unpacker.decompress(packed)
        except zlib.error:
            return None, 1
        parts.append(part)
        read, size = read + len(packed), size + len(part)
        if len(parts) == 1 and part and not part.startswith(b"WARC/"[: len(part)]) or not packed:
            return None, 1
    length = read - len(unpacker.unused_data)
    return (b"".join(parts), length) if size else (None, length)


def records_in_range(file: io.BufferedReader, begin: int, end: int):
    """Records of an archive whose gzip members start in [begin, end)."""
    at = begin
    while at < end:
        file.seek(at)
        ahead = file.read(READ)
        found = ahead.find(MAGIC)
        if found < 0:
            if len(ahead) < len(MAGIC):
                return
            at += len(ahead) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        data, length = decode_member(file, at)
        if data is not None:
            yield data
        at += length


def parse_record(data: bytes) -> dict:
    """A record's fields; the digest of a stored payload is that of its bytes."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stored = fields["WARC-Type"] == "response"
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    declared = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if stored else page_of(fields["WARC-Refers-To"]),
        "payload_bytes": len(payload) if stored else int(length),
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else declared,
        "payload": payload if stored else None,
    }


def open_file(path: str) -> io.BufferedReader:
    """A file of a store that Spark and Arrow both know, by its URI."""
    uri = "file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file:///") else path
    files, name = pyarrow.fs.FileSystem.from_uri(uri)
    return io.BufferedReader(files.open_input_file(name), 1 << 20)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, split_bytes: int = 16 << 20) -> DataFrame:
    """A row per record of the archives in ``path``, in splits of ``split_bytes``.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and, unless ``payloads`` is off, the stored payload (null for revisits).
    """
    columns = [x.split()[0] for x in RECORD.split(", ")][: None if payloads else -1]
    schema = ", ".join(RECORD.split(", ")[: len(columns)])
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in schema.split(", "))])

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    out, size = [], 0
                    for data in records_in_range(file, row["begin"], row["begin"] + split_bytes):
                        out.append({k: v for k, v in parse_record(data).items() if k in columns})
                        size += len(data) if payloads else 100
                        if size > 1 << 20:
                            yield pa.RecordBatch.from_pylist(out, schema=arrow)
                            out, size = [], 0
                    if out:
                        yield pa.RecordBatch.from_pylist(out, schema=arrow)

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.select("path", begin.alias("begin"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(scan, schema)
