"""Token-id files in patched frame-of-reference blocks.

A dataset is a folder of Parquet files. Each row is a segment: whole documents
in ascending id order, their ids packed in blocks of 1024. A block stores its
smallest id, the offsets from it at the width that most of them need (a
percentile), and the offsets that need more in an exception list. ``starts``
indexes where each block begins, so a range of ids is read without unpacking
the rest.

Block layout, little-endian: smallest id u32, width u8, exceptions u16, packed
offsets (16 lanes of 64 values, width x 16 words u64), positions u16 each,
offsets u32 each.
"""

from __future__ import annotations

import itertools


import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tokens import runs, text_encoder, tokenizer_text

BLOCK, LANES = 1024, 16
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
SEGMENT = "shard int, start long, doc_ids array<long>, lengths array<long>, starts binary, payload binary"
SEGMENT_IDS = 1 << 20


def to_words(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 1024) values below 2^width to (blocks, width * 16) words."""
    lanes = values.reshape(len(values), 64, LANES).astype("<u8")
    words = np.zeros((len(values), width + 1, LANES), "<u8")
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return words[:, :width].reshape(len(values), -1)


def from_words(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.zeros((len(words), 64, LANES), "<u8")
    words = words.reshape(len(words), width, LANES)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        lanes[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK).astype("<u4")


def pack(ids: np.ndarray, share: float = 0.9) -> tuple[bytes, bytes]:
    """Block starts and blocks of ``ids``; ``share`` of a block's offsets fit its width."""
    if not len(ids):
        return b"", b""
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(1)
    offsets = blocks - least[:, None]
    at = int(share * (BLOCK - 1))
    widths = np.ceil(np.log2(np.partition(offsets, at, axis=1)[:, at].astype("f8") + 1)).astype(int)
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        words = to_words(offsets[own] & np.uint32((1 << int(width)) - 1), int(width))
        for i, row in zip(own.tolist(), words):
            packed[i] = row.tobytes()
    block, position = np.nonzero(offsets.astype("u8") >> widths[:, None].astype("u8"))
    ends = np.searchsorted(block, np.arange(len(blocks) + 1))
    head = np.zeros(len(blocks), HEAD)
    head["least"], head["width"], head["exceptions"] = least, widths, np.diff(ends)
    out = []
    for i, (start, end) in enumerate(itertools.pairwise(ends.tolist())):
        odd = position[start:end]
        out.append(head[i].tobytes() + packed[i] + odd.astype("<u2").tobytes() + offsets[i, odd].tobytes())
    starts = np.cumsum([0, *map(len, out)])[:-1].astype("<u8")
    return starts.tobytes(), b"".join(out)


def unpack(starts: bytes, payload: bytes, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of a segment; only the blocks that hold them are unpacked."""
    if count <= 0:
        return np.zeros(0, "<u4")
    index = np.frombuffer(starts, "<u8")[first // BLOCK : (first + count - 1) // BLOCK + 1].astype(int)
    head = np.concatenate([np.frombuffer(payload, HEAD, 1, at) for at in index.tolist()])
    out = np.zeros((len(index), BLOCK), "<u4")
    for width in np.unique(head["width"]).tolist():
        own = np.flatnonzero(head["width"] == width)
        words = [np.frombuffer(payload, "<u8", width * LANES, at + HEAD.itemsize) for at in index[own].tolist()]
        out[own] = from_words(np.stack(words), width)
    for i in np.flatnonzero(head["exceptions"]).tolist():
        n, at = int(head["exceptions"][i]), index[i] + HEAD.itemsize + 8 * LANES * int(head["width"][i])
        out[i, np.frombuffer(payload, "<u2", n, at)] = np.frombuffer(payload, "<u4", n, at + 2 * n)
    out += head["least"][:, None]
    return out.ravel()[first % BLOCK : first % BLOCK + count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each whole ``text`` and write the ids, each document's followed by ``end_id``, to ``path``.

    Files and rows are in ascending ``doc_id`` order; a repeated id's documents
    follow each other by text, null ids come first, a null text counts as empty.
    """
    spec = tokenizer_text(tokenizer)

    def segments(batches):
        encode, shard, start = text_encoder(spec), TaskContext.get().partitionId(), 0
        ids, lengths, parts, size = [], [], [], 0
        end = np.array([end_id], "<u4")

        def segment():
            starts, payload = pack(np.concatenate(parts))
            row = {"shard": shard, "start": start, "doc_ids": ids, "lengths": lengths, "starts": starts, "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, texts in runs(batch.column(1)):
                found, bounds = encode(texts)
                for key, (a, b) in zip(keys[at : at + len(texts)], itertools.pairwise(bounds.tolist())):
                    ids.append(key)
                    lengths.append(b - a + 1)
                    parts += (found[a:b], end)
                    size += b - a + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        start += size
                        ids, lengths, parts, size = [], [], [], 0
        if ids:
            yield segment()

    longs = pa.list_(pa.int64())
    arrow = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("starts", pa.binary()), ("payload", pa.binary())])
    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each shard: a row per written file, so a small table."""
    stored = spark.read.parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)
    sizes = sorted((r["shard"], r["size"]) for r in stored.groupBy("shard").agg(F.sum(length).alias("size")).collect())
    starts = itertools.accumulate((size for _, size in sizes), initial=0)
    return spark.createDataFrame([(shard, at) for (shard, _), at in zip(sizes, starts)], "shard int, before long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document in the files: doc_id, start (ids of all documents before it), ids as bytes."""

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["starts"], row["payload"], 0, sum(row["lengths"])).tobytes()
                ends = np.cumsum(row["lengths"]).tolist()
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["before"] + row["start"] + at for at in begins], pa.int64()),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    stored = spark.read.parquet(path).join(F.broadcast(shard_starts(spark, path)), "shard")
    return stored.mapInArrow(documents, "doc_id long, start long, ids binary")


def read_token_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole dataset, by the block index."""
    stored = spark.read.parquet(path).join(F.broadcast(shard_starts(spark, path)), "shard")
    begin = F.col("before") + F.col("start")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)
    rows = stored.filter((begin < start + count) & (begin + size > start)).select(begin.alias("at"), size.alias("size"), "starts", "payload")
    parts = [np.zeros(0, "<u4")]
    for row in sorted(rows.collect(), key=lambda r: r["at"]):
        first = max(0, start - row["at"])
        parts.append(unpack(bytes(row["starts"]), bytes(row["payload"]), first, min(row["size"], start + count - row["at"]) - first))
    return np.concatenate(parts)


def with_checksum(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of documents read from token files."""
    return documents.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


