"""Best-fit packing of documents into sequences, with certified bin counts.

Pieces are dealt into partitions and each partition runs best-fit decreasing.
Dual-feasible functions turn the piece lengths into a lower bound of the number
of sequences they need: a partition that meets its bound is certified. Sequences
with gaps in other partitions are opened again: their pieces are exchanged
between partitions and packed anew, until nothing is left to gain.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import saved
from runlens.llm.tokens import runs, text_encoder, tokenizer_text

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"
MOST_PIECES, FEWEST_PIECES = 50_000, 256  # in a partition


def partition_count(pieces: int) -> int:
    """32 partitions, fewer if they'd get few pieces each, more if they'd get too many."""
    return max(1, min(32, pieces // FEWEST_PIECES), -(-pieces // MOST_PIECES))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids (with ``end_id``) as pieces of at most ``capacity``; a null text counts as empty."""
    spec = tokenizer_text(tokenizer)
    names = [x.split()[0] for x in PIECES.split(", ")]

    def cut(batches):
        encode, end = text_encoder(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, texts in runs(batch.column(1), 1 << 23):
                ids, bounds = encode(texts)
                rows = []
                for key, (a, b) in zip(keys[first : first + len(texts)], itertools.pairwise(bounds.tolist())):
                    for i, at in enumerate(range(a, b + 1, capacity)):
                        length = min(capacity, b + 1 - at)
                        checksum = zlib.crc32(ids[at : min(at + length, b)])
                        if at + length > b:
                            checksum = zlib.crc32(end, checksum)
                        rows.append((key, i, at - a, length, checksum))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(cut, PIECES)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the bins that pieces of these lengths need.

    Two families of dual-feasible functions: for each threshold t, pieces over
    capacity - t count as full and those under t as nothing; and lengths rounded
    down to multiples of capacity / (k + 1), counted in k-ths.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    pieces, tokens = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, tokens[np.maximum(t - 1, 0)], 0)
    by_threshold = capacity * (pieces[-1] - pieces[capacity - t]) + tokens[capacity - t] - below
    best = int(-(-by_threshold.max() // capacity))
    sizes = np.arange(capacity + 1)
    for k in range(1, 33):
        whole, rest = np.divmod((k + 1) * sizes, capacity)
        # in units of capacity * k: a length that is no multiple counts its whole steps, a multiple itself
        worth = np.where(rest == 0, k * sizes, capacity * whole)
        best = max(best, int(-(-(count * worth).sum() // (capacity * k))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, into the fullest bin that still has room.

    ``spaces`` has a bit for every amount of free space that some bin has, so the
    least one that suffices is its lowest bit above the length.
    """
    bins = np.zeros(len(lengths), "i8")
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            one = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, one, opened = capacity, opened, opened + 1
        bins[i] = one
        if space > length:
            free[space - length].append(one)
            spaces |= 1 << (space - length)
    return bins


class PartitionPacker:
    """Packs one partition and says which sequences stay closed."""

    def __init__(self, capacity: int, last: bool):
        self.capacity, self.last = capacity, last

    def __call__(self, pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_numpy()
        bins = best_fit_decreasing(lengths, self.capacity)
        filled = np.bincount(bins, weights=lengths).astype("i8")
        gaps = self.capacity - filled
        certified = len(filled) == least_bins(lengths, self.capacity)
        # A certified partition can only gain with what others leave over: it opens its emptiest sequence.
        opened = (np.arange(len(gaps)) == gaps.argmax()) if certified else gaps > 0
        if self.last:
            opened[:] = False
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(np.r_[0, lengths[order]])[:-1]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = np.zeros(len(bins), "i8")
        offset[order] = before - before[first][np.cumsum(first) - 1]
        return pieces.append_column("bin", pa.array(bins)).append_column("offset", pa.array(offset)).append_column(
            "closed", pa.array(~opened[bins])
        )


def packed_by(packer: PartitionPacker):
    return lambda rows: packer(rows)


def pack(pieces: DataFrame, capacity: int, rounds: int = 4) -> DataFrame:
    """Places pieces in as few sequences of ``capacity`` as it can.

    Adds sequence_id and offset (gapless from 0) to doc_id, piece, start, length
    and ids_crc32. Full pieces are sequences of their own. Repeated rows are
    pieces like any other; an empty table gives no rows.
    """
    number = lambda level, *parts: F.concat_ws("-", F.lit(level), *parts)
    columns = [x.split()[0] for x in PIECES.split(", ")]
    full = pieces.filter(F.col("length") == capacity)
    done = [full.select(*columns, number(0, F.monotonically_increasing_id()).alias("sequence"), F.lit(0).cast("long").alias("offset"))]
    left, count = pieces.filter(F.col("length") < capacity), None
    for level in range(1, rounds + 1):
        before, count = count, left.count()
        if not count:
            break
        partitions = partition_count(count)
        last = level == rounds or partitions == 1 or count == before
        part = F.pmod(F.xxhash64(F.lit(level), "doc_id", "piece", "start", F.monotonically_increasing_id()), F.lit(partitions))
        packed = left.select(*columns).withColumn("part", part.cast("int")).groupBy("part").applyInArrow(
            packed_by(PartitionPacker(capacity, last)), f"{PIECES}, part int, bin long, offset long, closed boolean"
        )
        packed = saved(packed, f"packed-{level}")
        done.append(packed.filter("closed").select(*columns, number(level, "part", "bin").alias("sequence"), "offset"))
        if last:
            break
        left = packed.filter("not closed")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    # level, partition and bin as one number: the names are short and distinct
    parts = F.split("sequence", "-")
    level, part, one = (F.coalesce(F.get(parts, F.lit(i)).cast("long"), F.lit(0).cast("long")) for i in range(3))
    single = F.shiftleft(part, 3)
    several = F.shiftleft(F.shiftleft(part, 20) + one, 3) + level
    return out.select(*columns, F.when(level == 0, single).otherwise(several).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenize whole ``text``s, cut those over ``capacity`` and pack all pieces.

    A row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Null texts count as empty, so every document has a piece.
    """
    return pack(saved(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
