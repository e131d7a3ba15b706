"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 4 bits agree in at least 4 of
their 8 bytes. An inverted index by byte position finds them: its keys are the
bytes at three positions at once, for 20 choices of positions such that any 4
positions contain one of them, which keeps the posting lists short. For each
pair that meets in a list the shared positional bytes are tallied, pairs with
fewer than the guaranteed number go, and the rest are verified bit by bit.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import components
from runlens.llm.frames import saved
from runlens.llm.members import possible_members

BYTES = 8


def position_sets() -> list[tuple[int, int, int]]:
    """Triples of byte positions of which any 4 positions contain one: with the
    positions in three rings, those within a ring and two with one of the next."""
    rings = [(0, 1, 2), (3, 4, 5), (6, 7)]
    out = [x for ring in rings for x in itertools.combinations(ring, 3)]
    for own, after in zip(rings, rings[1:] + rings[:1]):
        out += [(*pair, one) for pair in itertools.combinations(own, 2) for one in after]
    return out


def fingerprint(text: str, words_per_shingle: int = 4) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    fewer words than a shingle are one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(1, len(words) - words_per_shingle + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    counts, total = np.zeros(64, "i8"), last
    while chunk := [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in itertools.islice(spans, 1 << 16)]:
        counts += np.unpackbits(np.array(chunk, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, *others: str) -> DataFrame:
    """doc_id, print (the fingerprint of each whole ``text`` as a long) and ``others``, columns of longs; a null text has no words."""

    def mark(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            own = np.array([fingerprint(x, words_per_shingle) for x in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own), *batch.columns[2:]], ["doc_id", "print", *others])

    text = F.coalesce("text", F.lit("")).alias("text")
    schema = ", ".join(f"{x} long" for x in ("doc_id", "print", *others))
    return docs.select(F.col("doc_id").cast("long"), text, *others).mapInArrow(mark, schema)


def linked(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint of one posting list, the position of the first in its component."""
    apart = prints[:, None] ^ prints
    shared = (apart[..., None].view("u1") == 0).sum(-1, dtype="u1")
    near = (shared >= BYTES - most_bits) & (np.bitwise_count(apart) <= most_bits)
    first = near.argmax(1)
    while True:
        # the least label among neighbours, then that label's own
        after = np.array([first[row].min() for row in near])
        after = after[after]
        if (after == first).all():
            return first
        first = after


class PostingLinks:
    """Reads posting lists in key order and yields links of each list's components.

    A component of n fingerprints in a list gives n - 1 links, not all its pairs.
    Lists over ``longest`` are passed on whole, as rows without a partner.
    """

    SCHEMA = "key long, print long, a long, b long"

    def __init__(self, most_bits: int, longest: int):
        self.most_bits, self.longest = most_bits, longest

    def __call__(self, batches):
        kept, passed = np.zeros((3, 0), "i8"), None
        for batch in batches:
            kept = np.concatenate([kept, np.stack([x.to_numpy() for x in batch.columns])], axis=1)
            if not kept.shape[1]:
                continue
            last = np.searchsorted(kept[0], kept[0, -1])
            if kept[0, 0] == passed:
                end = np.searchsorted(kept[0], passed, side="right")
                yield self.rows(kept[0, :end], kept[1, :end], kept[2, :end])
                kept, last = kept[:, end:], max(0, last - end)
            yield from self.lists(kept[:, :last])
            kept = kept[:, last:]
            if kept.shape[1] > self.longest:
                passed = kept[0, 0]
                yield self.rows(*kept)
                kept = kept[:, :0]
        yield from self.lists(kept)

    def lists(self, rows: np.ndarray):
        if not rows.shape[1]:
            return
        cuts = np.flatnonzero(np.r_[True, np.diff(rows[0]) != 0, True])
        a, b = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
        pairs = cuts[:-1][np.diff(cuts) == 2]  # most lists that aren't single are pairs
        apart = rows[1, pairs].view("u8") ^ rows[1, pairs + 1].view("u8")
        shared = (apart[:, None].view("u1") == 0).sum(1)
        near = pairs[(shared >= BYTES - self.most_bits) & (np.bitwise_count(apart) <= self.most_bits)]
        a.append(rows[2, near])
        b.append(rows[2, near + 1])
        for i in np.flatnonzero(np.diff(cuts) > 2).tolist():
            start, end = cuts[i], cuts[i + 1]
            if end - start > self.longest:
                yield self.rows(*rows[:, start:end])
                continue
            first = linked(rows[1, start:end].view("u8"), self.most_bits)
            other = np.flatnonzero(first != np.arange(len(first)))
            a.append(rows[2, start + other])
            b.append(rows[2, start + first[other]])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], ["key", "print", "a", "b"])

    @staticmethod
    def rows(key: np.ndarray, prints: np.ndarray, document: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(x) for x in (key, prints, document)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(key), pa.int64())], ["key", "print", "a", "b"])


def links(prints: DataFrame, most_bits: int = 4, longest: int = 2048) -> DataFrame:
    """Links a, b that connect all fingerprints at most ``most_bits`` apart.

    ``prints`` has distinct fingerprints: print, document. Posting lists longer
    than ``longest`` are cut into parts, and every two parts meet in a task.
    """
    value = lambda positions: sum((F.shiftright("print", 8 * p).bitwiseAND(255) * (1 << 8 * i) for i, p in enumerate(positions)), F.lit(0))
    keys = F.array(*[value(x) + (n << 24) for n, x in enumerate(position_sets())]).cast("array<long>")
    postings = prints.select(F.explode(keys).alias("key"), "print", "document")
    found = saved(
        postings.repartition("key").sortWithinPartitions("key").mapInArrow(PostingLinks(most_bits, longest), PostingLinks.SCHEMA),
        "posting-links",
    )
    short = found.filter("b is not null").select("a", "b")
    long = found.filter("b is null").select("key", "print", F.col("a").alias("document"))
    parts = long.groupBy("key").agg(F.ceil(F.count("*") / longest).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = long.join(parts, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def meet(rows: pa.Table) -> pa.Table:
        first, document = linked(rows["print"].to_numpy().view("u8"), most_bits), rows["document"].to_numpy()
        return pa.table({"a": document, "b": document[first]})

    between = met.groupBy("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return short.unionByName(between.applyInArrow(meet, "a long, b long").filter("a != b"))


def check_bits(most_bits: int) -> None:
    if not 0 <= most_bits <= 4:
        raise ValueError("the index guarantees shared bytes for up to 4 differing bits")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """doc_id, print (the fingerprint as a long) and component_id of each document.

    component_id is the smallest doc_id reachable over fingerprints at most
    ``most_bits`` (up to 4) apart. Equal fingerprints are one node, so copies
    cost no links. Documents without words share fingerprint 0. Each row is
    judged by its own text, also where several have one doc_id; null ids get the
    component of their fingerprint, null if no other document has it.
    """
    check_bits(most_bits)
    marked = saved(fingerprints(docs, words_per_shingle), "fingerprints")
    prints = saved(marked.groupBy("print").agg(F.min("doc_id").alias("document")), "distinct-fingerprints")
    found = components(links(prints.filter("document is not null"), most_bits))
    reached = prints.join(found, prints["document"] == found["node"], "left").select(
        "print", F.coalesce("component", "document").alias("component_id")
    )
    return marked.join(saved(reached, "fingerprint-components"), "print").select("doc_id", "print", "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of texts: one of the smallest doc_id. Rows without an id stay.

    Groups are of fingerprints, so different texts under one doc_id are judged each by itself.
    """
    check_bits(most_bits)
    hashed = next(x for x in ("text_hash", *(f"text_hash{i}" for i in range(len(docs.columns)))) if x not in docs.columns)
    rows = docs.filter("doc_id is not null").withColumn(hashed, F.xxhash64("text"))
    marked = saved(fingerprints(rows, words_per_shingle, hashed), "fingerprints")
    least = F.min("doc_id").alias("doc_id"), F.min_by(hashed, "doc_id").alias(hashed)
    prints = saved(marked.groupBy("print").agg(*least), "distinct-fingerprints")
    found = components(links(prints.select("print", F.col("print").alias("document")), most_bits))
    groups = prints.join(found, prints["print"] == found["node"], "left").groupBy(F.coalesce("component", "print").alias("group"))
    key = ["doc_id", hashed]
    kept = saved(groups.agg(*least).select(*key), "kept-documents")

    # Only rows that may have to go are sent to the join: those not kept, and repeats of a kept one.
    repeated = marked.groupBy(*key).count().filter("count > 1").select(*key)
    doubtful = saved(marked.select(*key).join(kept, key, "left_anti").unionByName(repeated), "doubtful-documents")
    may_go = possible_members(doubtful)(F.col("doc_id").cast("long"), F.col(hashed))
    checked = rows.filter(may_go).join(kept.hint("merge"), key, "left_semi").dropDuplicates(key)
    return rows.filter(~may_go).unionByName(checked).select(*docs.columns).unionByName(docs.filter("doc_id is null"))
