"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens are grouped between the byte offsets where both tokenizers end one. To
find these, an interval is searched for a common end near its middle and both
halves are treated alike; an interval without one is a group. Texts repeat
their words, so each distinct chunk between places where both tokenizers surely
cut is encoded and grouped once per portion of a few MB; the intervals of all its
chunks are searched side by side.

Tokens of a group are linked with each other. How many documents link two ids is
counted per portion first; the sums over all portions go back only to the
portions that hold the pair, so neither a frequent pair nor the table of all
pairs has to fit into one task.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.frames import saved
from runlens.llm.pieces import GAP, piece_model
from runlens.llm.tokens import gathered, runs, text_encoder, tokenizer_text

# Documents are runs of chunks (``chunks``, ``sizes``). Each chunk has groups, written as text,
# and links: places in ``keys``, the pairs of ids that the portion links, with how often.
PORTION = """portion long, doc_ids array<long>, digests array<string>, counts array<long>, sizes binary, chunks binary,
    text binary, text_sizes binary, links binary, times binary, link_sizes binary, keys array<long>, documents array<long>"""
DOCUMENT = """doc_id long, first_tokens long, second_tokens long, groups long, links long, best_links long,
    link_documents long, groups_sha256 string"""


class Alignment(NamedTuple):
    documents: DataFrame  # doc_id and the counts that align_tokenizers describes
    groups: DataFrame  # doc_id, alignment: groups as a1,a2|b1;a3|b2,b3 with the ids of both
    links: DataFrame  # first_id, second_id, documents: how many documents link the two ids


def common_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Marks the values of ``first`` that are in ``second`` too; both ascend.

    Every open interval (a to b in ``first``, c to d in ``second``) is probed from its
    middle outwards, one value at a time, until one is found by bisection.
    """
    shared = np.zeros(len(first), bool)
    a, b, c, d, step = (np.array([x]) for x in (0, len(first), 0, len(second), 0))
    while True:
        still = (step < b - a) & (c < d)
        a, b, c, d, step = (x[still] for x in (a, b, c, d, step))
        if not len(a):
            return shared
        at = (a + b) // 2 + np.where(step % 2, -(step + 1) // 2, step // 2)
        other = np.searchsorted(second, first[at])
        hit = (other < d) & (second[np.minimum(other, len(second) - 1)] == first[at])
        shared[at[hit]] = True
        middle, match, miss, none = at[hit], other[hit], ~hit, np.zeros(hit.sum(), int)
        a, b = np.r_[a[miss], a[hit], middle + 1], np.r_[b[miss], middle, b[hit]]
        c, d = np.r_[c[miss], c[hit], match + 1], np.r_[d[miss], match, d[hit]]
        step = np.r_[step[miss] + 1, none, none]


def byte_values() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: printable
    Latin characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in the narrowest type that holds them, compressed."""
    values = np.asarray(values)
    values = values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))
    return bytes([values.itemsize]) + len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(stored: bytes) -> np.ndarray:
    width, count = stored[0], int.from_bytes(stored[1:9], "little")
    return np.frombuffer(pa.decompress(stored[9:], width * count, "zstd"), f"u{width}").astype("i8")


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    return values[starts], np.diff(starts, append=len(values))


def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of values."""
    ends = np.cumsum(sizes)
    total = np.r_[0, np.cumsum(values, dtype="i8")]
    return total[ends] - total[ends - sizes]


class Strings:
    """Strings by number, joined without a loop."""

    def __init__(self, strings: list[bytes]):
        self.text, self.sizes = np.frombuffer(b"".join(strings), "u1"), np.array([len(x) for x in strings])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, which: np.ndarray) -> np.ndarray:
        return gathered(self.text, self.starts, self.sizes, which)


class Aligner:
    """Encodes and groups texts with a byte-level tokenizer file and a piece model file."""

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece

        self.first, self.second = text_encoder(tokenizer), piece_model(model)
        values, names = byte_values(), {i: token for token, i in json.loads(tokenizer)["model"]["vocab"].items()}
        # Special tokens have names that aren't byte-level; they never occur.
        self.first_bytes = Strings([bytes(values.get(x, 0) for x in names.get(i, "")) for i in range(max(names) + 1)])
        own = self.second
        self.second_bytes = Strings([bytes([own.values[i]]) if i in own.values else x.replace(GAP, " ").encode() for i, x in enumerate(own.names)])
        self.count = max(len(self.first_bytes.sizes), len(self.second_bytes.sizes))
        # Ids as they are written before a comma, a bar and a semicolon.
        self.numbers = Strings([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.count)])
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # No piece crosses a line end, so a chunk after one is encoded as it stands.
        self.skipped = len(self.library.encode("\n"))

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct chunks, which of them follow each other in all texts, and each text's number of them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
        if offsets[-1] == offsets[0]:
            return pa.array([], pa.large_string()), np.zeros(0, "i4"), np.zeros(len(texts), "i8")
        text, offsets = np.frombuffer(texts.buffers()[2], "u1")[offsets[0] : offsets[-1]], offsets - offsets[0]
        marks = self.first.cuts(text) & self.second.cuts(text)
        marks[offsets[:-1][offsets[:-1] < len(text)]] = True
        starts = np.flatnonzero(marks)
        bounds = pa.py_buffer(np.r_[starts, len(text)].astype("i8"))
        found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(text)]).dictionary_encode()
        return found.dictionary, found.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))

    def encoded(self, chunks: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """The ids of all chunks, one after another, and how many each has, for both tokenizers."""
        ids, counts = self.first.learn(chunks)
        found = self.library.encode(["\n" + x for x in chunks], num_threads=1)
        sizes = np.array([len(x) for x in found]) - self.skipped
        second = np.fromiter(chain.from_iterable(found), "i8", sizes.sum() + self.skipped * len(found))
        own = np.ones(len(second), bool)
        starts = np.cumsum(sizes + self.skipped) - sizes - self.skipped
        own[(starts[:, None] + np.arange(self.skipped)).ravel()] = False
        return (ids.astype("i8"), counts), (second[own], sizes)

    def portion(self, texts: pa.Array) -> dict:
        """The columns of PORTION that follow the ids, for some documents' texts."""
        chunks, which, sizes = self.chunks(texts)
        count = len(chunks)
        sides = self.encoded(chunks.to_pylist()) if count else ((np.zeros(0, "i8"), np.zeros(0, "i8")),) * 2
        changed = np.zeros(count, bool)
        for (ids, counts), strings in zip(sides, (self.first_bytes, self.second_bytes)):
            changed |= differs(chunks, strings, ids, counts)
        # A text with bytes that one of the tokenizers changes has no tokens.
        documents = np.repeat(np.arange(len(sizes)), sizes)
        kept = ~np.isin(documents, documents[changed[which]])
        documents, which = documents[kept], which[kept]
        sizes = np.bincount(documents, minlength=len(sizes))
        (first, first_counts), (second, second_counts) = (
            (ids[~np.repeat(changed, counts)], np.where(changed, 0, counts)) for ids, counts in sides
        )

        ends, other_ends = np.cumsum(self.first_bytes.sizes[first]), np.cumsum(self.second_bytes.sizes[second])
        cut = common_ends(ends, other_ends)
        other_cut = np.zeros(len(second), bool)
        other_cut[np.searchsorted(other_ends, ends[cut])] = True
        group, other_group = np.cumsum(cut) - cut, np.cumsum(other_cut) - other_cut
        group_counts = summed(cut, first_counts)

        # Both sides' ids in the order of writing, each with the mark that follows it.
        marked = np.r_[first + self.count * cut, second + self.count * 2 * other_cut]
        written = marked[np.argsort(np.r_[2 * group, 2 * other_group + 1], kind="stable")]
        text, text_sizes = self.numbers.joined(written), summed(self.numbers.sizes[written], first_counts + second_counts)

        # A long group repeats few ids, so these are counted before they are paired.
        ids, times = distinct(group * self.count + first)
        other_ids, other_times = distinct(other_group * self.count + second)
        group, other_group = ids // self.count, other_ids // self.count
        partners = np.bincount(other_group, minlength=int(cut.sum()))
        pair = gathered(np.arange(len(other_ids)), np.cumsum(partners) - partners, partners, group)
        repeats = partners[group]
        keys = np.repeat(ids % self.count, repeats) << 32 | other_ids[pair] % self.count
        times = np.repeat(times, repeats) * other_times[pair]
        link_sizes = summed(np.bincount(group, repeats, len(partners)).astype("i8"), group_counts)
        known = distinct(keys)[0]
        links = np.searchsorted(known, keys)

        document, chunk = np.divmod(distinct(documents * max(1, count) + which)[0], max(1, count))
        linked = gathered(links, np.cumsum(link_sizes) - link_sizes, link_sizes, chunk)
        linked = distinct(np.repeat(document, link_sizes[chunk]) * max(1, len(known)) + linked)[0] % max(1, len(known))
        totals = [summed(x[which], sizes) for x in (first_counts, second_counts, group_counts, summed(times, link_sizes))]
        digests = [hashlib.sha256(x).hexdigest() if x else "" for x in alignments(text, text_sizes, which, sizes)]
        return {
            "digests": digests, "counts": np.stack(totals, 1).ravel(), "sizes": packed(sizes), "chunks": packed(which),
            "text": pa.compress(text.tobytes(), "zstd", asbytes=True), "text_sizes": packed(text_sizes),
            "links": packed(links), "times": packed(times), "link_sizes": packed(link_sizes),
            "keys": known, "documents": np.bincount(linked, minlength=len(known)),
        }


def differs(chunks: pa.Array, strings: Strings, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Marks the chunks that aren't what the strings of their ids make."""
    offsets = np.frombuffer(chunks.buffers()[1], "i8")[: len(chunks) + 1] if len(chunks) else np.zeros(1, "i8")
    text, sizes = np.frombuffer(chunks.buffers()[2] or b"", "u1"), np.diff(offsets)
    out = summed(strings.sizes[ids], counts) != sizes
    made = strings.joined(ids[np.repeat(~out, counts)])
    given = text[: offsets[-1]][np.repeat(~out, sizes)]
    out[np.repeat(np.flatnonzero(~out), sizes[~out])[made != given]] = True
    return out


def alignments(text: np.ndarray, text_sizes: np.ndarray, which: np.ndarray, sizes: np.ndarray):
    """Each document's groups as text. Groups end with a semicolon; a document's last one is left out."""
    joined = gathered(text, np.cumsum(text_sizes) - text_sizes, text_sizes, which).tobytes()
    ends = np.cumsum(summed(text_sizes[which], sizes)).tolist()
    return (joined[a : max(a, b - 1)] for a, b in pairwise([0, *ends]))


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(tokenizer, model)


def encoded_portions(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Documents in portions of a few MB, each with its chunks, groups and pairs of linked ids."""
    spec = tokenizer_text(tokenizer)
    with open(model, "rb") as file:
        stored = file.read()

    def encode(batches):
        own, number = aligner(spec, stored), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in runs(batch.column(1), 1 << 22):
                doc_ids, found = batch.column(0).slice(at, len(texts)).to_pylist(), own.portion(texts)
                columns = [pa.array([number], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([x]) for x in found.values())]
                yield pa.RecordBatch.from_arrays(columns, ["portion", "doc_ids", *found])
                number += 1

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(encode, PORTION)


def with_pair_counts(portion: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a portion, given how many documents of the whole table link each of its pairs."""
    row = {name: portion[name][0] for name in portion.column_names}
    order = np.argsort(counts["key"].to_numpy())
    linked, best = (counts[x].to_numpy()[order].astype("i8") for x in ("linked", "best"))
    links, times, link_sizes, which, sizes = (unpacked(row[x].as_py()) for x in ("links", "times", "link_sizes", "chunks", "sizes"))
    sums = [summed(summed(x[links] * times, link_sizes)[which], sizes) for x in (best, linked)]
    totals = row["counts"].values.to_numpy().reshape(-1, 4).T
    columns = [row["doc_ids"].values, *map(pa.array, [*totals, *sums]), row["digests"].values]
    return pa.table(columns, [x.split()[0] for x in DOCUMENT.split(",")])


def written_groups(batches):
    for batch in batches:
        for row in batch.to_pylist():
            text_sizes, which, sizes = (unpacked(row[x]) for x in ("text_sizes", "chunks", "sizes"))
            text = np.frombuffer(pa.decompress(row["text"], int(text_sizes.sum()), "zstd"), "u1")
            found = [x.decode() for x in alignments(text, text_sizes, which, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(found, pa.string())], ["doc_id", "alignment"])


def align_tokenizers(docs: DataFrame, tokenizer: str, model: str) -> Alignment:
    """Align the tokens of a byte-level ``tokenizer`` and a piece ``model`` on each whole ``text``.

    Both encode the text after a space, without special tokens. Of each document
    are counted: the tokens of both, their groups, and ``links``, the pairs of tokens
    that share a group. ``link_documents`` adds up how many documents link each such
    pair of ids, and ``best_links`` counts the links whose second id is the one (or
    one of those) that most documents link to the first.

    A null or empty text, or one with bytes that a tokenizer changes, has no tokens:
    zeros, an empty alignment and an empty digest. Repeated rows count as documents
    of their own; an empty table gives no rows.
    """
    portions = saved(encoded_portions(docs, tokenizer, model), "aligned")
    pairs = portions.select(F.col("portion").alias("holder"), F.explode(F.arrays_zip("keys", "documents")).alias("pair"))
    pairs = pairs.select("holder", F.col("pair.keys").alias("key"), F.col("pair.documents").alias("documents"))
    totals = pairs.groupBy("key").agg(F.sum("documents").alias("linked"))
    first = F.shiftright("key", 32)
    most = F.max("linked").over(Window.partitionBy(first))  # at most one row per id of the model
    counts = pairs.select("holder", "key").join(totals.withColumn("best", (F.col("linked") == most).cast("int")), "key")
    parts = portions.select("portion", "doc_ids", "digests", "counts", "sizes", "chunks", "links", "times", "link_sizes")
    return Alignment(
        parts.groupBy("portion").cogroup(counts.groupBy("holder")).applyInArrow(with_pair_counts, DOCUMENT),
        portions.select("doc_ids", "sizes", "chunks", "text", "text_sizes").mapInArrow(written_groups, "doc_id long, alignment string"),
        # A pair that only texts without tokens hold has no documents.
        totals.filter("linked > 0").select(first.alias("first_id"), F.col("key").bitwiseAND((1 << 32) - 1).alias("second_id"), F.col("linked").alias("documents")),
    )
