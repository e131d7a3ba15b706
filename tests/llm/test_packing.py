"""Packing: every id placed once, no gaps, and counts near the certified bound."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm.packing import best_fit_decreasing, least_bins, pack, pack_documents
from runlens.llm.tokens import TextEncoder, tokenizer_text
from tests.llm.rows import documents, texts, tokenizer


def fewest(lengths: list[int], capacity: int) -> int:
    """The true minimum by trying every way to add the next piece."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[i] <= capacity:
                place(i + 1, bins[:j] + [bins[j] + lengths[i]] + bins[j + 1 :])
        place(i + 1, bins + [lengths[i]])

    place(0, [])
    return best


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_bound_never_exceeds_the_minimum(lengths):
    sizes = np.array(lengths)
    bins = best_fit_decreasing(sizes, 20)
    assert np.bincount(bins, weights=sizes).max() <= 20
    assert least_bins(sizes, 20) <= fewest(lengths, 20) <= bins.max() + 1


def test_pieces_of_whole_documents(spark):
    rows = texts()
    found = pack_documents(documents(spark), tokenizer("word_bpe_49k.json"), capacity=128).collect()
    encoder = TextEncoder(tokenizer_text(tokenizer("word_bpe_49k.json")))
    for i, text in enumerate(rows):
        raw = encoder.direct([text or ""])[0].tobytes() + bytes(4)
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(n, 128 * n) for n in range(-(-len(raw) // 512))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(raw[at : at + 512]) for at in range(0, len(raw), 512)]
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= least_bins(np.array([r.length for r in found]), 128) + 1


def test_partitions_exchange_what_leaves_gaps(spark):
    lengths = np.random.default_rng(4).integers(1, 1500, 3000)
    pieces = spark.createDataFrame(
        [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    found = pack(pieces, 2048).collect()
    assert len(found) == 3000
    assert len({r.sequence_id for r in found}) <= least_bins(lengths, 2048) * 1.005 + 1


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer("word_bpe_49k.json")).count() == 0
