"""Token files against direct encoding, and the block format's exact round trip."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm.token_files import pack, read_token_files, read_token_range, unpack, with_checksum, write_token_files
from runlens.llm.tokens import TextEncoder, runs, tokenizer_text
from tests.llm.rows import documents, texts, tokenizer


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(tokenizer_text(tokenizer(request.param)))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from(list("aB's. ,\n\t\0\x1c\xa0　éà!1²_中Σ<|>\r\u0301")), max_size=12), max_size=5))
def test_chunks_give_the_ids_of_the_whole_text(encoder, rows):
    ids, bounds = encoder(pa.array(rows, pa.string()))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [x.tolist() for x in encoder.direct(rows)]


def test_long_columns_are_encoded_in_parts():
    column = pa.array(["ab", None, "", "é" * 50, "c"] * 3)
    parts = list(runs(column, most_bytes=20))
    assert pa.concat_arrays([x for _, x in parts]) == column
    assert [at for at, _ in parts] == [0, *(at + len(x) for at, x in parts[:-1])]


@settings(deadline=None, max_examples=100)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=3000), st.data())
def test_blocks_round_trip(ids, data):
    ids = np.array(ids, "<u4")
    starts, payload = pack(ids)
    first = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - first))
    assert (unpack(starts, payload, 0, len(ids)) == ids).all()
    assert (unpack(starts, payload, first, count) == ids[first : first + count]).all()


def test_few_outliers_cost_little():
    ids = np.full(1024, 7, "<u4")
    ids[5] = 2**31
    assert len(pack(ids)[1]) < 20


def test_files_hold_every_document_in_order(spark, tmp_path):
    path, rows = str(tmp_path / "ids"), texts()
    write_token_files(documents(spark).repartition(5), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    found = {r.doc_id: r for r in with_checksum(read_token_files(spark, path)).collect()}
    encoder, start, every = TextEncoder(tokenizer_text(tokenizer("byte_bpe_50k.json"))), 0, []
    for i, text in enumerate(rows):
        raw = np.r_[encoder.direct([text or ""])[0], np.array([2], "<u4")].tobytes()
        assert tuple(found[i]) == (i, start, len(raw) // 4, zlib.crc32(raw))
        every.append(np.frombuffer(raw, "<u4"))
        start += len(raw) // 4
    assert len(found) == len(rows)
    assert (read_token_range(spark, path, 900, 4000) == np.concatenate(every)[900:4900]).all()


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(documents(spark, []), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, path).count() == 0
