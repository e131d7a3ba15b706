"""Piece ids against the sentencepiece library, and decoding back to the text."""

import itertools

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.rows import documents, texts, tokenizer


@pytest.fixture(scope="module")
def models():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        stored = file.read()
    return PieceModel(stored, known=50), sentencepiece.SentencePieceProcessor(model_proto=stored)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["a", "the", "ing", " ", "   ", "\n", "é", "中", "1", "####", "==", "<0x41>", "\xa0", "ﬁ", "un", ".", ","]), max_size=14))
def test_same_ids_as_the_library(models, parts):
    own, library = models
    texts = ["".join(parts), "", "".join(parts[::-1])]
    ids, bounds = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [library.encode(x) for x in texts]
    assert own.decode(ids, bounds) == texts


def test_long_word_is_committed_in_parts(models):
    own, library = models
    text = "unbelievablyinterestingnessof" * 200
    assert own.encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_literal_gap_character_survives(models):
    assert models[0].decode(*models[0].encode(pa.array(["a ▁b▁", None]))) == ["a ▁b▁", ""]


def test_documents_round_trip(spark):
    model = tokenizer("piece_bpe_32k.model")
    found = {r.doc_id: r.text for r in decode_pieces(encode_pieces(documents(spark), model), model).collect()}
    assert found == {i: x or "" for i, x in enumerate(texts())}
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0
