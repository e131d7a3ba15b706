"""Token alignment against both libraries' own ids and a plain search for shared ends."""

import hashlib
import json
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlens.llm.alignment import align_tokenizers, byte_values, common_ends
from tests.llm.rows import documents, texts, tokenizer

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = ["a ▁ b", "<|endoftext|> <s> <0x41>", "naïve 中文\n\n\n  x.,y\tz", "-" * 3000, "=" * 700 + "中" * 50, " lead", "\n", "don't stop...now,please", "a\0b"]


@given(st.sets(st.integers(1, 90)), st.sets(st.integers(1, 90)))
def test_all_common_ends_are_found(first, second):
    a, b = sorted(first), sorted(second)
    assert common_ends(np.array(a, int), np.array(b, int)).tolist() == [x in second for x in a]


def plain(rows):
    """Counts and groups of each text; the texts are encoded as a whole."""
    first = Tokenizer.from_file(tokenizer(FILES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer(FILES[1]))
    with open(tokenizer(FILES[0]), encoding="utf-8") as file:
        names = {i: x for x, i in json.load(file)["model"]["vocab"].items()}
    values, documents, out = byte_values(), Counter(), []
    for text in rows:
        text = text or ""
        a = [(i, bytes(values[x] for x in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            out.append(([], [], []))
            continue
        ends = [{sum(len(x) for _, x in side[: n + 1]) for n in range(len(side))} for side in (a, b)]
        groups, left, right = [], ([], []), [0, 0]
        rest = [list(a), list(b)]
        for cut in sorted(ends[0] & ends[1]):
            left = [], []
            for side in (0, 1):
                while right[side] < cut:
                    i, x = rest[side].pop(0)
                    left[side].append(i)
                    right[side] += len(x)
            groups.append(left)
        out.append((a, b, groups))
        documents.update({(x, y) for g in groups for x in set(g[0]) for y in set(g[1])})
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(most.get(x, 0), n)
    pairs = [(*pair, n) for pair, n in documents.items()]
    return sorted(pairs), [described(a, b, groups, documents, most) for a, b, groups in out]


def described(a, b, groups, documents, most):
    times = Counter()
    for left, right in groups:
        for x, n in Counter(left).items():
            for y, m in Counter(right).items():
                times[x, y] += n * m
    written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
    best = sum(n for p, n in times.items() if documents[p] == most[p[0]])
    return len(a), len(b), len(groups), times.total(), best, sum(n * documents[p] for p, n in times.items()), written


def test_documents_are_aligned_as_by_plain_search(spark):
    rows = texts() + ODD
    found = align_tokenizers(documents(spark, rows).repartition(3), *map(tokenizer, FILES))
    pairs, expected = plain(rows)
    assert sorted(map(tuple, found.links.collect())) == pairs
    assert dict(map(tuple, found.groups.collect())) == {i: x[-1] for i, x in enumerate(expected)}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest() if x else ""
    assert sorted(map(tuple, found.documents.collect())) == [(i, *x[:-1], digest(x[-1])) for i, x in enumerate(expected)]


def test_no_documents(spark):
    found = align_tokenizers(documents(spark, []), *map(tokenizer, FILES))
    assert [x.count() for x in found] == [0, 0, 0]
