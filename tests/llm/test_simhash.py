"""Near-duplicate groups against comparing all fingerprints."""

import itertools

import numpy as np
import xxhash

from runlens.llm.components import components
from runlens.llm.simhash import fingerprint, links, near_duplicates, position_sets, without_near_duplicates
from tests.llm.rows import documents, texts


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [x for x in words.split(" ") if x]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], most: int = 4) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_any_four_positions_hold_a_key():
    assert all(any(set(key) <= set(four) for key in position_sets()) for four in itertools.combinations(range(8), 4))


def test_fingerprints():
    for text in [*texts(20), "ÀB c", "A b　c D e\x1cf g"]:
        assert fingerprint(text or "") == slow_fingerprint(text or "")


def test_groups(spark):
    rows = texts()
    long = " ".join(f"w{i}" for i in range(3000))
    rows += [long, long.replace("w7 ", "v7 "), long.replace("w9 ", "v9 v8 "), long + " end"]
    prints = {i: slow_fingerprint(x or "") for i, x in enumerate(rows)}
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert found == slow_groups(prints)
    kept = without_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert kept.columns == documents(spark, rows).columns


def test_long_posting_lists_are_cut_and_lose_nothing(spark):
    pick = np.random.default_rng(5)
    near = [int(x) for x in {0} | {sum(1 << int(b) for b in pick.choice(64, 3, replace=False)) for _ in range(150)}]
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    prints = spark.createDataFrame(list(zip(signed, range(len(near)))), "print long, document long")
    expected = slow_groups(dict(enumerate(near)))
    for longest in (3, 2048):
        found = {r.node: r.component for r in components(links(prints, 4, longest)).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_empty_and_repeated_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b c d e", None]).unionByName(documents(spark, ["a b c d e", None]))
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(twice).collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert without_near_duplicates(twice).count() == 2


def test_different_texts_under_one_id_are_judged_each_by_itself(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(3, one), (7, one), (7, two), (7, three), (7, three), (9, two), (None, one)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (3, one), (7, two), (7, three)]
