"""Closest paths against a comparison with every stored path."""

import os
import random

from runlens.operators.closest import closest_paths, with_neighbours


def plain(key, stored):
    text = lambda x: "/".join(s for s in x.split("/") if s != ".")
    if not stored:
        return key, None, 0, False
    shared = lambda x: len(os.path.commonprefix([text(key), text(x)]))
    best = min(stored, key=lambda x: (-shared(x), text(x), x))
    return key, best, shared(best), text(key) == text(best)


def found(spark, wanted, stored, parts=4):
    frames = [spark.createDataFrame([(x,) for x in rows], "path string").repartition(parts) for rows in (wanted, stored)]
    return sorted(map(tuple, closest_paths(*frames).collect()))


def test_equals_comparison_with_all_paths(spark):
    pick = random.Random(4)
    key = lambda: "/".join("".join(pick.choice("ab.é😀 ") for _ in range(pick.randint(0, 3))) for _ in range(pick.randint(1, 4)))
    wanted, stored = ([key() for _ in range(n)] for n in (150, 80))
    usable = lambda rows: [x for x in set(rows) if x.strip()]
    assert found(spark, [*wanted, *wanted[:9], None], [*stored, *stored[:9], None, " "]) == sorted(plain(x, usable(stored)) for x in usable(wanted))


def test_ties_and_nothing_stored(spark):
    stored = ["./b/x.csv", "b/x.csv", "b/a.csv", "a"]
    assert found(spark, ["b/z", "q", "b/x.csv"], stored) == [("b/x.csv", "./b/x.csv", 7, True), ("b/z", "b/a.csv", 2, False), ("q", "a", 0, False)]
    assert found(spark, ["q"], [None]) == [("q", None, 0, False)]
    assert found(spark, [None], ["q"]) == []


def test_no_window_is_read_again_for_each_row(spark):
    paths = spark.createDataFrame([("a/b",), ("a/d",)], "path string")
    found = with_neighbours(paths, spark.createDataFrame([("a/c",), ("b",)], "text string"))
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    assert sorted(map(tuple, found.collect())) == [("a/c", "a/b", "a/d"), ("b", "a/d", None)]
