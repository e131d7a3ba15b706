"""Properties of the seeded splits, the time-series split and document ranks
on the sf0.01 tables, checked against brute-force pandas computations."""

import hashlib
import math

from pyspark.sql import functions as F

from runlens.operators import sampling as S
from runlens.operators import series as T
from runlens.operators.leaderboard import rank_documents
from runlens.sources.tables import read_table


def test_split_is_complete_disjoint_and_ordered_by_seeded_hash(spark, sf001):
    rows = read_table(spark, sf001, "training_rows")
    split, failed = S.train_test_selection_split(rows, seed=42)
    classed = S.with_class(rows).select("row_id", "dataset_id", "cls")
    got = split.join(classed, ["row_id", "dataset_id"]).toPandas()
    failed_ids = {r.dataset_id for r in failed.collect()}
    expected_ids = set(classed.join(failed, "dataset_id", "left_anti").toPandas().row_id)
    assert got.row_id.is_unique and set(got.row_id) == expected_ids
    got["h"] = [hashlib.md5(f"42:{r}".encode()).hexdigest() for r in got.row_id]
    order = {"test": 0, "selection": 1, "extra": 2}
    for (_, _), g in got.groupby(["dataset_id", "cls"], dropna=False):
        g = g.sort_values(["h", "row_id"])
        parts = [order[s] for s in g.split]
        assert parts == sorted(parts), "test rows come first in hash order, then selection, then extra"
    for ds, g in got.groupby("dataset_id"):
        assert ds not in failed_ids
        assert (g.split == "test").sum() == math.ceil(0.2 * len(g))


def test_temporal_split_never_puts_a_later_point_early(spark, sf001):
    points = read_table(spark, sf001, "series_points")
    p = T.temporal_split(points, 0.8).toPandas()
    for (_, _), g in p.groupby(["dataset_id", "item_id"]):
        n = len(g)
        assert sorted(g.position) == list(range(1, n + 1))
        early = g[g.part == "early"]
        late = g[g.part == "late"]
        k = 1 if n == 1 else max(1, min(math.floor(n * 0.8), n - 1))
        assert len(early) == k
        if len(late):
            assert early.timestamp.max() <= late.timestamp.min()
            assert early.position.max() < late.position.min()
    assert p.item_id.notna().all()


def test_document_ranks_are_one_to_n(spark, sf001):
    ranked = rank_documents(read_table(spark, sf001, "leaderboard_rows"))
    per_doc = ranked.groupBy("run_id", "source", "folder").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("d"),
    )
    bad = per_doc.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert bad.count() == 0
