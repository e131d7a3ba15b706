"""Vector searches against brute force."""

import numpy as np
import pytest

from runlens.llm.best_products import largest_products
from runlens.llm.nearest import nearest_neighbours

ODD = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0], [0.0] * 8]


def table(spark, vectors, kind="float"):
    return spark.createDataFrame(list(enumerate(vectors)), f"vec_id long, embedding array<{kind}>").withColumnRenamed("label", "list")


def test_most_neighbours_are_found_and_scores_are_exact(spark):
    points = np.random.default_rng(1).standard_normal((1500, 8)).round(3)
    points[100:400] = points[100]  # one vector that many rows share
    rows = table(spark, [*points.tolist(), *ODD], "double")
    found = nearest_neighbours(rows, rows.filter("vec_id % 50 = 0"), k=10).collect()
    hits = total = 0
    for query in range(0, 1500, 50):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(score - distance[i]) < 1e-12 for _, i, score in own)
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        hits, total = hits + len({i for _, i, _ in own} & set(best)), total + 10
    assert hits / total >= 0.9
    assert {r.query_id for r in found} == set(range(0, 1500, 50))


def test_largest_products_are_exact(spark):
    points = np.random.default_rng(2).integers(-90, 90, (1200, 8))
    points[300:700] = points[300]
    points[0] = 0
    rows = table(spark, [*points.tolist(), None, [], [None] * 8, [1, 2], [2**40] * 8], "long")
    found = largest_products(rows, rows.filter("vec_id % 40 = 0"), k=5).collect()
    for query in range(0, 1200, 40):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        score = points @ points[query]
        best = [i for i in np.lexsort((np.arange(1200), -score)) if i != query][:5]
        assert own == [(n + 1, i, score[i]) for n, i in enumerate(best)]


@pytest.mark.parametrize("search", [nearest_neighbours, largest_products])
def test_few_rows(spark, search):
    kind = "double" if search is nearest_neighbours else "long"
    rows = table(spark, [[1, 2], [3, 4], [3, 4]] if kind == "long" else [[1.0, 2.0], [3.0, 4.0], [3.0, 4.0]], kind)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in search(rows, rows, k=5).collect()) == [
        (0, 1, 1), (0, 2, 2), (1, 1, 2), (1, 2, 0), (2, 1, 1), (2, 2, 0)
    ]
    none = rows.filter("false")
    assert search(none, none, k=5).count() == 0
