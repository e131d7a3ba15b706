"""Centroid clusters against plain rounds over all distances."""

import numpy as np
import pytest

from runlens.llm.clusters import cluster_vectors, loosening, starting_vectors


def plain(points, centroids, rounds):
    for left in range(rounds, -1, -1):
        squares = ((points[:, None] - centroids) ** 2).sum(2)
        cluster = squares.argmin(1)
        if left:
            centroids = np.array([points[cluster == i].sum(0) // (cluster == i).sum() if (cluster == i).any() else c for i, c in enumerate(centroids)])
    return cluster, squares.min(1), centroids


def table(spark, vectors):
    return spark.createDataFrame([(i, x, 7, "x") for i, x in enumerate(vectors)], "vec_id long, embedding array<long>, cluster int, vector string")


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_same_clusters_as_plain_rounds(spark, seed):
    pick = np.random.default_rng(seed)
    points = np.r_[pick.integers(-6, 6, (500, 6)), pick.integers(-3, 3, (100, 6)) + pick.integers(0, 40, (1, 6))]
    points[50:250] = points[50]  # a third of the rows are copies
    starts = np.r_[points[:6], points[50:52], [[900] * 6]]  # two equal ones and one that stays empty
    rows = table(spark, [*points.tolist(), None, [], [None] * 6, [1, 2]]).repartition(5)
    found = cluster_vectors(rows, starts, rounds=4)
    cluster, distance, centroids = plain(points, starts, 4)
    assert (found.centroids == centroids).all()
    assert sorted(map(tuple, found.members.collect())) == list(zip(range(len(points)), cluster.tolist(), distance.tolist()))


def test_bounds_hold_and_fall_by_less_than_the_longest_move():
    pick = np.random.default_rng(5)
    tighter = 0
    for _ in range(200):
        old = pick.normal(size=(5, 3)) * 5
        new = old + pick.normal(size=(5, 3)) * pick.choice([0, 0.1, 3], (5, 1))
        radius = pick.random(5) * 3
        fall = loosening(old, new, radius)
        moves = np.sqrt(((new - old) ** 2).sum(1))
        for i in range(5):
            inside = pick.normal(size=(300, 3))
            inside *= radius[i] * pick.random((300, 1)) ** 0.2 / np.sqrt((inside**2).sum(1))[:, None]
            inside += old[i]
            others = np.arange(5) != i
            nearer = np.sqrt(((inside[:, None] - old) ** 2).sum(2)) - np.sqrt(((inside[:, None] - new) ** 2).sum(2))
            assert nearer[:, others].max() <= fall[i] + 1e-9
            assert fall[i] <= moves[others].max() + 1e-9
            tighter += fall[i] < 0.9 * moves[others].max()
    assert tighter > 300


def test_few_vectors_none_and_too_large_ones(spark):
    rows = table(spark, [[3, 4], [3, 4]])
    assert starting_vectors(rows, 5).tolist() == [[3, 4], [3, 4]]
    assert sorted(map(tuple, cluster_vectors(rows, starting_vectors(rows, 5), 2).members.collect())) == [(0, 0, 0), (1, 0, 0)]
    none = rows.filter("false")
    assert cluster_vectors(none, starting_vectors(none, 5), 2).members.count() == 0
    assert cluster_vectors(none, [[1, 2]], 2).members.count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(table(spark, [[2**30, 1]]), [[0, 0]], 1)
