"""Clusters around moving centroids, with exact results.

Every vector keeps its centroid and a lower bound on its distance to all others.
When centroids move, a bound has to fall, but by less than the longest move: the
vectors of a cluster lie in a sphere, and seen from there most moves lead
sideways or away. Only vectors whose bound no longer proves their centroid the
nearest are compared with all centroids.

The loosening: let another centroid move from a to b, with m halfway between.
A vector x comes nearer to it by |x-a| - |x-b|, which is at most |b-a| times the
cosine of the angle at m between b and x. In the plane through m, b and the
sphere's centre, the least such angle is that of the centre less half the
angle that the sphere spans.

Vectors hold whole numbers, so sums and distances are exact and don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import saved
from runlens.llm.vectors import matrix

STATE = "vec_id long, vector array<int>, cluster int, distance long, others double"
SCANNED = 4096  # vectors compared with all centroids at once


class Clusters(NamedTuple):
    members: DataFrame  # vec_id, cluster, distance (squared)
    centroids: np.ndarray


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much any other centroid may have come nearer to a vector of each cluster.

    ``radius`` is the largest distance of a cluster's vectors from its old centroid.
    """
    move = new - old
    length = np.sqrt((move**2).sum(1))
    halfway = (old + new) / 2
    out = np.zeros(len(old))
    for i, centre in enumerate(old):
        view = centre - halfway
        away = np.sqrt((view**2).sum(1))
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((view * move).sum(1) / (away * length), -1, 1))
            span = np.arcsin(np.clip(radius[i] / away, 0, 1))
            nearer = length * np.cos(np.clip(angle - span, 0, np.pi / 2))
        nearer = np.where(radius[i] >= away, length, nearer)
        nearer[length == 0] = 0
        nearer[i] = 0
        out[i] = nearer.max()
    return out


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first), its squared distance, and the distance of the next one."""
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)
    rows, best = np.arange(len(vectors)), squares.argmin(1)
    least = squares[rows, best]
    squares[rows, best] = np.inf
    return best, least, np.sqrt(squares.min(1))


def reassigned(state: DataFrame, centroids: np.ndarray, loosen: np.ndarray) -> DataFrame:
    """Every vector with its nearest centroid, after bounds fell by ``loosen`` of its cluster."""

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            vectors = matrix(table, "vector", "f8")
            # Below this, whole numbers stay exact in double precision.
            if vectors.shape[1] * (np.abs(vectors).max() + np.abs(centroids).max()) ** 2 >= 2**53:
                raise ValueError("components are too large for exact distances")
            cluster = table["cluster"].to_numpy().copy()
            others = table["others"].to_numpy() - loosen[cluster]
            distance = ((vectors - centroids[cluster]) ** 2).sum(1)
            unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + 1e-6) + 1e-6 < others))
            for at in range(0, len(unsure), SCANNED):
                part = unsure[at : at + SCANNED]
                cluster[part], distance[part], others[part] = nearest_two(vectors[part], centroids)
            columns = [pa.array(x) for x in (cluster.astype("i4"), distance.astype("i8"), others)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["vec_id", "vector", "cluster", "distance", "others"])

    return state.mapInArrow(assign, STATE)


def cluster_sums(state: DataFrame, count: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members, largest distance and component sums of each cluster.

    Each task sends a row per cluster, and Spark adds these up by cluster and component.
    """

    def add(batches):
        members, farthest, sums = np.zeros(count, "i8"), np.zeros(count, "i8"), np.zeros((count, size), "i8")
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                cluster, vectors = table["cluster"].to_numpy(), matrix(table, "vector", "i8")
                order = np.argsort(cluster, kind="stable")
                own, starts = np.unique(cluster[order], return_index=True)
                sums[own] += np.add.reduceat(vectors[order], starts)
                members += np.bincount(cluster, minlength=count)
                np.maximum.at(farthest, cluster, table["distance"].to_numpy())
        own = np.flatnonzero(members)
        columns = [own.astype("i4"), members[own], farthest[own], list(sums[own])]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["cluster", "members", "farthest", "sums"])

    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    parts = state.select("vector", "cluster", "distance").mapInArrow(add, "cluster int, members long, farthest long, sums array<long>")
    found = parts.select("cluster", "members", "farthest", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum("members").alias("members"), F.max("farthest").alias("farthest"), F.sum("col").alias("total")
    )
    members, farthest, sums = np.zeros(count, "i8"), np.zeros(count, "i8"), np.zeros((count, size), "i8")
    for row in found.collect():  # as many numbers as the centroids have
        members[row["cluster"]], farthest[row["cluster"]] = row["members"], row["farthest"]
        sums[row["cluster"], row["pos"]] = row["total"]
    return members, np.sqrt(farthest), sums


def starting_vectors(rows: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """``count`` vectors (all, if fewer), chosen by a hash of the seed and their id; copies follow the vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["embedding"] for r in rows.orderBy(order, "embedding").limit(count).select("embedding").collect()], "i8")


def cluster_vectors(rows: DataFrame, starts: np.ndarray, rounds: int) -> Clusters:
    """Move the centroids ``starts`` to the means of their nearest vectors ``rounds`` times.

    ``rows`` hold ``vec_id`` and ``embedding``, whole numbers of 32 bits. Means are
    rounded down; a centroid without vectors stays; equally near centroids go by
    their number. Vectors that are null, hold a null or differ from ``starts`` in
    length take no part. Repeated rows count and are returned as often as they
    occur. Without starting vectors the result is empty.
    """
    centroids = np.array(starts, "i8")
    if not len(centroids):
        return Clusters(rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids)
    vectors = rows.filter((F.size("embedding") == centroids.shape[1]) & F.forall("embedding", lambda x: x.isNotNull()))
    state = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<int>").alias("vector"), F.lit(0).alias("cluster"),
        F.lit(0).cast("long").alias("distance"), F.lit(float("-inf")).alias("others"),
    )
    loosen = np.zeros(len(centroids))
    for _ in range(rounds):
        state = saved(reassigned(state, centroids.astype("f8"), loosen), "clusters")
        members, radius, sums = cluster_sums(state, *centroids.shape)
        moved = np.where(members[:, None] > 0, sums // np.maximum(members, 1)[:, None], centroids)
        loosen = loosening(centroids.astype("f8"), moved.astype("f8"), radius)
        centroids = moved
    state = saved(reassigned(state, centroids.astype("f8"), loosen), "clusters")
    return Clusters(state.select("vec_id", "cluster", "distance"), centroids)
