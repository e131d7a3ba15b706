"""Approximate nearest neighbours by an adaptive dimension scan.

Vectors are dealt into lists around centroids, and a query looks into a share
of the lists, nearest first. Inside a list all vectors are rotated by one random
rotation and compared block of columns by block of columns: after d of D columns
a candidate's squared distance is about D/d times the partial one, and the
candidate is abandoned when even a cautious reading of that estimate lies beyond
the k-th nearest distance known so far. What survives all columns is measured
exactly, in double precision, on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import empty, saved
from runlens.llm.vectors import block_count, finite, first_per_query, matrix, of_usual_length, search_in_blocks

RESULT = "query_id long, rank int, vec_id long, score double"
FOUND = "query_id long, vec_id long, score double"
COLUMNS_PER_BLOCK = 16
SLICE = 1024


def centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Means of ``lists`` clusters of the sample (Lloyd's rounds)."""
    picks = np.random.default_rng(seed).choice(len(sample), min(lists, len(sample)), replace=False)
    centres = sample[np.sort(picks)].copy()
    for _ in range(rounds):
        own = nearest_centre(sample, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def centre_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to the centres, less each vector's own squared length."""
    return (centres**2).sum(1) - 2 * vectors @ centres.T


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return centre_distances(vectors, centres).argmin(1)


def rotation(length: int, seed: int = 7) -> np.ndarray:
    square = np.random.default_rng(seed).standard_normal((length, length))
    return np.linalg.qr(square)[0].astype("f4")


def keep_nearest(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's first k finds by distance, then id."""
    order = np.lexsort((ids, distance, query))
    ranked = query[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
    within = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[within < k]


class ListScan:
    """Searches one block of rows for one block of queries."""

    def __init__(self, centres: np.ndarray, turn: np.ndarray, probes: int, k: int, caution: float):
        self.centres, self.turn, self.probes, self.k, self.caution = centres, turn, probes, k, caution

    def __call__(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return self.table(*[np.zeros(0, t) for t in ("i8", "i8", "f8")])
        ids, own = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        vectors, wanted = matrix(rows, "vector", "f8"), matrix(queries, "vector", "f8")
        turned = np.ascontiguousarray((vectors.astype("f4") @ self.turn).T)
        asked = wanted.astype("f4") @ self.turn
        near = np.argsort(centre_distances(wanted.astype("f4"), self.centres), axis=1, kind="stable")[:, : self.probes]
        lists = rows["list"].to_numpy()
        reach = np.full(len(own), np.inf)  # squared distance of each query's k-th find so far
        found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for one in np.unique(lists):
            probing = np.flatnonzero((near == one).any(1))
            members = np.flatnonzero(lists == one)
            for at in range(0, len(members), SLICE):
                if not len(probing):
                    break
                part = members[at : at + SLICE]
                i, j = self.survivors(asked[probing], turned[:, part], reach[probing])
                i, j = probing[i], part[j]
                other = own[i] != ids[j]
                i, j = i[other], j[other]
                exact = np.sqrt(((wanted[i] - vectors[j]) ** 2).sum(1))
                i, j, exact = (np.concatenate(x) for x in zip(found, (i, j, exact)))
                best = keep_nearest(i, ids[j], exact, self.k)
                found = i[best], j[best], exact[best]
                full = np.bincount(found[0], minlength=len(own)) == self.k
                farthest = np.zeros(len(own))
                np.maximum.at(farthest, found[0], found[2])
                reach[full] = np.minimum(reach, farthest**2)[full]
        return self.table(own[found[0]], ids[found[1]], found[2])

    def survivors(self, asked: np.ndarray, columns: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, candidate) that no test on partial distances abandons."""
        length = len(columns)
        i, j, partial = None, None, None
        for at in range(0, length, COLUMNS_PER_BLOCK):
            seen = min(at + COLUMNS_PER_BLOCK, length)
            q, x = asked[:, at:seen], columns[at:seen]
            if partial is None:
                partial = ((q**2).sum(1)[:, None] + (x**2).sum(0) - 2 * q @ x).ravel()
                i, j = np.divmod(np.arange(partial.size), columns.shape[1])
            else:
                partial = partial + ((q[i] - x[:, j].T) ** 2).sum(1)
            slack = (1 + self.caution / np.sqrt(seen)) ** 2 if seen < length else 1 + 1e-4
            keep = partial * (length / seen) <= reach[i] * slack + 1e-5
            i, j, partial = i[keep], j[keep], partial[keep]
        return i, j

    @staticmethod
    def table(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.Table:
        return pa.table({"query_id": query.astype("i8"), "vec_id": ids.astype("i8"), "score": score.astype("f8")})


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    probe_share: float = 0.8,
    caution: float = 2.1,
    fit_rows: int = 16384,
    most_lists: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest rows found: query_id, rank, vec_id, score.

    ``queries`` has the same two columns as ``rows``; rows with the query's own
    id are not its candidates. Centroids are fitted on about ``fit_rows`` rows
    (chosen by a hash of the id), every row is indexed. ``probe_share`` is the
    share of lists a query looks into: embeddings without clear clusters need
    most of them for a recall above 0.9.

    Null ids and vectors that are null, empty, zero, of an unusual length or
    hold null or non-finite components take no part. A query id that comes
    repeatedly asks with its smallest vector; repeated rows are candidates each.
    Equal distances are ordered by id. An empty table gives no rows.
    """
    pair = [F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")]
    usable = F.col("vec_id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    candidates, length, count = of_usual_length(rows.select(*pair).filter(usable), "vector")
    if not count:
        return empty(rows, RESULT)
    share = min(1.0, fit_rows / count)
    sampled = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = matrix(candidates.filter(sampled).select("vec_id", "vector").toArrow(), "vector", "f4")
    if not len(sample):
        sample = matrix(candidates.limit(fit_rows).toArrow(), "vector", "f4")
    # Lists hold several times k rows, so that the share looked into has k at least.
    centres = centroids(sample, max(1, min(most_lists, round(count**0.5), count // (4 * k))))
    probes = min(len(centres), int(np.ceil(probe_share * len(centres))) + 1)

    def deal(batches):
        for batch in batches:
            part = pa.Table.from_batches([batch])
            own = nearest_centre(matrix(part, "vector", "f4"), centres) if part.num_rows else np.zeros(0)
            yield from part.append_column("list", pa.array(own.astype("i4"))).to_batches()

    vector_type = candidates.schema["vector"].dataType.simpleString()
    index = saved(candidates.mapInArrow(deal, f"vec_id long, vector {vector_type}, list int"), "vector-lists")
    sizes = sorted((r["list"], r["count"]) for r in index.groupBy("list").count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(one, start, n) for (one, n), start in zip(sizes, starts)], "list int, start long, size long"
    )
    blocks = block_count(count)
    # with the row number, the rows of one repeated id spread out too
    place = F.col("start") + F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.col("size"))
    dealt = index.join(F.broadcast(offsets), "list").select(
        "vec_id", "vector", "list", F.floor(place * blocks / count).cast("int").alias("row_block")
    )
    asked = (
        queries.select(*pair).filter(usable & (F.size("vector") == length))
        .groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    )
    scan = ListScan(centres, rotation(length), probes, k, caution)
    found = search_in_blocks(dealt, blocks, asked, scan, FOUND)
    return first_per_query(found, k, F.col("score"))
