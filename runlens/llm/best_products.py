"""Exact search for the largest inner products by pivot-table elimination.

With every vector x extended by sqrt(M^2 - |x|^2), M the largest length, and a
query extended by 0, a larger inner product is a smaller Euclidean distance.
Distances to a set of pivots are computed once per vector; by the triangle
inequality the largest difference of two vectors' pivot distances is a lower
bound of their distance, hence an upper bound of their product. Candidates are
evaluated in the order of that bound until it can't reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import empty, saved
from runlens.llm.vectors import block_count, first_per_query, matrix, of_usual_length, search_in_blocks

RESULT = "query_id long, rank int, vec_id long, score long"
FOUND = "query_id long, vec_id long, score long"


def spread_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Positions of sample rows far from each other, each the farthest from those before."""
    chosen = [int((sample**2).sum(1).argmax())]
    away = ((sample - sample[chosen[0]]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


class PivotTable:
    """Distances from extended vectors to the extended pivots."""

    def __init__(self, ids: np.ndarray, pivots: np.ndarray, largest: float):
        self.ids, self.pivots, self.largest = ids, pivots, largest

    def distances(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        x, p = vectors.astype("f8"), self.pivots.astype("f8")
        rest = lambda v: np.sqrt(np.maximum(self.largest - (v**2).sum(1), 0))
        squared = ((x**2).sum(1)[:, None] + (p**2).sum(1) - 2 * x @ p.T) + (
            (0 if query else rest(x)[:, None]) - rest(p)
        ) ** 2
        return np.sqrt(np.maximum(squared, 0))


class BoundOrderScan:
    """Searches one block of rows for one block of queries."""

    def __init__(self, table: PivotTable, k: int, first: int = 64):
        self.table, self.k, self.first = table, k, first

    def __call__(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, "i8"),) * 3]
        if rows.num_rows and queries.num_rows:
            ids, vectors, known = rows["vec_id"].to_numpy(), matrix(rows, "vector", "i8"), matrix(rows, "distances", "f8")
            columns = np.ascontiguousarray(known.T)
            own, wanted = queries["query_id"].to_numpy(), matrix(queries, "vector", "i8")
            asked = self.table.distances(wanted, query=True)
            on_pivots = wanted @ self.table.pivots.T
            for i, query in enumerate(wanted):
                others = on_pivots[i][self.table.ids != own[i]]
                floor = np.partition(others, -self.k)[-self.k] if len(others) >= self.k else np.iinfo("i8").min
                scores, at = self.search(query, own[i], ids, vectors, self.bounds(query, asked[i], columns), int(floor))
                out.append((np.full(len(at), own[i]), ids[at], scores))
        query_id, vec_id, score = (np.concatenate(x).astype("i8") for x in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    def bounds(self, query: np.ndarray, asked: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The most each row's score can be, with room for rounding."""
        apart = np.zeros(columns.shape[1])
        for one, distances in zip(asked, columns):
            np.maximum(apart, np.abs(distances - one), out=apart)
        top = float((query.astype("f8") ** 2).sum()) + self.table.largest
        return (top - apart**2) / 2 + 1e-9 * top + 1

    def search(self, query, own, ids, vectors, bound, floor) -> tuple[np.ndarray, np.ndarray]:
        """The block's k best scores and their rows; none below ``floor``, which k other rows reach."""
        order = np.argsort(-bound, kind="stable")
        scores, best = np.zeros(0, "i8"), np.zeros(0, int)
        at, step = 0, self.first
        while at < len(order) and bound[order[at]] >= floor:
            part = order[at : at + step]
            part = part[(bound[part] >= floor) & (ids[part] != own)]
            now = vectors[part] @ query
            scores, best = np.r_[scores, now], np.r_[best, part]
            keep = np.lexsort((ids[best], -scores))[: self.k]
            scores, best = scores[keep], best[keep]
            if len(scores) == self.k:
                floor = max(floor, int(scores[-1]))
            at, step = at + step, step * 2
        reached = scores >= floor
        return scores[reached], best[reached]


def largest_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    pivots: int = 32,
    fit_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` rows with the largest inner product: query_id, rank, vec_id, score.

    Vectors are arrays of whole numbers. The result is exact: pivots, chosen
    from about ``fit_rows`` rows, only decide how much work is saved. Rows with
    the query's own id are not its candidates.

    Null ids and vectors that are null, empty, of an unusual length, hold null
    components or are so long (2^31) that a product may not fit a long take no
    part. A query id that comes repeatedly asks with its smallest vector;
    repeated rows are candidates each. Equal scores are ordered by id. An empty
    table gives no rows.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = (
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull()) & (square < 2.0**62)
    )
    pair = [F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<long>").alias("vector")]
    candidates, length, count = of_usual_length(rows.select(*pair).filter(usable), "vector")
    if not count:
        return empty(rows, RESULT)
    largest = candidates.agg(F.max(square)).first()[0]
    sampled = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(min(1.0, fit_rows / count) * (1 << 20))
    sample = candidates.filter(sampled).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        sample = candidates.limit(fit_rows).toArrow()
    chosen = sample.take(spread_pivots(matrix(sample, "vector", "f8"), pivots))
    table = PivotTable(chosen["vec_id"].to_numpy(), matrix(chosen, "vector", "i8"), largest)

    def measure(batches):
        for batch in batches:
            part = pa.Table.from_batches([batch])
            known = table.distances(matrix(part, "vector", "i8"), query=False) if part.num_rows else np.zeros((0, 1))
            column = pa.FixedSizeListArray.from_arrays(pa.array(known.ravel()), known.shape[1]).cast(pa.list_(pa.float64()))
            yield from part.append_column("distances", column).to_batches()

    index = saved(candidates.mapInArrow(measure, "vec_id long, vector array<long>, distances array<double>"), "pivot-table")
    blocks = block_count(count)
    # the id alone would send all rows of a repeated id to one block
    place = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    asked = (
        queries.select(*pair).filter(usable & (F.size("vector") == length))
        .groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    )
    found = search_in_blocks(index.withColumn("row_block", place), blocks, asked, BoundOrderScan(table, k), FOUND)
    return first_per_query(found, k, F.col("score").desc())
