"""Nearest neighbours with a vantage-point tree in each shard of the vectors.

A tree halves its vectors around a vantage point: the nearer half inside a ball, the rest outside.
By the triangle inequality a half whose nearest possible vector is farther than what a query has
already found needs no visit. ``relax`` multiplies that bound: 1 keeps the search exact, more prunes
earlier and may miss neighbours.

Shards hold a bounded number of vectors, dealt by a hash of their ids. Queries travel in blocks to
every shard, whose tree is read once for all of them, and the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF = 128
_BLOCK_VALUES = 4_000_000  # numbers held at once while distances are computed


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of a to every row of b, by direct differences."""
    out = np.empty((len(a), len(b)))
    step = max(1, _BLOCK_VALUES // max(1, b.size))
    for i in range(0, len(a), step):
        out[i : i + step] = np.sqrt(((a[i : i + step, None, :] - b[None, :, :]) ** 2).sum(-1))
    return out


class VantageTree(NamedTuple):
    """Vectors in tree order. The node over [lo, hi) has its vantage point at lo, the nearer half up
    to the middle and the farther half behind it."""

    ids: np.ndarray
    vectors: np.ndarray
    inner_far: np.ndarray  # distance from the vantage point to the farthest vector inside
    outer_near: np.ndarray  # ... and to the nearest one outside

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        order = np.argsort(ids, kind="stable")
        inner_far, outer_near = np.zeros(len(ids)), np.zeros(len(ids))
        todo = [(0, len(ids))]
        while todo:
            lo, hi = todo.pop()
            if hi - lo <= _LEAF:
                continue
            here = order[lo:hi]
            # The vector farthest from an arbitrary one lies at the rim, where balls cut best.
            rim = int(_distances(vectors[here[:1]], vectors[here])[0].argmax())
            here[[0, rim]] = here[[rim, 0]]
            d = _distances(vectors[here[:1]], vectors[here[1:]])[0]
            half = len(d) // 2
            by_distance = np.argpartition(d, half)
            order[lo + 1 : hi] = here[1:][by_distance]
            inner_far[lo], outer_near[lo] = d[by_distance[:half]].max(), d[by_distance[half]]
            todo += [(lo + 1, lo + 1 + half), (lo + 1 + half, hi)]
        return VantageTree(ids[order], vectors[order], inner_far, outer_near)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest vectors of each query other than its own: distances and ids, nearest first,
        ties to the smaller id. Where there are fewer, infinite distances fill the rows."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms, query_norms = (self.vectors**2).sum(1), (queries**2).sum(1)
        # What rounding can add to a squared distance taken from norms and products, per unit of norm.
        doubt = 16 * (queries.shape[1] + 4) * np.finfo(np.float64).eps
        step = max(1, _BLOCK_VALUES // max(1, _LEAF * queries.shape[1]))

        def meet(q: np.ndarray, lo: int, hi: int) -> None:
            """Screen with one matrix product, then measure exactly what may be among the k nearest."""
            norm = query_norms[q][:, None] + norms[lo:hi]
            least = norm * (1 - doubt) - 2 * (queries[q] @ self.vectors[lo:hi].T)
            # Negated, so that distances too large for the screen are measured as well.
            rows, cols = np.nonzero(~(least > best[q, -1:] ** 2) & (self.ids[lo:hi] != query_ids[q][:, None]))
            d = np.sqrt(((queries[q[rows]] - self.vectors[lo + cols]) ** 2).sum(-1))
            owner = np.r_[np.repeat(np.arange(len(q)), k), rows]
            all_d, all_ids = np.r_[best[q].ravel(), d], np.r_[found[q].ravel(), self.ids[lo + cols]]
            order = np.lexsort((all_ids, all_d, owner))
            held = k + np.bincount(rows, minlength=len(q))
            first = order[(np.cumsum(held) - held)[:, None] + np.arange(k)]
            best[q], found[q] = all_d[first], all_ids[first]

        def visit(q: np.ndarray, lo: int, hi: int) -> None:
            if not len(q) or lo >= hi:
                return
            if hi - lo <= _LEAF:
                for i in range(0, len(q), step):
                    meet(q[i : i + step], lo, hi)
                return
            d = _distances(queries[q], self.vectors[lo : lo + 1])[:, 0]
            meet(q, lo, lo + 1)
            middle = lo + 1 + (hi - lo - 1) // 2
            # Nearest that each half can be, less what rounding may add.
            inner = (d - self.inner_far[lo]) * relax * (1 - 1e-9) - 1e-12
            outer = (self.outer_near[lo] - d) * relax * (1 - 1e-9) - 1e-12
            first_in = inner <= outer
            visit(q[first_in], lo + 1, middle)
            visit(q[~first_in], middle, hi)
            visit(q[first_in & (outer <= best[q, -1])], middle, hi)
            visit(q[~first_in & (inner <= best[q, -1])], lo + 1, middle)

        visit(np.arange(len(queries)), 0, len(self.ids))
        found[np.isinf(best)] = np.iinfo(np.int64).max
        return best, found


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only and is not zero; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, relax: float = 1.0, shard_rows: int = 8192, block_rows: int = 2048
) -> DataFrame:
    """The k nearest other vectors of every query by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Returns
    query_id, rank (from 1), vec_id, score (the distance, in double precision), ties to the smaller
    vec_id. Null, zero and non-finite vectors take no part, nor do rows without vec_id; an id given
    several times counts once, with its smallest vector. Only vectors of equal length are compared.
    """
    good = (
        vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
        .withColumn("dim", F.size("embedding"))
    )
    n, asking = vectors.select(F.count(F.lit(1)), F.count_if(is_query)).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asking // block_rows) or 1
    part = F.xxhash64("vec_id")

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree.build(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]))
        return pd.DataFrame([[rows["dim"].iloc[0], rows["shard"].iloc[0], -1, *(a.tobytes() for a in tree)]])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[rows["dim"].iloc[0], rows["block"].iloc[0], rows["vec_id"].to_numpy().tobytes(), _matrix(rows["embedding"]).tobytes()]])

    trees = (
        good.withColumn("shard", F.pmod(part, F.lit(shards)).cast("int")).groupBy("dim", "shard")
        .applyInPandas(plant, "dim int, shard int, block int, ids binary, vectors binary, inner_far binary, outer_near binary")
    )
    asked = (
        good.filter("asks").withColumn("block", F.pmod(part, F.lit(blocks)).cast("int")).groupBy("dim", "block")
        .applyInPandas(pack, "dim int, block int, ids binary, vectors binary")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    # Each tree comes once, followed by all blocks of queries.
    visits = trees.unionByName(asked, allowMissingColumns=True).repartition("dim", "shard").sortWithinPartitions("dim", "shard", "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, place = None, None
        for row in (r for batch in batches for r in batch.itertuples(index=False)):
            ids, rows = np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors).reshape(-1, row.dim)
            if row.block < 0:
                tree, place = VantageTree(ids, rows, np.frombuffer(row.inner_far), np.frombuffer(row.outer_near)), (row.dim, row.shard)
            elif place == (row.dim, row.shard):  # else no vector of this length is in the shard
                d, near = tree.search(ids, rows, k, relax)
                out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": near.ravel(), "score": d.ravel()})
                yield out[np.isfinite(out["score"])]

    found = visits.mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
