"""Nearest vectors against brute force: ties, copies, unusable vectors, mixed lengths."""

import numpy as np
from pyspark.sql import functions as F

from folioflow.llm.vector_search import VantageTree, nearest_vectors


def brute(ids, vectors, query, k):
    d = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    return sorted((float(x), int(i)) for x, i, j in zip(d, ids, range(len(ids))) if j != query)[:k]


def test_matches_brute_force_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 6)).round(1)
    vectors[200:700] = vectors[200]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(9900, None, "x"), (9800, [0.0] * 6, "x"), (9700, [float("nan")] * 6, "x"), (9600, [None] * 6, "x"), (9500, [1.0, 2.0], "x"), (None, [1.0] * 6, "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    asks = F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False))
    got = {}
    for r in nearest_vectors(df, asks, shard_rows=300, block_rows=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == {q: brute(range(1200), vectors, q, 10) for q in range(0, 1200, 100)}
    assert nearest_vectors(df.limit(0), asks).count() == 0


def test_distances_far_from_the_origin_stay_exact():
    """Vectors close together but far out, where a matrix product alone would mix up the order."""
    rng = np.random.default_rng(3)
    vectors = 1e6 + rng.normal(size=(700, 16)) * 1e-3
    tree = VantageTree.build(np.arange(700), vectors)
    d, ids = tree.search(np.arange(0, 700, 7), vectors[::7], 5)
    for row, query in enumerate(range(0, 700, 7)):
        assert list(zip(d[row], ids[row])) == brute(range(700), vectors, query, 5)


def test_trees_are_not_repeated_for_blocks_of_queries(spark):
    df = spark.range(50).selectExpr("id vec_id", "array(cast(id as double), 1d) embedding")
    found = nearest_vectors(df, F.lit(True), k=3, shard_rows=7, block_rows=4)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    assert len(got) == 150 and [got[20, r] for r in (1, 2, 3)] == [19, 21, 18]


def test_relaxed_search_keeps_most_neighbours():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(200, 8)) + 20 * rng.normal(size=8) for _ in range(20)])
    ids = np.arange(len(vectors))
    tree = VantageTree.build(ids, vectors)
    exact = tree.search(ids[::50], vectors[::50], 10)[1]
    relaxed = tree.search(ids[::50], vectors[::50], 10, relax=1.5)[1]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) >= 0.9
