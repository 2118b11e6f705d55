"""The permutation index against a full search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ordersift.llm.neighbours import Reach, nearest_neighbours

VECTORS = "vec_id bigint, embedding array<float>, score string, block int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "own", 1) for i, v in rows], VECTORS)


def full_search(rows, query, k):
    own = dict(rows)
    scored = [(-float(np.dot(np.float64(own[query]), np.float64(v))), i) for i, v in own.items() if i != query]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_small_tables_are_searched_in_full(spark):
    rng = np.random.default_rng(1)
    # Vectors of different lengths, and 50 copies of one.
    rows = [(i, (rng.normal(size=8) * rng.integers(1, 9)).astype(np.float32).tolist()) for i in range(150)]
    rows += [(i, rows[20][1]) for i in range(150, 200)]
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0, k=7).collect()
    for query in range(0, 200, 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        want = full_search(rows, query, 7)
        assert [(r, i) for r, i, _ in own] == [(n + 1, i) for n, (i, _) in enumerate(want)]
        np.testing.assert_allclose([s for *_, s in own], [s for _, s in want])


def test_recall_on_random_vectors(spark):
    """Vectors without any structure are the hardest case."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 100 == 0, k=10, reach=Reach(least=50)).collect()
    hits = {(r["query_id"], r["vec_id"]) for r in found}
    want = {(q, i) for q in range(0, 6000, 100) for i, _ in full_search(rows, q, 10)}
    assert len(hits) == len(want) == 600
    assert len(hits & want) >= 0.9 * len(want)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (20, [1, 1]), (1, [0, 1]), (2, None), (3, [0, 0]), (4, [None, 1]), (5, [nan, 1]), (6, [inf, 1]), (7, []),
            (8, [1, 2, 3]), (None, [1, 1]), (1, [0, 1]), (9, [-1, 0]), (40, [nan, nan])]
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, 20, 1.0), (0, 2, 1, 0.0), (0, 3, 9, -1.0), (20, 1, 0, 1.0), (20, 2, 1, 1.0), (20, 3, 9, -1.0)]
    for empty in (table(spark, rows).where("false"), table(spark, [(3, [0, 0])])):
        assert nearest_neighbours(empty, F.lit(True)).collect() == []
