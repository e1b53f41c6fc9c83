"""The exact search against sorting all scores."""

import numpy as np

from unicontact.llm import exact_search
from unicontact.llm.exact_search import search_exactly

VECTOR = "vec_id long, vector array<long>, score string, size int"


def expected(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id and len(v) == len(query))
        rows += [(query_id, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(rows)


def found(spark, queries, vectors, k):
    frame = lambda rows: spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTOR).repartition(3)
    return sorted(tuple(r) for r in search_exactly(frame(queries), frame(vectors), k).select("query_id", "rank", "vec_id", "score").collect())


def test_best_scores_with_ties_copies_and_other_lengths(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = [(k, rng.integers(-9, 9, 6).tolist()) for k in range(400)]
    vectors += [(1000 + k, vectors[7][1]) for k in range(60)]  # many equal scores
    vectors += [(7, vectors[7][1]), (2000, [5, 5]), (2001, [1, -1]), (2002, [])]
    odd = [(3000, None), (3001, [None, 1, 2, 3, 4, 5]), (None, [1] * 6)]
    queries = vectors[::20] + vectors[-4:-1]
    monkeypatch.setattr(exact_search, "BLOCK", 100)
    assert found(spark, queries + odd, vectors + odd, 20) == expected(queries, vectors, 20)


def test_large_components_stay_exact(spark):
    rng = np.random.default_rng(4)
    vectors = [(k, (rng.integers(-(1 << 28), 1 << 28, 5)).tolist()) for k in range(60)]
    assert found(spark, vectors[:9], vectors, 4) == expected(vectors[:9], vectors, 4)


def test_few_or_no_vectors(spark):
    assert found(spark, [(1, [2, 3])], [(1, [2, 3]), (2, [0, 0]), (3, [-1, 0])], 20) == [(1, 1, 2, 0), (1, 2, 3, -2)]
    assert found(spark, [(1, [2, 3])], [(1, [2, 3])], 20) == [] == found(spark, [], [], 3) == found(spark, [(1, [1])], [], 3)
