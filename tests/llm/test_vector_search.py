"""Vector search against brute force: recall, exact scores, copies and vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from opsflow.llm.vector_search import nearest_vectors


def exact(vectors: dict[int, np.ndarray], query: int, n: int) -> list[tuple[int, float]]:
    unit = lambda v: v / np.linalg.norm(v)
    scores = [(round(float(unit(v) @ unit(vectors[query])), 12), i) for i, v in vectors.items() if i != query]
    return [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:n]]


def test_recall_without_clusters(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=48).astype(np.float32).astype(np.float64) for i in range(9000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(row.query_id, {})[row.rank] = row
    hits = 0
    for query, rows in found.items():
        assert sorted(rows) == [1, 2, 3, 4, 5]
        best = dict(exact(vectors, query, 5))
        hits += len(best.keys() & {r.vec_id for r in rows.values()})
        for row in rows.values():
            a, b = vectors[query], vectors[row.vec_id]
            assert abs(row.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-12
    assert len(found) == 90 and hits >= 0.9 * 5 * 90


def test_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(0, 40)] + [(100 + i, [1.0, float(i), 0.5]) for i in range(5)]
    odd = [(200, None), (250, [0.0, 0.0, 0.0]), (300, [1.0, None, 0.0]), (350, [1.0, float("nan"), 0.0]), (400, [float("inf"), 0.0, 1.0]),
           (450, []), (500, [1.0, 2.0]), (None, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    vectors = {i: np.array(v) for i, v in rows}
    assert found == {q: [i for i, _ in exact(vectors, q, 5)] for q in (0, 100)}


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0]), (2, [-2.0])], schema), F.lit(True)).count() == 2
