"""Nearest vectors against a search of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import vector_index


def exact(vectors, query, k):
    distance = {i: float(np.sqrt(((v - vectors[query]) ** 2).sum())) for i, v in vectors.items() if i != query}
    return sorted((d, i) for i, d in distance.items())[:k]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16))
    vectors = {i: (centres[i % 30] + 0.4 * rng.normal(size=16)).astype(np.float32).astype(float) for i in range(3000)}
    vectors |= {i: vectors[5] for i in range(3000, 3300)}
    rows = [(i, v.tolist(), i) for i, v in vectors.items()]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, [1.0], 1), (9005, [], 1)]
    items = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank long")
    got = {}
    for r in vector_index.nearest_neighbours(items, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == {i for i in vectors if i % 50 == 0}
    hits = 0
    for query, found in got.items():
        want = exact(vectors, query, 10)
        hits += len({i for _, i in want} & {i for _, i in found})
        assert len(found) == 10 and found == sorted(found)
        assert all(abs(d - np.sqrt(((vectors[i] - vectors[query]) ** 2).sum())) < 1e-12 for d, i in found)
    assert hits >= 0.9 * 10 * len(got)


def test_few_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(i % 4, [float(i % 4), 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    got = vector_index.nearest_neighbours(items, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 2.0), (3, 3.0)]
    assert vector_index.nearest_neighbours(items.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_crowd_out_no_neighbour(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=4) for i in range(200)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] * 2 + [(7, vectors[7].tolist())] * 30
    items = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = {}
    for r in vector_index.nearest_neighbours(items, F.col("vec_id") < 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for _, i in exact(vectors, q, 10)] for q in range(20)}
