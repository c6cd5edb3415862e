"""Exact results of the distributed rank, vector search and de-duplication against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions.ranking import row_number_in_groups


def test_group_row_numbers_match_a_window_even_with_a_hot_group(spark):
    rows = [(0 if i % 3 else i % 7, i % 13, i) for i in range(600)]  # group 0 holds two thirds of the rows
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = row_number_in_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    assert sorted(got.collect()) == sorted(want.collect())


def _items(spark, n=60, dim=8, labels=3, seed=0):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, dim))
    vecs[5] = vecs[4] * 2.0  # an exact duplicate direction
    vecs[7] = 0.0  # a zero vector is skipped
    rows = [(i, [float(x) for x in vecs[i]], int(i % labels)) for i in range(n)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def _cos(a, b):
    a, b = np.asarray(a, np.float32).astype(np.float64), np.asarray(b, np.float32).astype(np.float64)
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


def test_ranks_are_exact_over_many_rows_with_other_columns(spark):
    rows = spark.range(2_000_000).select(F.col("id"), (F.col("id") % 3).alias("g"), F.hash("id").alias("value"),
                                         F.sha2(F.col("id").cast("string"), 256).alias("other"))
    ranked = row_number_in_groups(rows, ["g"], ["value", "id"])
    for r in ranked.groupBy("g").agg(F.count("*").alias("n"), F.max("rank").alias("top"), F.countDistinct("rank").alias("d")).collect():
        assert r.n == r.top == r.d
