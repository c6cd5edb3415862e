"""Targets against the resharing loop they stand for, and samples against their targets."""

import random

from pyspark.sql import functions as F

from storelens.llm import mixing


def plain_targets(sizes, weights, cap=3):
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        got = {s: cap * sizes[s] if s in full else left * weights[s] / open_ for s in sizes}
        above = {s for s in sizes if s not in full and got[s] > cap * sizes[s]}
        if not above:
            return got
        full |= above


def test_targets_match_resharing(spark):
    rng = random.Random(11)
    for many in (1, 2, 7, 30):
        sizes = {f"s{i}": rng.choice([0, 5, 900, 1000, 100_000]) + i for i in range(many)}
        weights = {s: rng.randrange(1, 50) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes],
                                     "source string, source_size long, weight double")
        want = plain_targets(sizes, weights)
        got = {r.source: r.target for r in mixing.targets(rows).collect()}
        assert all(abs(got[s] - want[s]) <= 1e-9 * sum(sizes.values()) for s in sizes)


def test_words_near_target_and_reruns_agree(spark):
    rng = random.Random(4)
    names = ["big"] * 30 + ["b", "é", "Z", None, "zz", "tiny"]
    rows = [(i, rng.choice(names), " ".join("w" * rng.choice([1, 3]) for _ in range(int(rng.lognormvariate(4, 1)))))
            for i in range(3000)]
    rows += [(5000, "none", None), (5001, "none", " \n"), (5002, "big", "w " * 20000), (None, "big", "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("mine"))
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    plan = mixing.sampling_plan(sizes, mixing.cyclic_weights(sizes))
    taken = mixing.with_copies(sizes, plan).collect()
    assert len(taken) == len(rows)
    by = {}
    for _, source, text in rows:
        by[source] = by.get(source, 0) + len((text or "").split())
    order = sorted((s for s in by if s is not None)) + [None]
    want = plain_targets(by, {s: i % 3 + 1 for i, s in enumerate(order)})
    for source in by:
        mine = [r for r in taken if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 * by[source] + 1e-9 for r in mine)
        assert abs(sum(r["size"] * r.copies for r in mine) - want[source]) <= 0.01 * want[source] + 2
        assert all(0 <= r.copies <= 3 for r in mine)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    again = sorted((r.doc_id or -1) for r in mix.collect())
    assert again == sorted(r.doc_id or -1 for r in taken for _ in range(r.copies))


def test_importance_raises_the_odds(spark):
    sizes = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"),
                                     F.when(F.col("id") % 2 == 0, 9.0).otherwise(1.0).alias("importance"))
    other = spark.range(4000, 4100).selectExpr("id doc_id", "'t' source", "10 size", "1.0D importance")
    sizes = sizes.union(other)
    plan = mixing.sampling_plan(sizes, spark.createDataFrame([("s", 1), ("t", 1000)], "source string, weight int"))
    even = (mixing.with_copies(sizes, plan).where("source = 's'").groupBy(F.col("doc_id") % 2)
            .agg(F.sum("copies")).collect())
    even = dict(map(tuple, even))
    assert even[0] > even[1]


def test_a_source_taken_in_whole_copies_is_not_cut(spark):
    sizes = spark.range(1024).selectExpr("id doc_id", "'s' source", "1L size")
    for weight in (1, 49):
        plan = mixing.sampling_plan(sizes, spark.createDataFrame([("s", weight)], "source string, weight int"))
        assert [(r.copies, r.share, r.cut, r.has_last) for r in plan.collect()] == [(1, 0.0, None, False)]
        assert mixing.with_copies(sizes, plan).where("copies = 1").count() == 1024


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixed(docs).count() == 0
