"""Form-box checks against every pair of random boxes, and text chunking laws on small inline inputs."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from storelens.operators import documents as D

BOX_SCHEMA = ("doc_id long, page int, field_id string, label_box array<double>, entry_box array<double>, "
              "entry_text struct<font_size: double>")


def test_overlaps_match_every_pair(spark):
    rng = random.Random(12)

    def box():
        x, y = rng.randrange(0, 400, 5), rng.randrange(0, 2000, 5)
        return [float(v) for v in (x, y, x + rng.randrange(5, 90, 5), y + rng.randrange(5, 300, 5))]

    fields = [(doc, page, f"f{i}", box(), box(), None) for doc in (1, 2) for page in (1, 2) for i in range(25)]
    meet = lambda a, b: a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3]
    want = 0
    for sheet in {f[:2] for f in fields}:
        want += sum(meet(a, b) for a, b in combinations([r for f in fields if f[:2] == sheet for r in f[3:5]], 2))
    assert D.overlapping_boxes(spark.createDataFrame(fields, BOX_SCHEMA)).count() == want > 0


def test_more_boxes_make_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(D, "FIELDS_PER_TASK", 4, raising=False)
    fields = [(doc, 1, f"f{i}", [0.0, 9.0 * i, 5.0, 9.0 * i + 10], None, None) for doc in range(30) for i in range(4)]
    found = D.overlapping_boxes(spark.createDataFrame(fields, BOX_SCHEMA))
    found.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, found.select("doc_id", "field_a", "field_b").collect())) == [
        (doc, f"f{i}", f"f{i + 1}") for doc in range(30) for i in range(3)]


def test_an_entry_must_be_as_high_as_its_font(spark):
    heights = {"low": (8.0, (9.0,)), "equal": (9.0, (9.0,)), "high": (31.0, (9.0,)), "no text": (1.0, None)}
    fields = [(7, 3, name, [0.0, 0.0, 5.0, 5.0], [33.0, 100.0, 77.0, 100.0 + h], text) for name, (h, text) in heights.items()]
    assert [r.field_id for r in D.undersized_boxes(spark.createDataFrame(fields, BOX_SCHEMA)).collect()] == ["low"]


def test_chunks_respect_the_byte_limit_and_rejoin_to_the_clauses(spark):
    text = "Một câu tiếng Việt, with words. " * 40 + "x" * 120 + ". end"
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    chunks = D.chunk_by_bytes(docs, max_bytes=100).orderBy("doc_id", "chunk_no").collect()
    assert {r.doc_id for r in chunks} == {1}
    clauses = docs.filter("doc_id = 1").select(D.clauses(F.col("text")).alias("c")).first().c
    assert " ".join(r.chunk for r in chunks) == " ".join(clauses)
    assert all(r.bytes <= 100 or " " not in r.chunk for r in chunks)
    assert any(r.bytes > 100 for r in chunks)


def test_timed_phrases_cover_the_duration(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven. short one.")],
                                 "doc_id long, text string")
    out = D.timed_phrases(docs, duration=F.lit(10.0)).orderBy("phrase_no").collect()
    assert [r.phrase for r in out] == ["one two three four five six seven eight",
                                       "nine ten eleven.", "short one."]
    sizes = [len(r.phrase) for r in out]
    assert [round(r.start, 9) for r in out] == [round(10.0 * sum(sizes[:i]) / sum(sizes), 9) for i in range(3)]


def test_phrases_start_inside_a_short_script(spark):
    docs = spark.createDataFrame([(1, "a. b. c. d. e. f. g. h. i. j.")], "doc_id long, text string")
    assert max(r.start for r in D.timed_phrases(docs).collect()) < 10 / 2.5
