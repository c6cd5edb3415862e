"""Each stage of the corpus pipeline on odd documents: nulls, empty texts, repeated rows and columns with clashing names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id int, n_hit int, copies string"
SOUNDS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ein", "ung", "ach"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, "kato mira toka rami kami tora mika rato kara mito")], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(2, 5))) for _ in range(40))
        rows.append((i, text, lang if i % 3 else None, f"s{i % 2}", 5, 0.25, 7, 9, "mine"))
    odd = (0.25, 7, 9, "mine")
    rows += [(200, None, None, None, None, *odd), (201, "", "aa", "s0", 0, *odd), (202, "12 ?!", None, "s1", 5, *odd), rows[5],
             (None, rows[7][1] + " rami", None, None, 5, *odd),
             (203, "before Kato mira, toka rami kami tora mika rato kara mito! after", "aa", "s0", 5, *odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def outcome(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.score, r._id, r.n_hit, r["copies"]) == (0.25, 7, 9, "mine") for r in rows)
    return rows


def test_languages(spark, docs, folder):
    rows = outcome(corpus_pipeline.in_a_language, spark, docs, folder)
    assert len(rows) == 123 and not {200, 201, 202} & {r.doc_id for r in rows}
    assert all(r.lang == ("aa" if r.doc_id % 2 else "bb") for r in rows if r.doc_id is not None and r.doc_id < 200)


def test_without_any_language_label_documents_stay(spark, docs, folder):
    unlabelled = docs.drop("lang").selectExpr("doc_id", "text", "cast(null as string) as lang", *docs.columns[3:])
    rows = outcome(corpus_pipeline.in_a_language, spark, unlabelled, folder)
    assert len(rows) == 123 and all(r.lang is None for r in rows)


def test_near_duplicates(spark, docs, folder):
    rows = outcome(corpus_pipeline.without_near_duplicates, spark, docs, folder)
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and set(range(120)) - {7} <= set(ids) and 200 in ids and 201 not in ids


def test_benchmark_passages(spark, docs, folder):
    rows = outcome(corpus_pipeline.without_benchmark_passages, spark, docs, folder)
    assert len(rows) == docs.count() - 1 and 203 not in {r.doc_id for r in rows}


def test_source_mix(spark, docs, folder):
    rows = outcome(corpus_pipeline.mixed_sources, spark, docs, folder)
    assert {r.source for r in rows} == {"s0", "s1", None}


def test_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert outcome(stage, spark, docs.limit(0), folder) == []
