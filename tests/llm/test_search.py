"""Ranked search against scoring every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from storelens.llm import search


def terms_of(text):
    found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain(docs, items, k):
    docs = [(i, Counter(terms_of(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    size, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    wanted = {}
    for item, text in items:
        if text is not None:
            wanted.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for doc, counts in docs:
            norm = 10 + 90 * sum(counts.values()) * size // total
            score = sum(floor(1000 * log((2 * size + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm)) for t in terms if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("leaf, max_bytes", [(2, 16 << 20), (64, 200)])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, leaf, max_bytes):
    monkeypatch.setattr(search, "LEAF", leaf)
    monkeypatch.setattr(search, "MAX_BYTES", max_bytes)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("the", "Été", "x1", "counterrevolution", "abcdefghij") for b in ("", "s", "ó", "9", "Ing")]
    phrase = lambda n: " ".join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, phrase(rng.randint(1, 40))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(80)]
    docs += [(5, docs[3][1]), (None, docs[3][1]), (600, None), (601, ""), (602, "-- !?"), (603, phrase(5000))]
    items = [(i, phrase(8)) for i in range(12)] + [(50, docs[3][1]), (51, None), (52, "?"), (53, "unheard of"), (0, "the x1"),
                                                   (None, "x1ó")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, length int").repartition(3)
    found = search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs.where("doc_id = 2"), items).count() == 0
    assert [r.doc_id for r in search.best_documents(docs, items).collect()] == [1]
