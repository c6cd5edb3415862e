"""Benchmark passages against a word-by-word version."""

import random
import re

import pytest

from storelens.llm import decontaminate


def words_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("max_bytes", [300, 16 << 20])
def test_passages_match_a_plain_search(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(decontaminate, "MAX_BYTES", max_bytes)
    rng = random.Random(3)
    vocabulary = "alpha beta Gamma été 12 x ñu delta".split()
    phrase = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, phrase(n)) for i, n in enumerate([14, 30, 10, 9, 4, 40, 12])] + [(7, None), (8, "?!"), (9, "")]
    items += [(10, items[0][1])]
    texts = [phrase(60) for _ in range(10)]
    texts += [phrase(5) + "; " + t.upper().replace(" ", "--") + "\n" + phrase(7) for _, t in items if t]
    texts += [None, "", "...", phrase(20000), items[1][1][:40]]
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_hit int, extra string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {
        i: plain(t, items) for i, t in enumerate(texts)}


def test_documents_or_spans_are_removed(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before. {item.title()}! after", "x"), (2, "clean text", "y"), (3, None, None)],
                                 "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(1, item), (None, "after")], "item_id long, text string")
    kept = decontaminate.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    cut = decontaminate.decontaminate(docs, benchmark, remove="spans")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before. ", 2: "clean text", 3: None}
    assert decontaminate.decontaminate(docs.limit(0), benchmark.limit(0)).count() == 0
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == 3
