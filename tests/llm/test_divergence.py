"""Source divergence against counting word by word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import divergence
from storelens.llm.terms import radix_order


def plain(rows, min_docs, top):
    holders, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        holders[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        shares = {}
        for source in [*sources, None]:
            total = sum(counts[lang, source][t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in sources:
            pairs = [(-sum(abs(shares[source][t] - shares[other][t]) for t in kept), other.encode())
                     for other in sources - {source}]
            terms = [(shares[None][t] - shares[source][t], t.encode()) for t in kept
                     if counts[lang, source][t] and shares[source][t] > shares[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 21, 20])
def test_divergence_matches_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    rng = random.Random(8)
    words = ["a", "The", "straße", "été", "counterrevolution", "counterrevolutions", "abcdefgh", "abcdefghi", "ÉTÉ", "w" * 40,
             "日本語", "b1c", "sixteen-bytes"]
    rows = []
    for i in range(200):
        source = rng.choice(["s1", "s2", "S3", "é", "", None])
        rows.append((rng.choice(["en", "de", None, ""]), source, " ".join(rng.choices(words, k=rng.randint(0, 30)))))
    rows += [("en", "silent", None), ("en", "digits", "12 34"), ("xx", "alone", "word"), ("yy", "p", "rare"), ("yy", "q", "")]
    rows += [("en", "s1", "The " * 5000)] + [rows[0]] * 3
    docs = spark.createDataFrame([(t, s, l, 1) for l, s, t in rows], "text string, source string, lang string, term int")
    found = divergence.source_divergence(docs.repartition(3), min_docs=10, top=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_radix_order_is_a_stable_sort():
    rng = np.random.default_rng(1)
    words = [rng.integers(3, size=500, dtype=np.uint64) << np.uint64(40), rng.integers(1 << 63, size=500, dtype=np.uint64) % 7]
    assert (radix_order(words) == np.lexsort(words[::-1])).all()
