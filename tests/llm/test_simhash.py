"""Fingerprints and near-duplicate components against a plain pairwise version."""

import random
import re

import numpy as np
import pytest
import xxhash

from storelens.llm import simhash
from storelens.llm.xxh64 import xxh64

WORDS = "red green blue one two three four five six seven eight nine ten".split()


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(marks):
    ids = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i in range(len(marks)):
            for j in range(i):
                if (marks[i] ^ marks[j]).bit_count() <= 4 and ids[i] != ids[j]:
                    ids[i] = ids[j] = min(ids[i], ids[j])
                    changed = True
    return ids


def test_hash_matches_the_reference_library():
    data = np.random.default_rng(1).integers(0, 256, 2000, np.uint8)
    lengths = np.arange(0, 700)
    got = xxh64(data, np.full(700, 3), lengths)
    assert got.tolist() == [xxhash.xxh64_intdigest(data[3:3 + n].tobytes(), 42) for n in lengths]


def test_components_match_a_pairwise_version(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([2, 30, 300]))) for _ in range(40)]
    texts = base + [t + " More" for t in base] + [t.upper() for t in base[:10]]
    texts += [None, "", " \n\t", "é   ü", "x" * 5000, "word " * 30000, base[0].replace(" ", "\n  ")]
    marks = [plain_fingerprint(t) for t in texts]
    want = plain_components(marks)
    docs = spark.createDataFrame([(i, t, "extra", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, root string, mark int").repartition(3)
    got = {r.doc_id: (r.mark % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (m, c) for i, (m, c) in enumerate(zip(marks, want))}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


@pytest.mark.parametrize("part", [8, 4096])
def test_a_large_group_of_close_fingerprints_is_split_without_losing_links(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(2)
    marks, mark = [], 0
    for _ in range(300):
        mark ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 9])))
        marks.append(mark)
    marks = sorted(set(marks))
    rows = spark.createDataFrame([(m - 2**64 if m >> 63 else m,) for m in marks], "mark long")
    links = simhash.connected_components(simhash.fingerprint_links(rows, 4)).collect()
    group = {r.node % 2**64: r.root for r in links}
    want = plain_components(marks)
    of = {}
    for m, c in zip(marks, want):
        assert of.setdefault(c, group.get(m, m - 2**64 if m >> 63 else m)) == group.get(m, m - 2**64 if m >> 63 else m)
    assert len(set(of.values())) == len(set(want))


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "quite other words stand in here now"), (None, None), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 5
    assert simhash.keep_one(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one(docs.limit(0)).count() == 0
