"""Repeated passages against a search of every 100-byte string."""

import hashlib
import random

import pyarrow as pa
import pytest

from storelens.llm import repeats


def plain(rows):
    seen, out = {}, {}
    order = sorted(set(rows), key=lambda r: r[0])
    for doc_id, text in order:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if seen.setdefault(raw[i:i + 100], (doc_id, i)) != (doc_id, i):
                gone[i:i + 100] = b"\x01" * 100
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("limits", [{"HELD": 500}, {"CROWD": 2, "HELD": 900}, {"ALL_CROWD": 3}, {}])
def test_matches_a_plain_search(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(8)
    words = [w * rng.randrange(1, 4) for w in "ab cé de xyz 1 , the ñ\n".split(" ")]
    phrase = lambda n: " ".join(rng.choices(words, k=n))
    shared = [phrase(n) for n in (20, 30, 60, 200)]
    texts = [phrase(rng.randrange(5, 120)) + rng.choice(shared) + phrase(rng.randrange(60)) for _ in range(150)]
    texts += texts[:10] + [t[:70] + "edit" + t[80:] for t in texts[:30]]
    texts += ["a" * 3000, "abc" * 700, "-" * 99, "-" * 100, "-" * 101, None, "", shared[3] * 3]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, target int").repartition(6)
    got = {r.doc_id: tuple(r)[1:5] for r in repeats.remove_repeats(docs).collect()}
    assert got == plain(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, "x" + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (0, 0), (1, len(text)), (1, len(text)), (2, len(text))]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_repeat_in_one_task_keep_their_text(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "x" + text)], "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(1, 0), (1, 0), (2, len(text))]


def test_copies_of_one_text_spread_over_all_targets():
    text = "".join(map(str, range(200)))
    copies = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(400), pa.int64()), "text_hash": pa.array([7] * 400, pa.int32()),
                                         "text": [text] * 400})
    sent = [r for batch in repeats._send_phrases(16)([copies]) for r in batch.to_pylist()]
    found = [r for batch in repeats._judge(16)([pa.RecordBatch.from_pylist(sent)]) for r in batch.to_pylist()]
    for records in ([r for r in sent if r["target"] < 0], found):
        sizes = {r["target"]: len(r["doc_id"]) // 8 for r in records}
        assert len(sizes) == 16 and max(sizes.values()) < 50
