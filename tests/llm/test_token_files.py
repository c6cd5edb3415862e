"""Exact round trips of token-id files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storelens.llm import frames, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 300, 50257, 2**32])
def test_blocks_round_trip(size, top):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, top, size).astype(np.uint32)
    ids[rng.random(size) < 0.9] //= 7
    data = frames.encode(ids)
    assert np.array_equal(frames.decode(data), ids)
    assert np.array_equal(frames.decode(data, 3, 5), ids[384:640])


def test_files_hold_the_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 3000)
    rng = random.Random(6)
    words = ["the", "naïve", "don't", "x9", "漢字", "\n", "", "(a)", " ", "🙂", "<|endoftext|>", "12345", "I'll", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(300)]
    texts += ["plain words only, in a row.\nNext line " * n for n in (1, 50, 3000)] + [None, "", " ", "a  b", "a\n b", "a \nb"]
    rows = [(i * 3 if i % 50 else None if i else -5, t, "other") for i, t in enumerate(texts)] + [(9, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, path, VOCABULARY)
    got = token_files.read_index(spark, path).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    for row, (doc_id, text, _) in zip(got, order, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("added", [[], ["☃x"]])
def test_new_words_are_tokenised_together(added):
    """A token that stands for other bytes than its letters say makes them go one by one again."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.add_tokens(added)
    encoder, seen = token_files.PieceEncoder(tokenizer.to_str()), []
    one_by_one = encoder._tokenise
    encoder._tokenise = lambda texts: seen.extend(texts) or one_by_one(texts)
    words = [f"wörd{i}\n{'☃x' * (i % 7 == 0)}" for i in range(3000)]
    ids, sizes = encoder(pa.array([" ".join(words), None, "a " + " ".join(words[:50])]), 0)
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in (" ".join(words), "", "a " + " ".join(words[:50]))]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
    assert (len(seen) < 50) == (not added)


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY)
    assert token_files.read_index(spark, path).count() == 0
