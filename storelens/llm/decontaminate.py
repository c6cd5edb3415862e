"""Benchmark decontamination: find passages of test items inside training documents and remove them.

Texts are reduced to lower-case words. A window is ``size`` consecutive words of an item; an item of fewer words is one
window. The windows' hashes are broadcast, each document's word windows are looked up by hash, and every hit is verified
word by word. A benchmark whose text exceeds ``MAX_BYTES`` is broadcast in parts, one pass over the documents for each.

Null and empty texts, of documents or items, have no words and no hits. Items without an id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.rolling import STEP, RangeHashes
from storelens.llm.tables import flat_texts, slices, stored, word_bounds

# Benchmark text that one broadcast may hold.
MAX_BYTES = 16 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True


class Words:
    """The words of a column of texts, with a hash of each."""

    def __init__(self, column: pa.Array):
        data, offsets = flat_texts(column)
        self.text = LOWER[data]
        self.starts, self.ends = word_bounds(WORD[self.text])
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = RangeHashes(self.text)(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words that stays inside its text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(STEP) + self.hashes[k:k + count]
        inside = np.ones(count, bool)
        for back in range(1, size):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < count)]] = False
        at = np.flatnonzero(inside)
        return at, total[at] ^ (total[at] >> np.uint64(29))

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.text[s:e].tobytes() for s, e in zip(self.starts[at:at + size], self.ends[at:at + size]))


class Windows:
    """The windows of benchmark items, ready to be looked up by hash: for each length, sorted hashes, phrases, items."""

    def __init__(self, ids: list, texts: list, size: int):
        self.by_size = {}
        words = Words(pa.array(texts, pa.string()))
        counts = np.diff(words.first)
        for length in sorted({min(size, c) for c in counts.tolist() if c}):
            at, hashes = words.windows(length)
            item = np.searchsorted(words.first, at, side="right") - 1
            mine = counts[item] == length if length < size else counts[item] >= size
            order = np.argsort(hashes[mine], kind="stable")
            at, hashes, item = (x[mine][order] for x in (at, hashes, item))
            seen = np.zeros(1 << 22, bool)
            seen[hashes >> np.uint64(42)] = True
            phrases = [words.phrase(a, length) for a in at.tolist()]
            self.by_size[length] = seen, hashes, phrases, [ids[i] for i in item.tolist()]

    def hits(self, words: Words) -> Iterator[tuple[int, int, str | None]]:
        """(first word, length, item id) of each verified occurrence."""
        for length, (seen, known, phrases, items) in self.by_size.items():
            at, hashes = words.windows(length)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(42)])
            low, high = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
            found = low < high
            for a, lo, hi in zip(at[maybe[found]].tolist(), low[found].tolist(), high[found].tolist()):
                phrase = words.phrase(a, length)
                for k in range(lo, hi):
                    if phrases[k] == phrase:
                        yield a, length, items[k]


def _scan(windows):
    """Adds the hits of one broadcast part to those of earlier parts: hit words as [from, to) pairs, and item ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"])
                counts = np.diff(words.first)
                spans, items = part["spans"].to_pylist(), [set(x) for x in part["items"].to_pylist()]
                found: dict[int, list[tuple[int, int]]] = {}
                for at, length, item in windows.value.hits(words):
                    doc = int(np.searchsorted(words.first, at, side="right")) - 1
                    start = at - int(words.first[doc])
                    found.setdefault(doc, []).append((start, start + length))
                    items[doc].update(() if item is None else (item,))
                for doc, new in found.items():
                    spans[doc] = merge([*zip(spans[doc][::2], spans[doc][1::2]), *new])
                columns = {name: part[name] for name in part.schema.names}
                columns |= {"n_words": pa.array(counts, pa.int64()),
                            "n_hit": pa.array([sum(x[1::2]) - sum(x[::2]) for x in spans], pa.int64()),
                            "spans": pa.array(spans, pa.list_(pa.int32())),
                            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def merge(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching [from, to) pairs joined, as one flat ascending list."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with n_words, n_hit, items (sorted ids of the items found) and spans (hit words, flat [from, to) pairs).

    ``benchmark`` has item_id and text. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // MAX_BYTES) or 1
    found = docs.drop("n_words", "n_hit", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
        "spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(Windows([r.item_id for r in rows], [r.text for r in rows], size))
        found = found.mapInArrow(_scan(windows), found.schema)
        if part + 1 < parts:
            found = stored(found, "passages")
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            if spans:
                words, raw = Words(pa.array([text.as_py()])), text.as_py().encode()
                cuts = [0, *(int(words.starts[w] if k % 2 == 0 else words.ends[w - 1]) for k, w in enumerate(spans)),
                        len(raw)]
                texts.append(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode())
            else:
                texts.append(text.as_py())
        columns = {name: batch[name] for name in batch.schema.names} | {"text": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_pydict(columns)


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without the benchmark passages: without the ``documents`` that hold one, or without those ``spans``.

    Spans whose words touch are cut out as one, with what stands between them.
    """
    # The documents' own columns keep clear of those that are added.
    names = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    found = find_passages(docs.withColumnsRenamed(names), benchmark, size)
    if remove == "documents":
        found = found.where("n_hit = 0")
    elif remove == "spans":
        found = found.mapInArrow(_cut, found.schema)
    else:
        raise ValueError(f"remove must be documents or spans, not {remove!r}")
    return found.select(*(F.col(name).alias(c) for c, name in names.items()))
