"""Remove passages that occur earlier in the corpus, by prefix-free parsing.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a smaller ``doc_id``, or before it in
the same document. Strings never cross documents and are judged on the input.

*Parse.* Every string of LENGTH bytes is assigned to its trigger: of the 32-byte grams in it, the one with the smallest
rolling hash. Consecutive strings with the same trigger form a phrase, stored with the bytes that its last string reaches.
Triggers depend on content only, so a repeated string always meets its first occurrence at the same trigger.

*Order.* Phrases are sorted by trigger, content and place: the suffix order of the parse, in which equal phrases stand
together, their first occurrence in front. Any order of contents serves, so hashes are compared in place of letters. All
but the first of equal phrases are repeats. Where one trigger has several different phrases, these make a dictionary, and
its suffixes are sorted in the same way, LENGTH bytes deep, which settles each string. Suffixes of unique phrases need no
sorting.

Rows travel as packed arrays. Each task sends one occurrence of a phrase at most, the first it saw, so a passage that a
large part of all documents share costs a row per task. A trigger with very many different phrases, such as a common line
between ever other texts, is crowded: its strings travel alone, each to a place of its own.

A null text is empty. Rows that repeat id and text count as one document; rows that repeat an id with other texts are
ordered by a hash of the text. Null ids come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.rolling import RangeHashes, grams, mixed, sliding_min
from storelens.llm.tables import flat_texts, slices, stored

LENGTH = 100
GRAM = 32
# Occurrences that a task holds before it sends them, and text bytes per partition of phrases.
HELD = 3_000_000
PARTITION_BYTES = 32 << 20
# Different phrases of one trigger, in one task and in all, from which on it is crowded.
CROWD, ALL_CROWD = 300, 30_000
NO_ID = np.iinfo(np.int64).min
# A record holds documents, then occurrences: the number of the document, hashes of trigger and content, the first start and
# how many starts follow each other. Numbers that mostly rise are kept as differences, which compress well.
DOC = {"doc_id": np.int64, "text_hash": np.int32}
ROW = {"doc": np.uint32, "trigger": np.uint64, "content": np.uint64, "at": np.uint32, "size": np.uint8}
RISING = ("doc_id", "doc", "at")
PACKED = "target int, text binary, " + ", ".join(f"{c} binary" for c in DOC | ROW)
FOUND = "doc_id long, text_hash int, repeats binary, open binary, crowded binary"
# What is known of a run of starts. MARK is added to the size of a phrase that stands for a crowded trigger.
OPEN, REPEAT, CROWDED = 0, 1, 2
MARK = 128


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers start, start + 1, ... of each run."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def triggers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the gram at each position, and for each string of LENGTH bytes where its trigger stands."""
    gram = grams(data, GRAM.bit_length() - 1)
    order = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    return gram, sliding_min(order, LENGTH - GRAM + 1).astype(np.uint32)


def phrases(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The phrases of texts in one byte array (each followed by a line end)."""
    gram, trigger = triggers(data)
    first, last = offsets[:-1], offsets[1:] - 1 - LENGTH
    docs = np.flatnonzero(last >= first)
    cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(trigger)) + 1, first[docs], last[docs] + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts <= last[doc]
    starts, ends, doc = starts[inside], ends[inside], doc[inside]
    return {"doc": doc, "trigger": gram[trigger[starts]], "content": RangeHashes(data)(starts, ends - 1 + LENGTH),
            "at": starts - offsets[doc], "size": ends - starts}


def strings(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Two independent hashes of each string of LENGTH bytes."""
    gram = grams(data, GRAM.bit_length() - 1)
    second = np.zeros(len(starts), np.uint64)
    for at in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
        second = mixed(second + gram[starts + at])
    return {"trigger": RangeHashes(data)(starts, starts + LENGTH), "content": second, "size": np.ones(len(starts), np.int64)}


def _runs(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of the packed runs of each document."""
    runs = [np.frombuffer(r or b"", np.uint32).reshape(-1, 2).astype(np.int64) for r in column.to_pylist()]
    doc, runs = np.repeat(np.arange(len(runs)), [len(r) for r in runs]), np.concatenate(runs)
    return doc, runs[:, 0] + offsets[doc], runs[:, 1]


def _packed(docs: dict, rows: dict, target: np.ndarray, text: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One record per target, with the documents that its rows need; ``text`` holds the phrases of all rows in a row."""
    order = np.argsort(target, kind="stable")
    found, first = np.unique(target[order], return_index=True)
    if text is not None:
        reach = rows["size"] + LENGTH - 1
        begin = np.cumsum(reach) - reach
    for number, mine in zip(found.tolist(), np.split(order, first[1:])):
        used, doc = np.unique(rows["doc"][mine], return_inverse=True)
        part = {c: docs[c][used] for c in DOC} | {c: rows[c][mine] for c in ROW} | {"doc": doc}
        part = {c: np.diff(v.astype(np.int64), prepend=0) if c in RISING else v for c, v in part.items()}
        letters = b"" if text is None else text[_spans(begin[mine], reach[mine])].tobytes()
        yield pa.RecordBatch.from_pydict({"target": pa.array([number], pa.int32()), "text": pa.array([letters], pa.binary())} | {
            c: pa.array([part[c].astype(kind).tobytes()], pa.binary()) for c, kind in (DOC | ROW).items()})


def _numbered(docs: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its document, in order of id, and one row of each document."""
    order = np.lexsort((docs["text_hash"], docs["doc_id"]))
    ids, hashes = docs["doc_id"][order], docs["text_hash"][order]
    new = np.ones(len(order), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return number, order[new]


def _homes(docs: dict, targets: int) -> np.ndarray:
    """The target that puts each document together. Copies of a text under different ids spread over all targets."""
    key = mixed(docs["doc_id"].astype(np.uint64)) + docs["text_hash"].astype(np.uint64)
    return (mixed(key) % np.uint64(targets)).astype(np.int64)


def _unpacked(records: list[dict]) -> tuple[dict, dict]:
    """All records of a partition, their documents numbered in order of id; phrases with text as their strings."""
    parts, docs = [], 0
    for record in records:
        part = {c: np.frombuffer(record[c], kind) for c, kind in (DOC | ROW).items()}
        part = {c: np.cumsum(v, dtype=v.dtype) if c in RISING else v for c, v in part.items()}
        part["size"] = part["size"].astype(np.int64)
        if record["text"]:
            size = part["size"]
            reach = size + LENGTH - 1
            row = np.repeat(np.arange(len(size)), size)
            part |= {"doc": part["doc"][row], "at": _spans(part["at"].astype(np.int64), size)} | strings(
                np.frombuffer(record["text"], np.uint8), _spans(np.cumsum(reach) - reach, size))
        part["doc"] = part["doc"].astype(np.int64) + docs
        docs += len(part["doc_id"])
        parts.append(part)
    whole = {c: np.concatenate([p[c] for p in parts]) if parts else np.zeros(0, k) for c, k in (DOC | ROW).items()}
    number, one = _numbered(whole)
    rows = {c: whole[c] for c in ROW} | {"doc": number[whole["doc"].astype(np.int64)]}
    return {c: whole[c][one] for c in DOC}, rows


def _judged(rows: dict, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in suffix order, without those alone with their trigger, and what is known of each.

    REPEAT: an earlier row is equal. OPEN: others share the trigger but not the content. CROWDED: very many do. -1: none.
    """
    order = np.argsort(rows["trigger"])
    again = np.zeros(len(order), bool)
    again[1:] = np.diff(rows["trigger"][order]) == 0
    shared = again | (rows["size"][order] >= MARK)
    shared[:-1] |= again[1:]
    order = order[shared]
    if not len(order):
        return order, np.zeros(0, np.int64)
    place = (rows["doc"][order].astype(np.uint64) << np.uint64(32)) | rows["at"][order].astype(np.uint64)
    sort = np.lexsort((place, rows["content"][order], rows["trigger"][order]))
    order, place = order[sort], place[sort]
    new = np.ones(len(order), bool)
    new[1:] = np.diff(rows["trigger"][order]) != 0
    head = new.copy()
    head[1:] |= np.diff(rows["content"][order]) != 0
    group = np.cumsum(new) - 1
    heads = np.bincount(group, head)
    marked = np.bincount(group, rows["size"][order] >= MARK) > 0
    kind = np.where(marked | (heads > crowd), CROWDED, np.where(heads > 1, OPEN, -1))[group]
    # The same place twice is the same document read twice, not a repeat.
    repeat = place != place[np.flatnonzero(head)[np.cumsum(head) - 1]]
    return order, np.where(repeat, REPEAT, np.where(head, kind, -1))


def _flush(docs: list[dict], rows: list[dict], targets: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Send what a task holds, by trigger, except what it can settle alone: that goes straight on to its document."""
    docs = {c: np.concatenate([d[c] for d in docs]) for c in DOC}
    number, one = _numbered(docs)
    rows = {c: np.concatenate([r[c] for r in rows]) for c in ROW}
    # Of rows that repeat a document, one speaks for all.
    speaks = one[number[rows["doc"]]] == rows["doc"]
    rows = {c: v[speaks] for c, v in rows.items()}
    order, kind = _judged(rows | {"doc": number[rows["doc"]]}, crowd)
    # One phrase of each crowded trigger tells other tasks.
    crowded = np.flatnonzero(kind == CROWDED)
    _, first = np.unique(rows["trigger"][order[crowded]], return_index=True)
    rows["size"][order[crowded[first]]] += MARK
    kind[crowded[first]] = -1
    settled = (kind == REPEAT) | (kind == CROWDED)
    target = (rows["trigger"] % np.uint64(targets)).astype(np.int64)
    target[order[settled]] = -1 - _homes(docs, targets)[rows["doc"][order[settled]]]
    rows["content"][order[settled]] = kind[settled]
    yield from _packed(docs, rows, target)


def _documents(part: pa.RecordBatch) -> dict:
    return {"doc_id": part["doc_id"].fill_null(NO_ID).to_numpy(), "text_hash": part["text_hash"].to_numpy()}


def _send_phrases(targets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, rows, held, count = [], [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                found = phrases(*flat_texts(part["text"]))
                docs.append(_documents(part))
                rows.append(found | {"doc": found["doc"] + count})
                count, held = count + part.num_rows, held + len(found["doc"])
                if held > HELD:
                    yield from _flush(docs, rows, targets, CROWD)
                    docs, rows, held, count = [], [], 0, 0
        if rows:
            yield from _flush(docs, rows, targets, CROWD)
    return run


def _send_suffixes(targets: int):
    """Open phrases with their text, by trigger, and the strings of crowded ones by themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unzipped(batches):
            for part in slices(batch, "text"):
                data, offsets = flat_texts(part["text"])
                docs = _documents(part)
                doc, start, size = _runs(part["open"], offsets)
                if len(doc):
                    gram, trigger = triggers(data)
                    rows = {"doc": doc, "trigger": gram[trigger[start]], "content": np.zeros(len(doc), np.uint64),
                            "at": start - offsets[doc], "size": size}
                    target = (rows["trigger"] % np.uint64(targets)).astype(np.int64)
                    yield from _packed(docs, rows, target, data[_spans(start, size + LENGTH - 1)])
                doc, start, size = _runs(part["crowded"], offsets)
                if len(doc):
                    doc, start = np.repeat(doc, size), _spans(start, size)
                    yield from _flush([docs], [strings(data, start) | {"doc": doc, "at": start - offsets[doc]}], targets, CROWD)
    return run


def _judge(targets: int):
    """Occurrences of whole triggers to runs of starts by document, with what is known of them as their content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = [record for batch in batches for record in batch.to_pylist()]
        for settled in (True, False):
            docs, rows = _unpacked([r for r in records if (r["target"] < 0) == settled])
            if not settled:
                order, kind = _judged(rows, ALL_CROWD)
                rows = {c: rows[c][order[kind >= 0]] for c in ROW} | {"content": kind[kind >= 0]}
            rows["size"] = rows["size"] % MARK
            if len(rows["doc"]):
                repeat = rows["content"] == REPEAT
                doc, start, end = _joined(*(rows[c][repeat].astype(np.int64) for c in ("doc", "at", "size")))
                cut = end - start
                # Long runs are told in pieces that fit the record's sizes.
                pieces = -(-cut // 100)
                row = np.repeat(np.arange(len(doc)), pieces)
                nth = _spans(np.zeros(len(doc), np.int64), pieces)
                found = {"doc": doc[row], "at": start[row] + 100 * nth, "size": np.minimum(100, cut[row] - 100 * nth),
                         "content": np.full(len(row), REPEAT), "trigger": np.zeros(len(row), np.uint64)}
                rows = {c: np.concatenate([rows[c][~repeat], found[c]]) for c in ROW}
                yield from _packed(docs, rows, _homes(docs, targets)[rows["doc"]])
    return run


def _joined(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching runs of each document, joined: document, start, end."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    reach = np.maximum.accumulate(end + (doc << 33)) - (doc << 33)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return doc[first], start[first], reach[last]


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: the runs of starts of each kind, as pairs of start and size."""
    docs, rows = _unpacked([record for batch in batches for record in batch.to_pylist()])
    columns = {}
    for name, kind in (("repeats", REPEAT), ("open", OPEN), ("crowded", CROWDED)):
        doc, start, size = (rows[c][rows["content"] == kind].astype(np.int64) for c in ("doc", "at", "size"))
        if kind == OPEN:  # each is a phrase with a trigger of its own
            order = np.argsort(doc, kind="stable")
            doc, start, size = doc[order], start[order], size[order]
        else:
            doc, start, end = _joined(doc, start, size)
            size = end - start
        pairs = np.stack([start, size], 1).astype(np.uint32)
        cuts = np.searchsorted(doc, np.arange(len(docs["doc_id"]) + 1))
        columns[name] = pa.array([pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    ids = docs["doc_id"]
    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                                      "text_hash": pa.array(docs["text_hash"])} | columns)


def _zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are compressed where they are shuffled to meet what was found about them."""
    zipper = zstandard.ZstdCompressor(1)
    for batch in batches:
        texts = pa.array([zipper.compress((t.as_py() or "").encode()) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], texts], ["doc_id", "text_hash", "text"])


def _unzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zipper = zstandard.ZstdDecompressor()
    for batch in batches:
        texts = pa.array([zipper.decompress(t.as_py()) for t in batch["text"]], pa.large_binary())
        yield pa.RecordBatch.from_pydict({c: batch[c] for c in batch.schema.names} | {"text": texts})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unzipped(batches):
        out = []
        for text, *found in zip(*(batch[c] for c in ("text", "repeats", "more"))):
            raw = text.as_py()
            start, size = np.frombuffer(b"".join(f.as_py() or b"" for f in found), np.uint32).reshape(-1, 2).astype(np.int64).T
            _, start, end = _joined(np.zeros(len(start), np.int64), start, size + LENGTH - 1)
            cuts = [0, *np.stack([start, end], 1).ravel().tolist(), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            out.append((len(raw), len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {
            c: pa.array([row[k] for row in out], kind) for k, (c, kind) in enumerate(kinds.items())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id long, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept.

    ``kept`` is what remains, as bytes: a cut may fall inside a character.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_BYTES))
    targets = 2 * parts  # two to a partition even out its size
    zipped = docs.mapInArrow(_zipped, "doc_id long, text_hash int, text binary")

    def settled(sent: DataFrame, name: str) -> DataFrame:
        runs = sent.repartition(parts, "target").mapInArrow(_judge(targets), PACKED).repartition(parts, "target")
        return stored(runs.mapInArrow(_by_document, FOUND), name)

    def matched(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
        found = found.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
        return rows.join(found, F.expr("doc_id <=> _id and text_hash = _hash"), how).drop("_id", "_hash")

    by_phrase = settled(docs.mapInArrow(_send_phrases(targets), PACKED), "phrases")
    unsettled = by_phrase.where("length(open) + length(crowded) > 0").drop("repeats")
    by_suffix = settled(matched(zipped, unsettled, "inner").mapInArrow(_send_suffixes(targets), PACKED), "suffixes")
    found = matched(by_phrase.select("doc_id", "text_hash", "repeats"),
                    by_suffix.select("doc_id", "text_hash", F.col("repeats").alias("more")), "left")
    return matched(zipped, found, "left").select("doc_id", "text", "repeats", "more").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
