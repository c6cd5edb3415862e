"""Token-id files for training: documents in ascending ``doc_id`` order, tokenised, packed and indexed.

A file set is a folder of Parquet files. Each row is a segment: a run of whole documents with their ids and lengths, and
``ids``, their token ids as patched frame-of-reference blocks (see ``frames``). Segments are ordered by (part, segment).
Spark writes them, so they can go to any storage and a lost task is simply written again.

A null text is empty, and an empty text is its end id alone. Null ids come first; rows that repeat a ``doc_id`` follow each
other in the order of their texts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.frames import decode, encode
from storelens.llm.tables import slices

SEGMENT_BYTES = 4 << 20
# Bytes of pieces that a worker keeps: about half a million words.
KNOWN_BYTES = 8 << 20
# New pieces that are tokenised as one text.
JOINED_PIECES = 100
# Segments whose offsets may be broadcast to the files: 16 bytes each.
FEW_SEGMENTS = 500_000
# A byte-level vocabulary starts a new piece at every single space before a visible character. Texts with other spaces,
# or with the mark used to cut, are tokenised as a whole.
CUT = "\x00"
UNEVEN = r"\x00| [\s\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}\x1c-\x1f]| $|<\|"


class PieceEncoder:
    """Token ids of many texts. Each distinct piece is tokenised once and then looked up."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        parts = json.loads(model)
        before = parts["pre_tokenizer"] or {}
        self.cuts = (before.get("type") == "ByteLevel" and not before["add_prefix_space"] and before.get("use_regex", True)
                     and parts["normalizer"] is None)
        # A byte-level vocabulary writes each byte as one letter.
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _tokenise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def _tokenise_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_tokenise``, but faster, for pieces that begin with a space: many are one text, cut again by bytes."""
        rows = pa.array([*range(0, len(pieces), JOINED_PIECES), len(pieces)], pa.int32())
        ids, _ = self._tokenise(pc.binary_join(pa.ListArray.from_arrays(rows, pieces), "").to_pylist())
        token_ends, ends = np.cumsum(self.n_bytes[ids]), np.cumsum(pc.binary_length(pieces).to_numpy())
        counts = np.searchsorted(token_ends, ends) + 1
        if len(pieces) and not (counts[-1] == len(ids) and np.array_equal(token_ends[counts - 1], ends)):
            return self._tokenise(pieces.to_pylist())  # a token of the vocabulary stands for other bytes than its own
        return ids, np.diff(counts, prepend=0)

    def _learn(self, pieces: pa.Array) -> None:
        spaced = pc.starts_with(pieces, " ")
        ids, sizes = self._tokenise_joined(pieces.filter(spaced))
        other_ids, other_sizes = self._tokenise(pieces.filter(pc.invert(spaced)).to_pylist())
        back = np.argsort(np.argsort(~spaced.to_numpy(zero_copy_only=False), kind="stable"))
        sizes = np.concatenate([sizes, other_sizes])
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(sizes) - sizes)[back]])
        self.sizes = np.concatenate([self.sizes, sizes[back]])
        self.ids = np.concatenate([self.ids, ids, other_ids])

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end_id`` after each text, and the number of ids of each text."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, UNEVEN) if self.cuts else pa.array([True] * len(texts))
        pieces = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", CUT + " "), CUT)
        if self.known.nbytes > KNOWN_BYTES:
            self.forget()
        # Known pieces come first, so each piece gets the number it has there, and new ones the next numbers.
        before = len(self.known)
        codes = pa.concat_arrays([self.known, pieces.flatten()]).dictionary_encode()
        self._learn(codes.dictionary[before:])
        self.known = codes.dictionary
        piece = codes.indices.to_numpy()[before:]
        starts, lengths = self.starts[piece], self.sizes[piece]
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)]
        at = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])[at]
        if pc.any(whole).as_py():
            other, sizes = self._tokenise(pc.filter(texts, whole).to_pylist())
            others = iter(np.split(other, np.cumsum(sizes)))
            parts = [next(others) if w else ids[a:b] for w, a, b in zip(whole.to_pylist(), ends, ends[1:])]
            ids, ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(1)
def encoder_of(model: str) -> PieceEncoder:
    """One encoder per process: a worker that runs several tasks keeps the pieces it knows.

    Spark runs a task on every core already, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(model)


def _segments(model, end_id: int, percentile: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", SEGMENT_BYTES):
                ids, sizes = encoder(rows["text"], end_id)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())),
                    "ids": pa.array([encode(ids, percentile)], pa.binary())})
                segment += 1
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, percentile: float = 97) -> None:
    """Write ``docs`` (doc_id, text) as a file set at ``path``; ``end_id`` follows each document.

    ``tokenizer_file`` is a vocabulary of the tokenizers library on the machine that starts the job; it travels with the
    job, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    (rows.mapInArrow(_segments(model, end_id, percentile),
                     "part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, ids binary")
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, sizes, data in zip(*(batch[c].to_pylist() for c in ("start", "doc_ids", "sizes", "ids"))):
            raw, sizes = decode(data).astype("<u4").tobytes(), np.array(sizes, np.int64)
            ends = np.cumsum(sizes)
            cuts = list(zip((ends - sizes).tolist(), ends.tolist()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends - sizes),
                "n_tokens": pa.array(sizes), "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in cuts], pa.int64())})


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in a file set, from its decoded ids.

    ``start`` counts the ids of all documents before it. Offsets are summed per part and then over parts.
    """
    files = spark.read.parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    heads = files.select("part", "segment", "n_ids")
    parts = heads.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = heads.withColumn("start", within).join(parts, "part").select(
        "part", "segment", (F.col("start") + F.col("part_start")).alias("start"))
    if files.count() <= FEW_SEGMENTS:
        starts = F.broadcast(starts)
    return (files.join(starts, ["part", "segment"]).select("start", "doc_ids", "sizes", "ids")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
