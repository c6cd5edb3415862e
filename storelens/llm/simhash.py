"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two documents are linked when their 64-bit fingerprints differ in at most ``radius`` bits. Candidates come from bit
blocks that must agree (pigeonhole, so no link is missed). Within a bucket of candidates the fingerprints are stored as
vertical bit planes, 64 fingerprints to a machine word: carry-save counters add up 64 distances at once, and a word is
abandoned as soon as all of its distances exceed the radius.

Null and empty texts have fingerprint zero and are linked like any other. Rows that repeat a ``doc_id`` each get a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.tables import flat_texts, slices, stored, word_bounds
from storelens.llm.xxh64 import xxh64

BITS = 64
# Fingerprints of one bucket that one task compares; larger buckets are split into pairs of parts.
PART = 4096
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def fingerprints(column: pa.Array, words: int) -> np.ndarray:
    """The SimHash of each text over shingles of ``words`` words."""
    data, offsets = flat_texts(column)
    starts, ends = word_bounds(WORD[data])
    # One space between words: keep the bytes of words and the one byte after each.
    keep = WORD[data]
    keep[ends] = True
    text = LOWER[data[keep]]
    text[np.cumsum(ends - starts + 1) - 1] = 32
    lengths = ends - starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    doc_start = np.cumsum(shingles) - shingles
    of = np.repeat(np.arange(len(count)), shingles)
    head = np.arange(len(of)) - doc_start[of] + first[of]
    tail = np.minimum(head + words, first[of + 1]) - 1
    hashes = xxh64(text, begin[head], begin[tail] + lengths[tail] - begin[head])
    out = np.zeros(len(count), np.uint64)
    if not len(hashes):
        return out
    # Eight counters to a word, one a byte: no run of more than 255 hashes is summed before they are widened.
    filled = np.flatnonzero(shingles)
    runs = np.union1d(doc_start[filled], np.arange(0, len(hashes), 255))
    runs_of_doc = np.searchsorted(runs, doc_start[filled])
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0101010101010101), runs)
        totals = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), runs_of_doc)
        for byte in range(8):
            out[filled] |= (totals[:, byte] * 2 > shingles[filled]).astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def _fingerprint_rows(words: int, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                mark = pa.array(fingerprints(part["text"], words).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), mark], [*kept, "mark"])
    return run


def within(rows: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of equal ``group``: the row numbers, and for each row a bit mask of the run's rows within ``radius``."""
    starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(starts, append=len(rows))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    work = np.cumsum(sizes * -(-sizes // BITS)) // (1 << 18)
    for chunk in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(work)) + 1):
        if len(chunk):
            yield from _compare(rows, starts[chunk], sizes[chunk], radius)


def _compare(rows, starts, sizes, radius):
    blocks = -(-sizes // BITS)
    first_block = np.cumsum(blocks) - blocks
    # Lanes: the run's fingerprints in order, the last block filled up with lanes that count as too far.
    run = np.repeat(np.arange(len(sizes)), sizes)
    row = np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run] + starts[run]
    lane = first_block[run] * BITS + row - starts[run]
    lanes = np.zeros(blocks.sum() * BITS, np.uint64)
    used = np.zeros(len(lanes), bool)
    lanes[lane], used[lane] = rows[row], True
    pack = lambda bits: np.packbits(bits, bitorder="little").view(np.uint64)
    planes = [pack((lanes >> np.uint64(p)) & np.uint64(1) != 0) for p in range(BITS)]
    # Each row meets each block of its run.
    pairs = blocks[run]
    who = np.repeat(np.arange(len(run)), pairs)
    block = np.arange(len(who)) - (np.cumsum(pairs) - pairs)[who] + first_block[run[who]]
    near = pack(used)[block]
    alive = np.arange(len(who))
    ones, twos, fours = (np.zeros(len(who), np.uint64) for _ in range(3))
    mine, open_ = rows[row[who]], near.copy()
    for p in range(BITS):
        differs = planes[p][block[alive]] ^ (np.uint64(0) - ((mine >> np.uint64(p)) & np.uint64(1)))
        carry = ones & differs
        ones ^= differs
        differs = twos & carry
        twos ^= carry
        carry = fours & differs
        fours ^= differs
        open_ &= ~carry
        if p % 8 == 7:
            open_ &= _at_most(ones, twos, fours, radius)
            near[alive] = open_
            left = open_ != 0
            alive, ones, twos, fours, mine, open_ = (x[left] for x in (alive, ones, twos, fours, mine, open_))
    ends = np.cumsum(sizes * blocks)
    linked = np.add.reduceat(np.bitwise_count(near).astype(np.int64), ends - sizes * blocks) > sizes
    for r in np.flatnonzero(linked):
        begin = ends[r] - sizes[r] * blocks[r]
        yield starts[r] + np.arange(sizes[r]), near[begin:ends[r]].reshape(sizes[r], blocks[r])


def _at_most(ones, twos, fours, radius):
    """Lanes whose three-bit count is at most ``radius``."""
    less, same = np.zeros_like(ones), ~np.zeros_like(ones)
    for plane, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            less, same = less | (same & ~plane), same & plane
        else:
            same = same & ~plane
    return less | same


def local_roots(near: np.ndarray) -> np.ndarray:
    """The first row that each row reaches through a matrix of neighbour bits."""
    root = np.full(len(near), -1)
    for r in range(len(near)):
        new = np.array([r]) if root[r] < 0 else []
        while len(new):
            root[new] = r
            reached = np.bitwise_or.reduce(near[new], axis=0)
            new = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:len(near)])
            new = new[root[new] < 0]
    return root


def _link_rows(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "mark")]
                held = [np.concatenate(x) for x in zip(held, new)]
                # The last bucket may go on in the next batch.
                cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            else:
                cut = len(held[0])
            bucket, mark = (x[:cut] for x in held)
            held = [x[cut:] for x in held]
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            if cut:
                for rows, near in within(mark.view(np.uint64), bucket, radius):
                    root = local_roots(near)
                    a.append(mark[rows])
                    b.append(mark[rows[root]])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
    return run


def fingerprint_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``marks`` (distinct ``mark``) within ``radius`` bits.

    Of each bucket only a star per connected part is returned, so the output never exceeds rows times tables.
    """
    count = marks.count()
    # Of radius + spare blocks of bits at least ``spare`` agree; more rows take longer agreeing keys, not larger buckets.
    spare = next((s for s in range(1, 5) if count / 2 ** (BITS * s / (radius + s)) <= PART / 64), 5)
    edges = [BITS * k // (radius + spare) for k in range(radius + spare + 1)]
    block_masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    masks = [signed(sum(chosen)) for chosen in combinations(block_masks, spare)]
    keys = F.array(*(F.struct(F.lit(t).alias("t"), F.col("mark").bitwiseAND(F.lit(m)).alias("key"))
                     for t, m in enumerate(masks)))
    rows = marks.select("mark", F.inline(keys))
    sizes = (rows.groupBy("t", "key").count().where(F.col("count") > PART)
             .select("t", "key", F.ceil(F.col("count") / PART).alias("parts")))
    rows = rows.join(sizes, ["t", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("mark"), F.col("parts"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Equal buckets are rows of one hash; distinct buckets that share it would only be compared in vain.
    rows = rows.select(F.xxhash64("t", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                       "mark")
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "mark")
            .mapInArrow(_link_rows(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, text_hash, mark, root, component_id) for each row of ``docs`` (doc_id, text).

    ``mark`` is the fingerprint as a signed long, ``root`` names the connected component and ``component_id`` is its
    smallest ``doc_id``. ``text_hash`` tells apart rows that repeat a ``doc_id`` with other texts.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = rows.drop("text").schema.add("mark", "long")
    rows = stored(rows.mapInArrow(_fingerprint_rows(words, ["doc_id", "text_hash"]), schema), "fingerprints")
    marks = rows.groupBy("mark").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(fingerprint_links(marks.select("mark"), radius))
    marks = (marks.join(roots, marks["mark"] == roots["node"], "left")
             .select("mark", "least_id", F.coalesce("root", "mark").alias("root")))
    least = marks.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rows.join(marks.select("mark", "root").join(least, "root"), "mark")


def keep_one(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that of the smallest ``doc_id``."""
    # The documents' own columns keep clear of those that are added.
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    docs = docs.withColumnsRenamed(names)
    found = near_duplicates(docs, words, radius)
    first = (found.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
             .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_id"]) & (F.xxhash64(docs["text"]) == first["_hash"]))
    # Exact copies of a row under the same id remain: keep one.
    return kept.dropDuplicates(["_id", "_hash"]).select(*(F.col(name).alias(c) for c, name in names.items()))
