"""Ranked lexical search: the documents that suit each item best, by term frequencies and rarity.

Every document is reduced to the terms that occur in some item. A block of these vectors becomes a tree: each lists its most
frequent terms first, so that documents share paths, and small neighbouring branches share a leaf. Every node knows the
highest count of each term below it and the smallest length norm, which together bound the score of all its documents.
Each item walks the tree depth first, the most promising branch first, and skips what can't reach its best documents.

Null and empty texts have no terms and are never found. Rows of the documents that share an id are ranked each on its own;
documents without an id come last among equal scores. Rows of the items that share an id (or have none) are one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.rolling import mixed
from storelens.llm.tables import slices, stored
from storelens.llm.terms import LETTERS_AND_DIGITS, Terms

# Text of items that one broadcast may hold; more items are searched in several passes.
MAX_BYTES = 16 << 20
# Documents in a leaf of the tree.
LEAF = 64
NO_ID = np.iinfo(np.int64).max


class Vocabulary:
    """Numbers the distinct ``terms`` and finds them in texts."""

    def __init__(self, terms: list[str]):
        packed = Terms(pa.array(terms, pa.string()), LETTERS_AND_DIGITS)
        self.long = {packed.term(i): i for i in np.flatnonzero(packed.sizes > 16).tolist()}
        self.ids = np.flatnonzero(packed.sizes <= 16)
        self.salt = 0
        while len(np.unique(self._hashes(packed)[self.ids])) < len(self.ids):
            self.salt += 1
        hashes = self._hashes(packed)
        self.ids = self.ids[np.argsort(hashes[self.ids])]
        self.hashes, self.head, self.tail = hashes[self.ids], packed.head[self.ids], packed.tail[self.ids]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def _hashes(self, terms: Terms) -> np.ndarray:
        return mixed(terms.head + np.uint64(self.salt) ^ mixed(terms.tail + np.uint64(1)))

    def find(self, terms: Terms) -> np.ndarray:
        """The number of each term; -1 where it is not one of the vocabulary."""
        out = np.full(len(terms.sizes), -1)
        hashes = self._hashes(terms)
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)] & (terms.sizes <= 16))
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.ids)] = 0
        same = (self.head[at] == terms.head[maybe]) & (self.tail[at] == terms.tail[maybe])
        out[maybe[same]] = self.ids[at[same]]
        for i in np.flatnonzero(terms.sizes > 16).tolist() if self.long else ():
            out[i] = self.long.get(terms.term(i), -1)
        return out


def _vectors(vocabulary):
    """Documents with at least one term: their number of terms, and count of each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                terms = Terms(part["text"], LETTERS_AND_DIGITS)
                known = vocabulary.value.find(terms)
                mine = np.flatnonzero(known >= 0)
                keys, counts = np.unique(terms.row[mine] << 32 | known[mine], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) << 32).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, counts)]
                vectors = pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "length": pa.array(terms.per_row), "terms": lists[0], "counts": lists[1]})
                yield vectors.filter(pa.array(terms.per_row > 0))
    return run


class DocumentTree:
    """A block of term vectors as a tree of shared paths, in which items look for their best documents.

    ``terms`` and ``counts`` hold the vectors one after another, ``sizes`` their lengths (at least 1). Terms are numbered
    from the most frequent one on, and ascend within a vector.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        ends = np.cumsum(sizes)
        paths, cuts = terms.astype(">u4").tobytes(), (4 * ends).tolist()
        paths = [paths[a:b] for a, b in zip([0, *cuts], cuts)]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, norms, starts = ids[order], norms[order], (ends - sizes)[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        entries = np.repeat(starts - self.starts[:-1], sizes[order]) + np.arange(len(terms))
        self.terms, counts = terms[entries], counts[entries].astype(np.int64)
        self.gains = _gain(counts, np.repeat(norms, sizes[order]))
        self.nodes: list[tuple[int, int]] = []
        self.branches: list[list[int]] = []
        self._grow()

        tops, found = np.zeros(int(terms.max()) + 1, np.int64), []
        for node, (low, high) in enumerate(self.nodes):
            a, b = self.starts[low], self.starts[high]
            np.maximum.at(tops, self.terms[a:b], counts[a:b])
            held = np.flatnonzero(tops)
            found.append((held, np.full(len(held), node), _gain(tops[held], norms[low:high].min())))
            tops[held] = 0
        term, node, gain = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(term, kind="stable")
        self.node_starts = np.searchsorted(term[order], np.arange(len(tops) + 1))
        self.node_of, self.node_gains = node[order], gain[order]
        self.least_id = [int(self.ids[low:high].min()) for low, high in self.nodes]

    def _grow(self) -> None:
        """Split the documents by their next term until LEAF or fewer, or only equal paths, are left together."""
        todo = [(0, len(self.ids), 0, None)]
        while todo:
            low, high, depth, parent = todo.pop()
            if parent is not None:
                self.branches[parent].append(len(self.nodes))
            self.nodes.append((low, high))
            self.branches.append([])
            cuts = np.zeros(0, np.int64)
            while high - low > LEAF and not len(cuts):
                at = self.starts[low:high] + depth
                ended = at >= self.starts[low + 1:high + 1]
                if ended.all():
                    break
                cuts = np.flatnonzero(np.diff(np.where(ended, -1, self.terms[np.where(ended, 0, at)]))) + 1
                depth += 1
            if len(cuts):
                start = last = low
                for cut in [*(cuts + low).tolist(), high]:
                    if cut - start > LEAF and last > start:
                        todo.append((start, last, depth, len(self.nodes) - 1))
                        start = last
                    last = cut
                todo.append((start, high, depth, len(self.nodes) - 1))

    def search(self, terms: list[int], weights: list[int], best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The first ``k`` of ``best`` and this block's documents, as (-score, id)."""
        bounds = np.zeros(len(self.nodes), np.int64)
        weight_of = np.zeros(len(self.node_starts) - 1, np.int64)
        for term, weight in zip(terms, weights):
            if term < len(weight_of):
                here = slice(self.node_starts[term], self.node_starts[term + 1])
                bounds[self.node_of[here]] += weight * self.node_gains[here]
                weight_of[term] = weight
        bounds, todo = bounds.tolist(), [0]
        while todo:
            node = todo.pop()
            if not bounds[node] or len(best) == k and (-bounds[node], self.least_id[node]) >= best[-1]:
                continue
            if self.branches[node]:
                todo += sorted(self.branches[node], key=bounds.__getitem__)
                continue
            low, high = self.nodes[node]
            a, b = self.starts[low], self.starts[high]
            scores = np.add.reduceat(weight_of[self.terms[a:b]] * self.gains[a:b], self.starts[low:high] - a)
            good = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
            good = good[np.lexsort((self.ids[low + good], -scores[good]))[:k]]
            best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[low + good].tolist())])[:k]
        return best


def _gain(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight: more with its count, less with the document's norm."""
    return 1000000000 * counts // (1000 * counts + 8 * norms)


def _search(number, items, k: int):
    """The best documents of one task for each of ``items`` (id, terms, weights); ``number`` renumbers the vectors' terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            terms, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            sizes, terms = np.diff(batch["terms"].offsets.to_numpy()), number.value[terms]
            order = np.argsort(np.repeat(np.arange(len(ids)), sizes) << 32 | terms, kind="stable")
            tree = DocumentTree(ids, batch["norm"].to_numpy(), sizes, terms[order], counts[order])
            best = [tree.search(t, w, found, k) for (_, t, w), found in zip(items.value, best)]
        rows = [(item[0], None if doc == NO_ID else doc, -score) for item, found in zip(items.value, best)
                for score, doc in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in zip(
            ("item_id", "doc_id", "score"), columns, (pa.int64(), pa.int64(), pa.int64()))})
    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score; only scores above 0.

    ``docs`` has doc_id and text, ``items`` has item_id and text; ids are integers. A score adds up the item's terms: rare
    ones weigh more, repeated ones count for less each time, and long documents need more of them.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MAX_BYTES + 1
    found = None
    for part in range(parts):
        wanted: dict[int | None, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            terms = Terms(pa.array([row.text]), LETTERS_AND_DIGITS)
            wanted.setdefault(row.item_id, set()).update(terms.strings(np.arange(len(terms.sizes))).to_pylist())
        names = sorted(set().union(*wanted.values()))
        vocabulary = spark.sparkContext.broadcast(Vocabulary(names))
        vectors = stored(docs.mapInArrow(
            _vectors(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>"), "term-vectors")

        size, length = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        holders = np.zeros(len(names), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        # Numbers from the most frequent term on.
        number = np.empty(len(names), np.int32)
        number[np.argsort(-holders, kind="stable")] = np.arange(len(names), dtype=np.int32)
        index = {name: i for i, name in enumerate(names)}
        searches = []
        for item_id, terms in wanted.items():
            mine = sorted((int(number[index[t]]), int(holders[index[t]])) for t in terms)
            searches.append((item_id, [n for n, _ in mine],
                             [floor(1000 * log((2 * size + 2) / (2 * h + 1))) for _, h in mine]))
        norm = F.expr(f"10 + 90 * length * {size}L div {max(length, 1)}L").alias("norm")
        best = vectors.where(F.size("terms") > 0).select("doc_id", norm, "terms", "counts").mapInArrow(
            _search(spark.sparkContext.broadcast(number), spark.sparkContext.broadcast(searches), k),
            "item_id long, doc_id long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
