"""Approximate nearest neighbours with learned partitions.

A bounded sample is fitted: its neighbour graph is cut into balanced parts with few edges between them, and a small
classifier learns to tell from a vector in which parts its neighbours lie. All vectors are then filed under their most
probable part. A query visits its most probable parts and compares itself to every vector there, exactly. How many parts it
visits is measured on the sample, so that the wanted recall is reached.

Vectors that are null, zero, of an unusual length, or hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SAMPLE = 8192
BLOCK = 2048


def neighbours(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    """Row numbers of the ``k`` nearest vectors of each query, leaving out its ``own`` row."""
    out = []
    for at in range(0, len(queries), 128):  # keeps the driver's work arrays to a few MB
        near = (vectors ** 2).sum(1) - 2 * queries[at:at + 128] @ vectors.T
        if own is not None:
            near[np.arange(len(near)), own[at:at + 128]] = np.inf
        out.append(np.argpartition(near, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, slack: float = 1.1, sweeps: int = 20) -> np.ndarray:
    """A part for each vertex of a neighbour graph: near equal sizes, few edges cut.

    Starts from halves along the direction of largest spread and moves vertices to the part of most of their neighbours,
    those that gain most first, while there is room.
    """
    part = np.zeros(len(vectors), int)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[group] - vectors[group].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(along)]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, group in enumerate(groups):
        part[group] = number
    source = np.repeat(np.arange(len(graph)), graph.shape[1])
    room = int(slack * len(part) / parts) + 1
    for _ in range(sweeps):
        votes = np.zeros((len(part), parts))
        np.add.at(votes, (source, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[source]), 1)
        wanted = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(part)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[wanted[v]] < room:
                sizes[part[v]] -= 1
                sizes[wanted[v]] += 1
                part[v], moved = wanted[v], moved + 1
        if not moved:
            break
    return part


class Router:
    """A classifier with one hidden layer that scores the parts a vector's neighbours may lie in."""

    def __init__(self, vectors: np.ndarray, wanted: np.ndarray, hidden: int = 128, rounds: int = 40, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = vectors.mean(0), vectors.std() + 1e-12
        x = self._scaled(vectors)
        shapes = [(x.shape[1], hidden), (1, hidden), (hidden, wanted.shape[1]), (1, wanted.shape[1])]
        self.weights = [rng.normal(0, np.sqrt(2 / max(a, 2)), (a, b)) * (a > 1) for a, b in shapes]
        first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                middle = np.maximum(x[rows] @ self.weights[0] + self.weights[1], 0)
                scores = middle @ self.weights[2] + self.weights[3]
                odds = np.exp(scores - scores.max(1, keepdims=True))
                error = (odds / odds.sum(1, keepdims=True) - wanted[rows]) / len(rows)
                back = (error @ self.weights[2].T) * (middle > 0)
                step += 1
                for i, g in enumerate((x[rows].T @ back, back.sum(0, keepdims=True), middle.T @ error, error.sum(0, keepdims=True))):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g ** 2
                    self.weights[i] -= 0.003 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, vectors):
        return (vectors - self.mean) / self.scale

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        middle = np.maximum(self._scaled(vectors) @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(middle @ self.weights[2] + self.weights[3]), axis=1, kind="stable")


class Index:
    """Parts, router and number of parts to visit, fitted on a sample."""

    def __init__(self, sample: np.ndarray, parts: int, k: int, recall: float):
        self.router, self.visits = None, 1
        if len(sample) < 40 * parts:
            return  # too few to cut: one part holds all
        graph = neighbours(sample, sample, k, np.arange(len(sample)))
        part = balanced_parts(graph, sample, parts)
        wanted = np.full((len(sample), parts), 1e-3)
        np.add.at(wanted, (np.repeat(np.arange(len(graph)), k), part[graph.ravel()]), 1)
        np.add.at(wanted, (np.arange(len(graph)), part), 1)
        # The recall is measured on vectors that the router has not seen.
        held = np.arange(len(sample)) % 5 == 0
        train = Router(sample[~held], (wanted / wanted.sum(1, keepdims=True))[~held])
        ranked = train.ranked(sample)
        place = np.argsort(ranked[held], axis=1)
        reached = place[np.arange(held.sum())[:, None], ranked[:, 0][graph[held]]]
        share = np.cumsum(np.bincount(reached.ravel(), minlength=parts)) / reached.size
        self.router, self.visits = train, int(np.searchsorted(share, recall)) + 1

    def parts(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        if self.router is None:
            return np.zeros((len(vectors), 1), int)
        return self.router.ranked(vectors)[:, :visits]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pack(part: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        for at in range(0, len(rows), BLOCK):
            mine = rows[at:at + BLOCK]
            yield pa.RecordBatch.from_arrays([pa.array([int(part[mine[0]])], pa.int32()), pa.array([ids[mine].tobytes()], pa.binary()),
                                              pa.array([vectors[mine].tobytes()], pa.binary())], ["part", "ids", "vectors"])


def _blocks(index, visits: int):
    """Vectors packed by part, each under its ``visits`` most probable parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
                part = index.value.parts(vectors, visits)
                row = np.repeat(np.arange(len(ids)), part.shape[1])
                yield from _pack(part.ravel(), ids[row], vectors[row])
    return run


def _repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small blocks of one part joined to full ones."""
    held: dict[int, list] = {}
    for batch in batches:
        for part, ids, vectors in zip(*(batch[c].to_pylist() for c in ("part", "ids", "vectors"))):
            block = held.setdefault(part, [[], [], 0])
            block[0].append(ids), block[1].append(vectors)
            block[2] += len(ids) // 8
            if block[2] >= BLOCK:
                yield _record(part, *held.pop(part)[:2])
    for part, (ids, vectors, _) in held.items():
        yield _record(part, ids, vectors)


def _record(part, ids, vectors):
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([b"".join(ids)], pa.binary()),
                                       pa.array([b"".join(vectors)], pa.binary())], ["part", "ids", "vectors"])


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Per query, (id, exact distance) of the ``k`` nearest other ids, ties to the smaller id.

    An id with several vectors counts once, at its nearest.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    norms = (vectors ** 2).sum(1)
    rough = norms + (queries ** 2).sum(1)[:, None] - 2 * queries @ vectors.T
    rough[query_ids[:, None] == ids] = np.inf
    # Rounding may swap near ties: whatever comes within its reach of the k-th is measured exactly.
    by_id = rough if len(firsts) == len(ids) else np.minimum.reduceat(rough, firsts, axis=1)
    kth = min(k, len(firsts)) - 1
    last = np.partition(by_id, kth, axis=1)[:, kth]
    reach = last + 1e-9 * (norms.max() + (queries ** 2).sum(1))
    for q, row in enumerate(rough <= reach[:, None]):
        mine = np.flatnonzero(row & np.isfinite(rough[q]))
        exact = np.sqrt(((vectors[mine] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[mine], exact))
        if len(firsts) < len(ids):
            best = best[np.sort(np.unique(ids[mine][best], return_index=True)[1])]
        best = best[:k]
        yield query_ids[q], ids[mine][best], exact[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, query_ids, queries in zip(*(batch[c].to_pylist() for c in ("ids", "vectors", "query_ids", "queries"))):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                vectors, queries = (np.frombuffer(v, np.float64).reshape(len(i), -1) for v, i in ((vectors, ids), (queries, query_ids)))
                found = list(nearest(queries, query_ids, vectors, ids, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([d for _, _, d in found]))],
                    ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(items: DataFrame, is_query: Column, k: int = 10, parts: int = 16, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of all other ``items`` (vec_id, embedding) to each query found.

    ``score`` is the Euclidean distance. Rows that repeat an id count once per query, at their nearest.
    """
    spark = items.sparkSession
    usable = items.where("vec_id is not null and size(embedding) > 0").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = usable.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                          & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (sizes.n if sizes else 0))
    # One vector of each id: repeated rows would pass for near neighbours and make the recall look better than it is.
    by_hash = F.xxhash64("vec_id"), F.col("vec_id")
    chosen = usable.select("vec_id").distinct().orderBy(*by_hash).limit(SAMPLE)
    sample = usable.join(F.broadcast(chosen), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = sample.orderBy(*by_hash).toArrow()["vector"].combine_chunks()
    sample = _matrix(sample) if len(sample) else np.zeros((0, 1))
    fitted = Index(sample, parts, k, recall)
    index = spark.sparkContext.broadcast(fitted)
    packed = "part int, ids binary, vectors binary"
    base = usable.select("vec_id", "vector").mapInArrow(_blocks(index, 1), packed)
    asked = usable.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"])
    asked = (asked.mapInArrow(_blocks(index, fitted.visits), packed).repartition("part").mapInArrow(_repack, packed)
             .withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}))
    found = base.join(asked, "part").mapInArrow(_search(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
