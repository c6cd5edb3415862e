"""Language of documents by a linear-chain conditional random field over words.

Every word gets a score per language from its byte trigrams, its affixes and itself, and neighbouring words influence each
other by learned transitions, so words in mixed text are labelled in context. Forward-backward gives each word's
probabilities; a document's language is the one with the largest share of all its words.

Lines are the chains. Long ones are labelled in overlapping pieces, which gives the same result. A null text, or one
without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from storelens.llm.rolling import RangeHashes, grams, mixed
from storelens.llm.tables import flat_texts, sample, slices, word_bounds

# Weights per language; features share them by hash.
TABLE_BITS = 16
# Longer chains are cut to pieces of CHAIN words, since one endless line would hold up all others. Each piece is labelled
# together with AROUND words on both sides, beyond which no word has a measurable influence.
CHAIN, AROUND = 200, 30
LETTER = np.zeros(256, np.uint8)
LETTER[65:91] = LETTER[97:123] = np.arange(97, 123)
LETTER[128:] = np.arange(128, 256)
SHIFT = np.uint64(64 - TABLE_BITS)


@dataclass
class Features:
    """The feature numbers of the words of some texts, word by word, and the words' chains."""

    index: np.ndarray
    first: np.ndarray
    chains: np.ndarray
    texts: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Trigrams of every word with its borders, its first and last three letters, and the word itself."""
    text = np.concatenate([[np.uint8(0)], LETTER[data], np.zeros(4, np.uint8)])
    starts, ends = word_bounds(text != 0)
    three = (mixed(text[:-2].astype(np.uint64) | text[1:-1].astype(np.uint64) << np.uint64(8)
                   | text[2:].astype(np.uint64) << np.uint64(16)) >> SHIFT).astype(np.int32)
    four = grams(text, 2)
    whole = RangeHashes(text)(starts, ends)
    sizes = ends - starts
    total = sizes + 3
    first = np.cumsum(total) - total
    index = np.empty(total.sum(), np.int32)
    at = np.arange(sizes.sum()) + np.repeat(starts - 1 - (np.cumsum(sizes) - sizes), sizes)
    index[np.arange(len(at)) + np.repeat(3 * np.arange(len(sizes)), sizes)] = three[at]
    for k, extra in enumerate((four[starts - 1] + np.uint64(1), four[np.maximum(ends - 3, 0)], whole)):
        index[first + sizes + k] = (mixed(extra) >> SHIFT).astype(np.int32)
    lines = np.concatenate([[0], np.flatnonzero(data == 10) + 2])
    return Features(index, first, np.unique(np.append(np.searchsorted(starts, lines), len(starts))), np.searchsorted(starts, offsets + 1))


def pieces(chains: np.ndarray) -> np.ndarray:
    """First words of the chains, and the number of words, after cutting every chain to at most ``CHAIN`` words."""
    counts = -(-np.diff(chains) // CHAIN)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(np.repeat(chains[:-1], counts) + CHAIN * place, chains[-1])


def label_words(emission: np.ndarray, move: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Label probabilities of every word in chains of any length."""
    cuts = pieces(chains)
    starts, ends = cuts[:-1], cuts[1:]
    chain = np.searchsorted(chains, starts, side="right") - 1
    low, high = np.maximum(starts - AROUND, chains[chain]), np.minimum(ends + AROUND, chains[chain + 1])
    sizes = high - low
    first = np.cumsum(sizes) - sizes
    word = np.arange(sizes.sum()) + np.repeat(low - first, sizes)
    found, _ = forward_backward(emission[word], move, np.append(first, len(word)))
    return found[(word >= np.repeat(starts, sizes)) & (word < np.repeat(ends, sizes))]


def forward_backward(emission: np.ndarray, move: np.ndarray, chains: np.ndarray):
    """Label probabilities of every word, and the expected number of moves between labels.

    ``chains`` are the first words of the chains and the number of words. All chains advance together, longest first.
    """
    sizes = np.diff(chains)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = chains[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
    forward = np.exp(emission - emission.max(1, keepdims=True))
    emission, moves = forward.copy(), np.zeros_like(move)
    for t, n in enumerate(active):
        rows = starts[:n] + t
        if t:
            forward[rows] *= forward[rows - 1] @ move
        forward[rows] /= forward[rows].sum(1, keepdims=True)
    backward = np.ones_like(forward)
    for t in range(len(active) - 1, 0, -1):
        rows = starts[:active[t]] + t
        ahead = emission[rows] * backward[rows]
        back = ahead @ move.T
        moves += move * ((forward[rows - 1] / (forward[rows - 1] * back).sum(1, keepdims=True)).T @ ahead)
        backward[rows - 1] = back / back.sum(1, keepdims=True)
    forward *= backward
    return forward / forward.sum(1, keepdims=True), moves


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emission(self, found: Features) -> np.ndarray:
        if not len(found.first):
            return np.zeros((0, len(self.languages)))
        return np.stack([np.add.reduceat(w[found.index], found.first) for w in self.weights], 1).astype(np.float64)

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text, the share of its words in each language; zeros without words."""
        if not self.languages:
            return np.zeros((len(column), 1))
        found = features(*flat_texts(column))
        words = label_words(self.emission(found), np.exp(self.moves), found.chains)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(words, 0)])
        counts = np.diff(found.texts)[:, None]
        return np.diff(sums[found.texts], axis=0) / np.maximum(counts, 1)


def fit(texts: list[str], languages: list[str], rounds: int = 6, seed: int = 0) -> Model:
    """Fit by gradient steps on the likelihood of word labels.

    Chains are made of pieces of 1 to 40 words from texts of all languages, so that changes of language are learned too.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    found = features(*flat_texts(pa.array(texts, pa.string())))
    truth = np.repeat([names.index(x) for x in languages], np.diff(found.texts))
    count = len(truth)
    model = Model(names, np.zeros((len(names), 1 << TABLE_BITS), np.float32), np.zeros((len(names), len(names))))
    if not count:
        return model
    sizes = np.diff(np.append(found.first, len(found.index)))
    cuts = np.unique(np.concatenate([[0, count], np.cumsum(rng.integers(1, 41, count // 8 + 1)) % count, found.texts]))
    cuts = cuts[cuts <= count]
    squares, move_squares = np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1e-2)
    for _ in range(rounds):
        order = rng.permutation(len(cuts) - 1)
        for batch in np.array_split(order, max(1, count // 20_000)):
            words = np.concatenate([np.arange(cuts[p], cuts[p + 1]) for p in batch]) if len(batch) else []
            if len(words) < 2:
                continue
            chains = pieces(np.array([0, len(words)]))
            at = np.arange(sizes[words].sum()) + np.repeat(found.first[words] - (np.cumsum(sizes[words]) - sizes[words]), sizes[words])
            index = found.index[at]
            part = Features(index, np.cumsum(sizes[words]) - sizes[words], chains, chains)
            error, moves = forward_backward(model.emission(part), np.exp(model.moves), chains)
            error[np.arange(len(words)), truth[words]] -= 1
            inner = np.setdiff1d(np.arange(1, len(words)), chains)
            np.subtract.at(moves, (truth[words][inner - 1], truth[words][inner]), 1)
            for k in range(len(names)):
                step = np.bincount(index, np.repeat(error[:, k], sizes[words]), 1 << TABLE_BITS) / len(words)
                squares[k] += step ** 2 * 1e4
                model.weights[k] -= 0.3 * step * 1e2 / np.sqrt(squares[k])
            step = moves / len(words)
            move_squares += step ** 2 * 1e4
            model.moves -= 0.3 * step * 1e2 / np.sqrt(move_squares)
    return model


def learn(labelled: DataFrame, per_language: int = 600, words: int = 200) -> Model:
    """Fit on about ``per_language`` rows of each language of ``labelled`` (text, lang).

    The fit runs on the driver, so its input is bounded: of each of these texts it gets one run of up to ``words`` words, from
    anywhere in the text.
    """
    rows = sample(labelled.where("text is not null and lang is not null").select("text", "lang"), "lang", per_language)
    runs = F.regexp_extract_all("text", F.lit(rf"(?:\S++\s*+){{1,{words}}}"), 0)
    place = F.pmod(F.xxhash64("text"), F.greatest(F.size("runs"), F.lit(1))) + 1
    rows = rows.withColumn("runs", runs).select(
        F.substring(F.try_element_at("runs", place.cast("int")), 1, 50 * words).alias("text"), "lang").dropna().toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text, ...) with lang_pred and score, the share of the text's words that are in that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 3 << 18):
                shares = shared.value.shares(part["text"])
                best = shares.argmax(1)
                names = np.array([*shared.value.languages, "und"], object)[best]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(shares.max(1), 1.0))], schema.names)

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise("und"),
                                                     "score": F.when(has_letter, F.col("score")).otherwise(0.0)})
