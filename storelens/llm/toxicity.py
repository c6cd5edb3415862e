"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits and signs that stand for
letters to those letters. One Aho-Corasick pass then finds all entries of the lexicon, each at the start of a word; entries
of two or three letters only as whole words. Scripts that put no spaces between words have no word starts: there, entries
are strings of two to four letters and count wherever they stand.
Exception phrases, longer words that only happen to start like an entry, cancel the entries inside them. The weights found,
in all and in proportion to the length of the text, give a probability.

The lexicon and the two factors are learned from labelled texts. A null or empty text has no entries and gets the low score
that this means.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from storelens.llm.rolling import mixed
from storelens.llm.tables import sample, stored

# Look-alikes: Cyrillic, Greek and full-width letters, then digits and signs written for letters.
LOOKALIKES = str.maketrans({
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "н": "h",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\W\d_]+")
# Letters of scripts written without spaces: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]+")
SHORTEST_STEM, LONGEST_STEM = 4, 7
# Twice the log-likelihood ratio that chance exceeds about once in 10,000 words.
SIGNIFICANT = 15.0


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass
class Lexicon:
    """``entries`` are word starts with their weights, or whole words if shorter than SHORTEST_STEM; ``exceptions`` are words that cancel the entries they start with."""

    entries: dict[str, float]
    exceptions: list[str]
    factors: tuple[float, ...] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.entries.items():
            found.add_word(word, (len(word), weight))
        for word in self.exceptions:
            found.add_word(word, (len(word), None))
        if len(found):
            found.make_automaton()
        return found


def weigh(text: str | None, automaton) -> tuple[float, float, list[str]]:
    """Sum of the weights found, the same per hundred words, and the entries."""
    text = fold(text or "")
    hits, exempt = {}, set()
    for end, (size, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - size + 1
        unspaced = UNSPACED.match(text, start)
        if start and text[start - 1].isalpha() and not unspaced:
            continue
        whole = unspaced or end + 1 == len(text) or not text[end + 1].isalpha()
        if weight is None:
            if whole:
                exempt.add(start)
        elif (whole or size >= SHORTEST_STEM) and weight > hits.get(start, (0.0, 0))[0]:
            hits[start] = weight, size
    hits = {s: h for s, h in hits.items() if s not in exempt}
    total = sum(w for w, _ in hits.values())
    # A word has about six letters; texts without spaces are measured by these.
    words = max(len(text.split()), len(text) / 12, 1)
    return total, 100 * total / words, [text[s:s + n] for s, (_, n) in hits.items()]


def _features(total, rate):
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(rate)], 1)


def _entries(text: str) -> set[str]:
    """All words of a folded text, their starts (with a final star), and strings of letters where no spaces part words."""
    words = set(WORD.findall(text))
    found = {w[:n] + "*" for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)} | words
    for run in set(UNSPACED.findall(text)):
        found -= {w for w in (run, *(run[:n] + "*" for n in range(SHORTEST_STEM, LONGEST_STEM + 1)))}
        found.update(run[i:i + n] for n in (2, 3, 4) for i in range(len(run) - n + 1))
    return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a word, or a word start (with a final star), stands."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic > 0].update(_entries(fold(text)))
        seen = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"entry": pa.array(seen, pa.string()), "clean": pa.array([counts[0][w] for w in seen], pa.int64()),
                                          "toxic": pa.array([counts[1][w] for w in seen], pa.int64())})


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> DataFrame:
    """Texts of about ``per_label`` rows of each label. They are chosen by ``labels`` (doc_id, toxic) alone, so that only
    their ids travel and no text does."""
    chosen = sample(labels.where("toxic is not null").select("doc_id", "toxic"), "toxic", per_label)
    # At most twice per_label rows a label.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three smallest hashes of each text's runs of five words, one for each way of hashing."""
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            words = text.encode().split()
            hashes = np.array([crc32(b" ".join(words[i:i + 5])) for i in range(max(len(words) - 4, 1))], np.uint64)
            found.append([int(mixed(hashes + np.uint64(seed)).min() >> np.uint64(1)) for seed in (1, 2, 3)])
        yield pa.RecordBatch.from_arrays([batch["toxic"], batch["text"], pa.array(found, pa.list_(pa.int64()))],
                                         ["toxic", "text", "least"])


def _without_copies(rows: DataFrame) -> DataFrame:
    """One text (toxic, text) of those that differ in a few words only: otherwise all words of a copied text look toxic.

    Each pass keeps one text for each smallest hash, which close copies mostly share.
    """
    rows = rows.select("toxic", "text")
    rows = rows.mapInArrow(_least_shingles, StructType([*rows.schema, StructField("least", ArrayType(LongType()))]))
    for k in range(3):
        rows = rows.groupBy("toxic", F.col("least")[k]).agg(F.min(F.struct("text", "least")).alias("r")).select("toxic", "r.*")
    return rows.select("text", "toxic")


def learn(labelled: DataFrame, per_label: int = 3000, least_texts: int = 5, least_weight: float = 2.5) -> Lexicon:
    """Learn from about ``per_label`` rows of each label of ``labelled`` (text, toxic 0 or 1).

    An entry is a word start, or a word of two or three letters, found in at least ``least_texts`` toxic texts, and there
    exp(``least_weight``) times as often as in others, which chance must not explain. So rare insults count, and those of
    languages with few texts.
    """
    rows = stored(_without_copies(sample(labelled.where("text is not null and toxic is not null").select("text", "toxic"),
                                         "toxic", per_label)), "labelled")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return Lexicon({}, [], (-4.0 if sizes.get(0) or not sizes else 4.0, 0.0, 0.0))
    weight = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    counts = stored(rows.mapInArrow(_word_counts, "entry string, clean long, toxic long").groupBy("entry")
                    .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn("weight", weight), "words")
    texts, share = F.col("toxic") + F.col("clean"), sizes[1] / (sizes[0] + sizes[1])
    ratio = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (texts * s))).otherwise(0.0)
                    for c, s in (("toxic", share), ("clean", 1 - share)))
    # The sample is bounded, and so is the lexicon.
    strong = counts.where((F.col("weight") >= least_weight) & (F.col("toxic") >= least_texts) & (ratio >= SIGNIFICANT)
                          & (F.col("entry").endswith("*") | F.length("entry").between(2, SHORTEST_STEM - 1)
                             | F.col("entry").rlike(f"^{UNSPACED.pattern}$")))
    entries: dict[str, float] = {}
    for r in sorted(strong.collect(), key=lambda r: (len(r.entry), r.entry)):
        word = r.entry.rstrip("*")
        if not any(word[:n] in entries and entries[word[:n]] >= r.weight - 0.7 for n in range(SHORTEST_STEM, len(word))):
            entries[word] = r.weight
    starts = [F.substring("entry", 1, n).isin([e for e in entries if len(e) == n]) for n in {len(e) for e in entries} if n >= SHORTEST_STEM]
    exceptions = counts.where(~F.col("entry").endswith("*") & (F.col("weight") < 0) & (F.col("clean") >= 2))
    for start in starts[1:]:
        starts[0] = starts[0] | start
    exceptions = [r.entry for r in exceptions.where(starts[0]).collect()] if starts else []
    lexicon = Lexicon(entries, exceptions)
    found = rows.mapInArrow(_weights(lexicon), "toxic int, total double, rate double").toArrow()
    lexicon.factors = _logistic(_features(*(found[c].to_numpy() for c in ("total", "rate"))), found["toxic"].to_numpy() > 0)
    return lexicon


def _weights(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [weigh(t, automaton) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.float64())], ["toxic", "total", "rate"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton's method with a light pull to zero; both labels weigh the same."""
    weight, factors = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        pull = 1e-4 * np.eye(len(factors))
        factors += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (y - p)) - pull @ factors)
    return tuple(factors.tolist())


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, score from 0 to 1, and the entries found."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            found = [weigh(text.as_py(), automaton) for text in batch["text"]]
            total, rate = (np.array([f[k] for f in found], float) for k in (0, 1))
            chance = 1 / (1 + np.exp(-np.clip(_features(total, rate) @ np.array(shared.value.factors), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance), pa.array([f[2] for f in found], pa.list_(pa.string()))],
                                             ["doc_id", "score", "entries"])
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, entries array<string>")
