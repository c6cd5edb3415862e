"""Source divergence audit: how far the sources of each language differ in their words, and which words set each apart.

Terms are counted in bulk. Those of up to 8 bytes become one 64-bit word and those of up to 16 bytes two; each of these
buckets is radix-sorted and its runs are counted. Longer terms form a bucket of their own that is sorted as bytes.

Null texts, languages and sources count as ''. Every row is a document of its own, repeated ones too. A language in which
no term is frequent enough still lists its pairs of sources, with value 0. Other columns of the documents play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import slices, stored
from storelens.llm.terms import LETTERS, Terms, radix_order

# Shares are whole numbers of this many parts; every count is raised by PRIOR, so that no share is zero.
PARTS, PRIOR = 10**9, 5
# Terms x sources of one language that one task compares at a time.
CELLS = 1 << 21


def _sorted_buckets(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bucket of lengths, its terms in order (equal ones by document), and where a new term starts."""
    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((terms.sizes >= low) & (terms.sizes <= high))
        words = [terms.head[at]] if high == 8 else [terms.head[at], terms.tail[at]]
        order = radix_order(words)
        new = np.zeros(len(at), bool)
        for word in words:
            new[1:] |= np.diff(word[order]) != 0
        yield at[order], new
    at = np.flatnonzero(terms.sizes > 16).tolist()
    texts = {i: terms.term(i) for i in at}
    at.sort(key=texts.__getitem__)
    yield np.array(at, np.int64), np.array([i > 0 and texts[at[i]] != texts[at[i - 1]] for i in range(len(at))], bool)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each language and source, and in how many documents, for one slice at a time."""
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            lang, source = (part[c].dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
            group = lang * part.num_rows + source
            order = np.argsort(group, kind="stable")
            part, group = part.take(pa.array(order)), group[order]
            terms = Terms(part["text"], LETTERS)
            for at, new in _sorted_buckets(terms):
                if not len(at):
                    continue
                row = terms.row[at]
                new[0] = True
                new_row, new_group = new.copy(), new.copy()
                new_row[1:] |= np.diff(row) != 0
                new_group[1:] |= np.diff(group[row]) != 0
                runs = np.flatnonzero(new_group)
                first = pa.array(row[runs])
                yield pa.RecordBatch.from_pydict({
                    "lang": part["lang"].take(first), "source": part["source"].take(first),
                    "term": terms.strings(at[runs]),
                    "count": pa.array(np.diff(np.append(runs, len(at)))),
                    "docs": pa.array(np.add.reduceat(new_row.astype(np.int64), runs))})


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A raised count's share of the raised total, as 1 + a whole number of PARTS, exact for counts of any size."""
    top = (count + PRIOR).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", top, F.nullif(total + PRIOR * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def _distances(found: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences between each two sources of a language, summed over one bin of its terms."""
    names = groups["source"]
    terms = found["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(groups["absent"].fill_null(0).to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(found["source"], names).to_numpy(), terms.indices.to_numpy()] = found["share"].to_numpy()
    first, second = np.triu_indices(len(names), 1)
    value = [np.abs(shares[i + 1:] - shares[i]).sum(1) for i in range(len(names))]
    return pa.table({
        "lang": groups["lang"].take(pa.array(first)), "source": names.take(pa.array(first)),
        "item": names.take(pa.array(second)), "value": pa.array(np.concatenate(value).astype(np.int64))})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """For each language and source: part 'pair' ranks the language's other sources by difference, part 'term' the
    ``top`` terms that are more frequent here than in the whole language.

    Only terms in at least ``min_docs`` documents of the language count. ``docs`` has lang, source and text. The result
    has lang, source, part, item, value and rank; values are differences of shares in billionths.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = stored(docs.mapInArrow(_count, "lang string, source string, term string, count long, docs long"), "terms")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    counts = stored(found.join(kept, ["lang", "term"]).groupBy("lang", "source", "term")
                    .agg(F.sum("count").alias("count"), F.first("lang_count").alias("lang_count")), "term-counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    groups = stored(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumns({
        "share": _share(F.col("count"), F.col("total"), F.col("terms")),
        "lang_share": _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))})

    largest = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    bins = (largest or 0) // CELLS + 1
    term_bin = F.pmod(F.xxhash64("term"), F.lit(bins)).cast("int").alias("bin")
    pairs = (shares.select("lang", "source", "term", "share", term_bin).groupBy("lang", "bin")
             .cogroup(groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                                    .alias("bin")).groupBy("lang", "bin"))
             .applyInArrow(_distances, "lang string, source string, item string, value long"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                                  F.col("source").alias("item")))).alias("pair")
    pairs = (pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", both, "value")
             .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value"))
    apart = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(apart.withColumn("rank", rank).where(F.col("rank") <= top))
