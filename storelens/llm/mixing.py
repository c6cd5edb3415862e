"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. Its documents are taken in whole copies first (target / size, rounded down), and the
rest of the target is filled by a sample of fixed size: documents are ranked by their random odds divided by their
inclusion odds, and taken from the lowest rank on until the words are reached. Odds come from a hash of ``doc_id``, so a
rerun takes the same documents.

The rank at which a source is cut off is found in two steps of about sqrt(documents) rows each, sums per slice of ranks
and then the documents of one slice, so a source with most of the rows needs no task of its own.

A null text has no words. A null source is a source. Rows that repeat a ``doc_id`` share its rank and its copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of runs of other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    All words are shared out by weight. No source gets more than ``max_copies`` times its size; what is above goes to
    the others by weight. In order of size per weight the capped sources come first, so two running sums settle it.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    # The first source in this order that stays below its cap sets the level of all that follow.
    level = F.when(cap / F.col("weight") > level, level)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("_level", level).withColumn("_level", F.first("_level", ignorenulls=True).over(whole))
            .withColumn("target", F.least(cap, F.coalesce(F.col("weight") * F.col("_level"), cap))).drop("_level"))


def sampling_plan(sizes: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """One row per source: its size and target, the copies that every document gets, and where the sample is cut off.

    ``sizes`` has doc_id, source, size and optionally ``importance``, a positive factor on a document's inclusion odds;
    ``weights`` has source and weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    totals = (totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"))
              .select("t.*", F.col("w.weight").cast("double").alias("weight")))
    # Rounded, so that whole copies leave no share over.
    rate = F.coalesce(F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), 12), F.lit(0.0))
    plan = targets(totals, max_copies).withColumn("copies", F.floor(rate))
    plan = plan.withColumns({"share": rate - F.col("copies"),
                             "rest": F.col("target") - F.col("copies") * F.col("source_size")})
    plan = stored(plan, "sources")
    docs = plan.agg(F.sum("_docs")).first()[0] or 0
    ranked = _ranked(sizes, plan.where("share > 0"), seed).withColumn(
        "slice", F.floor(F.col("rank") / (F.col("rank") + 1) * math.ceil(math.sqrt(docs) + 1)))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (ranked.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words"))
             .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
             .where("before <= rest and before + words > rest"))
    edge_docs = (ranked.alias("r").join(edges.alias("e"), F.expr("r.source <=> e.source and r.slice = e.slice"))
                 .select("r.*", "e.before"))
    running = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # The first document that no longer fits: all before it are taken.
    cuts = (edge_docs.withColumn("reached", F.col("before") + F.sum("size").over(running)).where("reached > rest")
            .groupBy("source").agg(F.min(F.struct("rank", "doc_id", (F.col("rest") - F.col("reached") + F.col("size"))
                                                  .alias("gap"))).alias("cut")))
    plan = plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left").select("p.*", "c.cut")
    # One more document, the one that closes the gap best, brings the words near the target whatever the sizes.
    misfit = F.abs(F.col("size") - F.col("cut.gap"))
    closing = (_ranked(sizes, plan, seed).where(~_taken()).where(misfit < F.col("cut.gap"))
               .groupBy("source").agg(F.min(F.struct(misfit.alias("m"), "rank", "doc_id")).alias("last")))
    plan = plan.alias("p").join(closing.alias("c"), F.expr("p.source <=> c.source"), "left").select(
        "p.*", F.col("c.last.doc_id").alias("last_id"), F.col("c.last").isNotNull().alias("has_last"))
    return stored(plan.drop("_docs", "weight", "rest"), "mix")


def _ranked(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their source's row of ``plan`` and ``rank``: random odds over inclusion odds."""
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    odds = F.col("share") / (1 - F.col("share")) * (F.col("importance") if "importance" in docs.columns else 1)
    return (docs.alias("d").join(plan.withColumnRenamed("source", "_source").alias("p"), F.expr("d.source <=> _source"))
            .drop("_source").withColumn("rank", F.when(F.col("share") > 0, random / (1 - random) / odds)
                                        .otherwise(F.lit(1e300))))


def _taken() -> Column:
    cut = F.struct("cut.rank", "cut.doc_id")
    return F.when(F.col("cut").isNull(), F.col("share") > 0).otherwise(F.struct("rank", "doc_id") < cut)


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, source, ...) with source_size, target and ``copies``, how often the mix takes the document."""
    last = F.col("has_last") & F.col("doc_id").eqNullSafe(F.col("last_id"))
    rows = _ranked(docs, plan, seed).withColumn("copies", (F.col("copies") + (_taken() | last).cast("int")).cast("int"))
    return rows.drop("share", "cut", "last_id", "has_last", "rank")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources in code-point order, null last, weigh 1, 2, ... ``cycle`` and again from 1."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.select("source").distinct().withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1)


def mixed(docs: DataFrame, cycle: int = 3, max_copies: int = 3) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    plan = sampling_plan(sizes, cyclic_weights(sizes, cycle), max_copies)
    keys = docs.select("doc_id", "source", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = with_copies(keys, plan).where("copies > 0")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
