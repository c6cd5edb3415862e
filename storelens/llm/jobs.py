"""The corpus operators over the tables of a data folder. Each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (decontaminate, divergence, language, licenses, mixing, repeats, search, simhash, token_files,
                           toxicity, url_filter, vector_index)
from storelens.llm.tables import stored
from storelens.session import scratch_path
from storelens.sources.tables import read_table


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates: 4-word shingles, 4 bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, by windows of ten words, and which items it comes from."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each document gives to a mix of all sources in proportion 1 : 2 : 3, at most three copies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    sizes = stored(docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    plan = mixing.sampling_plan(sizes, mixing.cyclic_weights(sizes))
    return mixing.with_copies(sizes, plan).select("doc_id", "size", "source_size", "target",
                                                  (F.col("size") * F.col("copies")).alias("taken"))


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and return where each one stands in them, with a checksum of its ids.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "tokens")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path, vocabulary)
    return token_files.read_index(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every passage of 100 bytes or more stays only where it first occurs."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


# Hosts and paths of the crawl that are kept or left out.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, by the rules above."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = url_filter.judge(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    items = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return vector_index.nearest_neighbours(items, F.col("vec_id") % 100 == 0)


def _fold(parts: int):
    """A row's fold by a checksum of its id; null without an id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language.learn(docs.where(_fold(4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    lexicon = toxicity.learn(toxicity.labelled_texts(docs, labels.where(_fold(5) != 0)))
    return toxicity.score(docs, lexicon).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that suit each benchmark item best, by term frequencies and rarity."""
    return search.best_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                 read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents", ["lang", "source", "text"]))
