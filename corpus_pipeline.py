"""Prepare a training corpus: five stages from raw documents to token-id files.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. All but the last return
the columns of the documents table; the last returns where each document stands in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontaminate, language, mixing, simhash, token_files
from storelens.llm.tables import stored
from storelens.session import scratch_path
from storelens.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a known language; ``lang`` is set where it was missing.

    Null texts and texts without a letter go. Repeated rows stay. When no document says its language, nothing can be learned:
    all documents with a letter stay, and ``lang`` stays null.
    """
    # The documents' own columns keep clear of those that are added.
    names = {c: c if c in ("text", "lang") else f"column_{i}" for i, c in enumerate(docs.columns)}
    docs = docs.withColumnsRenamed(names)
    model = language.learn(docs)
    if model.languages:
        docs = (language.identify(docs, model).where("lang_pred <> 'und'")
                .withColumn("lang", F.coalesce("lang", "lang_pred")))
    else:
        docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.select(*(F.col(name).alias(c) for c, name in names.items()))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Repeated rows are duplicates; null and empty texts form one group."""
    return simhash.keep_one(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Null and empty texts hold none."""
    return decontaminate.decontaminate(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in the wanted proportions: some documents are left out, some repeated up to three times.

    A null source is a source of its own. Documents without words stand like any other of their source; a source that has
    nothing else is left out.
    """
    return mixing.mixed(docs)


def in_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as token-id files, and each document's place in them. A null or empty text is an end token alone."""
    path = scratch_path(spark, "corpus")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_index(spark, path)


STAGES = [
    ("language ID", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token files", in_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``. Each stage's documents are written before the next reads them."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number + 1 < len(STAGES):
            docs = stored(docs, "corpus-stage")
    return docs
