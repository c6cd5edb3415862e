"""Runnable document jobs over the ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import documents as D
from storelens.sources.tables import read_table


def chunk_by_bytes(spark: SparkSession, data_dir: str, max_bytes: int = 3000) -> DataFrame:
    """Each document split into chunks of at most ``max_bytes`` UTF-8 bytes at clause boundaries."""
    return D.chunk_by_bytes(read_table(spark, data_dir, "documents", ["doc_id", "text"]), max_bytes)


def timed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scripts split into phrases of up to nine words with start times by character share."""
    return D.timed_phrases(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
