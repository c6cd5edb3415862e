"""Idempotent partition-level merges used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_if_exists


def _mark(spark: SparkSession, staging: str, partition_cols: list[str]) -> None:
    """Note beside ``staging`` which partition column its rows still have to be moved by; none when they are in place."""
    spark.createDataFrame([(c,) for c in partition_cols], "partition_col string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{staging}_pending")


def _move(spark: SparkSession, table: str, staging: str, partition_col: str) -> None:
    staged = spark.read.parquet(staging).repartition(partition_col)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table)
    _mark(spark, staging, [])


def finish_overwrite(spark: SparkSession, table: str, staging: str) -> None:
    """Complete an overwrite that was stopped while it replaced partitions. Call it before reading ``table``."""
    pending = read_if_exists(spark, f"{staging}_pending")
    for row in pending.collect() if pending is not None else []:
        _move(spark, table, staging, row["partition_col"])


def overwrite_partitions(rows: DataFrame, table: str, staging: str, partition_col: str) -> None:
    """Replace the ``partition_col`` partitions present in ``rows`` with ``rows``; other partitions stay.

    ``rows`` may be derived from the table itself, so they are written to a staging folder first. Replacing a partition
    deletes its old files before the new ones are in place; if the job stops there, the staged rows are still whole and
    ``finish_overwrite`` moves them again.
    """
    rows.write.mode("overwrite").parquet(staging)
    _mark(rows.sparkSession, staging, [partition_col])
    _move(rows.sparkSession, table, staging, partition_col)


def upsert_partitions(batch: DataFrame, table: str, staging: str, keys: Sequence[str], partition_col: str) -> None:
    """Insert or replace rows by ``keys`` (the batch wins), rewriting only the touched partitions."""
    spark = batch.sparkSession
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not parts:
        return
    finish_overwrite(spark, table, staging)
    old = read_if_exists(spark, table)
    rows = batch
    if old is not None:
        kept = old.filter(F.col(partition_col).isin(parts)).join(batch.select(*keys), list(keys), "left_anti")
        rows = kept.unionByName(batch.select(*kept.columns))
    overwrite_partitions(rows, table, staging, partition_col)
