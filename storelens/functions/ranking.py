"""Exact row numbers within groups that stay balanced when one group is huge.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task: a
store holding a third of all shoppers becomes one enormous sort. Here the rows
are range-partitioned on (group, order), so a large group spans several
partitions; each partition numbers its rows locally, and a small table of
per-(partition, group) counts turns local numbers into exact global ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root


def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def row_number_in_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                         out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group under ``order``.

    ``order`` must make the position unique (end it with a key column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in groups] + _sort_keys(order)
    checkpoint_root(spark)
    # Range bounds come from a sample: two computations could cut the rows in different places, so both reads below
    # must see one stored result.
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    # Local numbering: each (partition, group) slice is at most one range partition.
    local = Window.partitionBy("_pid", *groups).orderBy(*_sort_keys(order))
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = numbered.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"))
    # One row per (partition, group): small, ordered by partition to get each slice's offset.
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [numbered["_pid"] == offsets["_pid"]] + [numbered[g].eqNullSafe(offsets[g]) for g in groups]
    joined = numbered.join(offsets, cond, "inner").select(numbered["*"], offsets["_off"])
    return joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("int")).drop("_pid", "_local", "_off")


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """Exact 1-based position over the whole DataFrame, without a single-partition window."""
    return row_number_in_groups(df.withColumn("_all", F.lit(0)), ["_all"], order, out).drop("_all")


def discrete_percentiles(df: DataFrame, column: str, shares: Sequence[float], partitions: int | None = None) -> list:
    """The ceil(share x N)-th smallest non-null value of ``column`` for each share from 0 to 1; null if there are none.

    Equal values are counted before the shuffle, and the counts are sorted by range, so that no task meets all values. Only
    the ranges that hold a wanted rank are looked into.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # Range bounds come from a sample, so both reads below must see one stored result.
    counts = counts.repartitionByRange(n, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    ends, total = [], 0
    for row in counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        ends.append((row.part, total, total + row.n))
        total += row.n
    found = []
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    for share in shares:
        # Rounded first: 0.6 x 5 is 3, not a little more.
        rank = max(1, math.ceil(round(share * total, 6)))
        place = next(((part, start) for part, start, end in ends if start < rank <= end), None)
        found.append(place and counts.where(F.col("part") == place[0]).withColumn("reached", running + place[1])
                     .where(F.col("reached") >= rank).agg(F.min("value")).first()[0])
    return found
