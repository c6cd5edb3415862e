"""Stored tables that change as a whole.

Each change writes a new version to a folder of its own and then adds one row to the table's list of versions. Readers take
the last version of the list, so they see either the old table or all of the new one, and a job that stops in between leaves
the table as it was. A table has one writer at a time. Folders of earlier versions stay; what removes them is the storage's
own retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import delete_where, read_if_exists

VERSION = "version long, folder string, comment string"


def latest_version(spark: SparkSession, table: str) -> Row | None:
    """Number, folder and comment of the current version; None before the first."""
    versions = read_if_exists(spark, f"{table}/versions")
    return None if versions is None else versions.orderBy(F.desc("version")).first()


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of ``table``; None before the first."""
    version = latest_version(spark, table)
    return None if version is None else spark.read.parquet(f"{table}/{version.folder}")


def publish(df: DataFrame, table: str, comment: str = "", partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the next version of ``table`` and return it as stored.

    ``df`` may be derived from the current version. Comments on its columns (metadata key ``comment``) are stored with it.
    """
    spark = df.sparkSession
    before = latest_version(spark, table)
    number = before.version + 1 if before else 1
    folder = f"v{number}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{table}/{folder}")
    # One row in one file: it is there or it is not.
    spark.createDataFrame([(number, folder, comment)], VERSION).coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return spark.read.parquet(f"{table}/{folder}")


def replace_where(rows: DataFrame, table: str, replaced: Column) -> DataFrame:
    """Publish ``table`` with ``rows`` in place of those stored rows for which ``replaced`` holds."""
    stored = read_version(rows.sparkSession, table)
    return publish(rows if stored is None else delete_where(stored, replaced).unionByName(rows), table)
