"""Runnable retention and erasure jobs: each publishes the next version of the tables it changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import privacy as P
from storelens.session import checkpoint_root, scratch_path
from storelens.sources.tables import read_table
from storelens.sources.versions import publish

# Tables with personal data, and their column of shopper ids.
PERSONAL_TABLES = {"shoppers": "shopper_id", "touches": "visitor_id", "survey_responses": "shopper_id",
                   "subscription_events": "shopper_id", "purchases": "shopper_id"}
# Payment records stay, without the person.
KEPT_TABLES = ("purchases",)


def apply_retention(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, table: str | None = None) -> DataFrame:
    """Anonymise touches after 12 months and delete them after 24; returns the new version of the table as stored.

    The version goes to the folder ``table``, by default a new one.
    """
    kept = P.retained(read_table(spark, data_dir, "touches"), as_of)
    return publish(kept, table or scratch_path(spark, "touches"), "Site, email and ad events; personal for 12 months")


def erase_shoppers(spark: SparkSession, data_dir: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Carry out erasure ``requests`` (request_id, email) in every table with personal data.

    Returns how many rows each request concerned per table. The new versions go to folders of ``out`` named like the tables.
    """
    checkpoint_root(spark)
    out = out or scratch_path(spark, "erased")
    tables = {name: read_table(spark, data_dir, name) for name in PERSONAL_TABLES}
    covered = P.covered_shoppers(requests, tables["shoppers"]).checkpoint()
    counts = P.erasure_counts(requests, covered, {name: (tables[name], key) for name, key in PERSONAL_TABLES.items()})
    counts = counts.checkpoint()
    for name, key in PERSONAL_TABLES.items():
        publish(P.erased(tables[name], key, covered, keep_rows=name in KEPT_TABLES), f"{out}/{name}")
    return counts
