"""Retention and erasure of personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import latest_day, months_earlier
from storelens.functions.text import norm_label
from storelens.operators.customers import KIOSK_ID
from storelens.sources.tables import delete_where, update_where

# What ties a touch to a person.
PERSONAL = ("visitor_id", "session_id", "device_id", "order_id")


def retained(touches: DataFrame, as_of: dt.date | None = None, anonymous_after: int = 12, deleted_after: int = 24) -> DataFrame:
    """Each touch once, without those older than ``deleted_after`` months at ``as_of`` (default: the latest day of a touch),
    and without what ties it to a person once it is older than ``anonymous_after`` months.

    Age counts from when the touch happened, however late it arrived. Applying the rule again changes nothing.
    """
    day = F.col("occurred_at").cast("date")
    as_of = as_of or latest_day(touches.select(day.alias("day")))
    if as_of is None:
        return touches
    kept = delete_where(touches, day < F.lit(months_earlier(as_of, deleted_after)))
    return update_where(kept.dropDuplicates(["touch_id"]), day < F.lit(months_earlier(as_of, anonymous_after)),
                        dict.fromkeys(PERSONAL))


def covered_shoppers(requests: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(request_id, shopper_id): every record that carries a request's email, in any case and with any spaces around it.

    One person may have registered several times. The shared kiosk record is nobody's.
    """
    people = shoppers.where(F.col("shopper_id") != KIOSK_ID).select("shopper_id", norm_label("email").alias("email"))
    return (requests.select("request_id", norm_label("email").alias("email")).join(people, "email")
            .select("request_id", "shopper_id").distinct())


def erasure_counts(requests: DataFrame, covered: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows of each table that belong to each request's shoppers, 0 where there are none.

    ``tables`` maps a name to a table and its column of shopper ids.
    """
    counts = None
    for name, (table, key) in tables.items():
        per_shopper = table.groupBy(F.col(key).alias("shopper_id")).agg(F.count("*").alias("rows"))
        found = covered.join(per_shopper, "shopper_id").select("request_id", F.lit(name).alias("table_name"), "rows")
        counts = found if counts is None else counts.union(found)
    names = F.explode(F.array(*map(F.lit, tables))).alias("table_name")
    none = requests.select("request_id", names, F.lit(0).cast("long").alias("rows"))
    return none.union(counts).groupBy("request_id", "table_name").agg(F.sum("rows").alias("rows"))


def erased(table: DataFrame, key: str, covered: DataFrame, keep_rows: bool = False) -> DataFrame:
    """``table`` without the rows of covered shoppers, or with a null in place of their id if ``keep_rows``."""
    ids = covered.select(F.col("shopper_id").alias("_erased")).distinct()
    if not keep_rows:
        return table.join(ids, table[key] == ids["_erased"], "left_anti")
    return (table.join(ids, table[key] == ids["_erased"], "left")
            .select(*(F.when(F.col("_erased").isNull(), table[c]).alias(c) if c == key else table[c] for c in table.columns)))
