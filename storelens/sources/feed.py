"""The store-by-day report feed: parse, validate, and load into the fact table.

A delivery is one request to the report source; its rows land as
``map<string,string>`` (numbers arrive as text). Loading follows these rules:

* numbers: absent, null or empty text is null; integers truncate toward zero
  ("3.9" -> 3, "12.0" -> 12); anything else that is not a decimal number
  (such as "N/A") quarantines the row;
* text: an absent key gives "", an explicit null stays null;
* a delivery with two different rows for one (store, day) is rejected whole;
* deliveries apply in ``landed_at`` order (ties by ``delivery_id``); applying one
  replaces every stored row of each (account, day) it holds, so the final table
  keeps, per (account, day), the rows of the last delivery holding that day.

That last rule is computed declaratively - the winning delivery per
(account, day) is a max over a small aggregate - so a load of any size is a
handful of shuffles rather than a sequential replay of deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.periods import latest_day

# The delivered metric keys, in delivered order, with the fact-table column and type.
FEED_METRICS = [
    ("visits", "visits", "int"),
    ("walk_ins", "walk_ins", "int"),
    ("average_dwell_time", "average_dwell_time", "double"),
    ("interacted_customers", "interacted_customers", "int"),
    ("interaction_rate", "interaction_rate", "double"),
    ("average_interaction_time", "average_interaction_time", "double"),
    ("pass_by_traffic", "pass_by_traffic", "int"),
    ("capture_rate", "capture_rate", "double"),
    ("net_sales_transactions", "net_sales_transactions", "int"),
    ("conversion_rate", "conversion_rate", "double"),
    ("sales_per_visitor", "sales_per_visitor", "double"),
    ("net_sales_amount", "net_sales_amount", "double"),
    ("net_sales_items", "net_sales_items", "int"),
    ("atv", "atv", "double"),
    ("upt", "upt", "double"),
    ("asp", "asp", "double"),
    ("average_visitors_per_staff_at_an_hour", "average_visitors_per_staff", "double"),
    ("group_rate", "group_rate", "double"),
    ("average_group_size", "average_group_size", "double"),
    ("greeting_rate", "greeting_rate", "double"),
    ("on_time_greeting_rate", "on_time_greeting_rate", "double"),
]

# Delivered text keys and the fact-table columns they fill.
FEED_TEXT = [
    ("store_code", "store_code"),
    ("store_name", "store_name"),
    ("store_metadata_1", "store_type"),
    ("store_metadata_2", "area_manager"),
    ("store_metadata_3", "tier"),
]

METRIC_KEYS = [k for k, _, _ in FEED_METRICS]

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
STORE_ID_PATTERN = r"^[+-]?[0-9]+\z"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

FACT_COLUMNS = (
    ["account_id", "store_id", "store_code", "store_name", "store_type", "area_manager", "tier", "day"]
    + [c for _, c, _ in FEED_METRICS]
    + ["delivery_id", "synced_at"]
)

# The fact table's schema, as written and read back.
FACT_SCHEMA = ", ".join(
    ["account_id bigint", "store_id bigint"]
    + [f"{c} string" for _, c in FEED_TEXT]
    + ["day date"]
    + [f"{c} {t}" for _, c, t in FEED_METRICS]
    + ["delivery_id bigint", "synced_at timestamp_ntz"]
)


def _field(name: str):
    return F.try_element_at(F.col("fields"), F.lit(name))


def _typed_number(name: str, kind: str):
    raw = _field(name)
    as_double = F.when(raw.rlike(NUMBER_PATTERN), raw.cast("double"))
    # A double truncates toward zero when cast to an integer.
    return as_double.try_cast("int") if kind == "int" else as_double


def _text(name: str):
    return F.when(F.map_contains_key(F.col("fields"), F.lit(name)), _field(name)).otherwise(F.lit(""))


def parse_feed(raw: DataFrame) -> DataFrame:
    """Type every delivered row and mark what is wrong with it (one narrow projection).

    Adds the fact columns plus ``key_ok`` (store id and day parse), ``bad_fields``
    (metrics that are not numbers) and ``quarantine_reason``, and keeps ``fields``
    for the duplicate check (column pruning drops it wherever it is not used).
    Values are read with map lookups: the optimizer repeats a column's
    expression where a filter on it is pushed below the projection, and a map
    lookup stays cheap when repeated.
    """
    sid = _field("store_id")
    day_txt = _field("day")
    bad = F.filter(
        F.array(*[F.when((_field(k) != "") & ~_field(k).rlike(NUMBER_PATTERN), F.lit(k)) for k in METRIC_KEYS]),
        lambda x: x.isNotNull(),
    )
    store_id = F.when(sid.rlike(STORE_ID_PATTERN), sid).try_cast("bigint")
    day = F.when(day_txt.rlike(DAY_PATTERN), F.try_to_date(day_txt, "yyyy-MM-dd"))
    cols = [
        F.col("delivery_id"),
        F.col("account_id"),
        F.col("landed_at"),
        store_id.alias("store_id"),
        day.alias("day"),
        *[_text(k).alias(c) for k, c in FEED_TEXT],
        *[_typed_number(k, t).alias(c) for k, c, t in FEED_METRICS],
        bad.alias("bad_fields"),
        F.col("fields"),
    ]
    out = raw.select(*cols)
    key_ok = F.col("store_id").isNotNull() & F.col("day").isNotNull()
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("bad_store_id"))
        .when(F.col("day").isNull(), F.lit("bad_day"))
        .when(F.size("bad_fields") > 0, F.concat(F.lit("bad_number:"), F.array_join("bad_fields", ",")))
    )
    return out.withColumn("key_ok", key_ok).withColumn("quarantine_reason", reason)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rows that are not loaded, with the reason."""
    return parsed.filter(F.col("quarantine_reason").isNotNull()).select(
        "delivery_id", "account_id", "store_id", "day", "quarantine_reason")


def duplicate_feed_keys(parsed: DataFrame) -> DataFrame:
    """(delivery, store, day) keys delivered more than once, with how many distinct versions.

    Keys are counted first on three narrow columns; only rows of repeated keys
    (a small share of the feed) are then compared as whole maps, each map turned
    into its sorted entry list so that equal maps compare equal.
    """
    keys = ["delivery_id", "store_id", "day"]
    keyed = parsed.filter("key_ok")
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    return (
        keyed.select(*keys, "fields").join(repeated, keys)
        .groupBy(*keys, "copies")
        .agg(F.count_distinct(F.array_sort(F.map_entries("fields"))).alias("distinct_versions"))
        .withColumn("conflicting", F.col("distinct_versions") > 1)
    )


def rejected_deliveries(parsed: DataFrame) -> DataFrame:
    """Deliveries holding two different rows for one (store, day); they are not applied at all."""
    return (
        duplicate_feed_keys(parsed).filter("conflicting").select("delivery_id").distinct()
    )


def feed_value_failures(raw: DataFrame) -> DataFrame:
    """Each delivered metric value that is present, non-empty and not a decimal number."""
    entries = raw.select(
        "delivery_id",
        _field("store_id").alias("store_id"),
        _field("day").alias("day"),
        F.explode(F.map_entries("fields")).alias("e"),
    )
    return (
        entries.filter(F.col("e.key").isin(METRIC_KEYS))
        .filter(F.col("e.value").isNotNull() & (F.col("e.value") != "") & ~F.col("e.value").rlike(NUMBER_PATTERN))
        .select("delivery_id", "store_id", "day", F.col("e.key").alias("field"), F.col("e.value").alias("value"))
        .dropDuplicates(["delivery_id", "store_id", "day", "field", "value"])
    )


def applicable_rows(parsed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Loadable rows of accepted deliveries, exact repeats counted once.

    ``rejected`` must be given when ``parsed`` holds only a part of the feed: a delivery is rejected for any of its rows.
    """
    rejected = rejected_deliveries(parsed) if rejected is None else rejected
    return (
        parsed.filter(F.col("quarantine_reason").isNull())
        .join(rejected, "delivery_id", "left_anti")
        # Within an accepted delivery all rows of one key are equal, so the key identifies the row.
        .dropDuplicates(["account_id", "day", "delivery_id", "store_id"])
    )


def latest_delivery_per_day(rows: DataFrame) -> DataFrame:
    """Per (account, day), the delivery applied last: greatest (landed_at, delivery_id).

    A partial aggregate: one small row per (account, day) leaves each task, so a
    day or account holding a large share of the rows does not form a hot task.
    """
    return (
        rows.groupBy("account_id", "day")
        .agg(F.max(F.struct("landed_at", "delivery_id")).alias("w"))
        .select("account_id", "day", F.col("w.delivery_id").alias("delivery_id"))
    )


def facts_from_rows(rows: DataFrame) -> DataFrame:
    """Keep each (account, day)'s rows from its last delivery, in fact-table shape."""
    winners = latest_delivery_per_day(rows)
    kept = rows.join(winners, ["account_id", "day", "delivery_id"], "left_semi")
    return kept.withColumn("synced_at", F.col("landed_at")).select(*FACT_COLUMNS)


def load_store_feed(raw: DataFrame) -> DataFrame:
    """The store-by-day fact table defined by applying every delivery in ``raw`` (lazy)."""
    return facts_from_rows(applicable_rows(parse_feed(raw)))


def rows_of_days(raw: DataFrame, windows: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Delivered rows of the days in ``windows`` (both ends inclusive).

    Days are compared as delivered: valid ones sort as text, and rows with any other are not loaded anyway.
    """
    return raw.filter(reduce(or_, (_field("day").between(str(start), str(end)) for start, end in windows)))


def last_loaded_day(raw: DataFrame, rejected: DataFrame, lookback: int = 31) -> dt.date | None:
    """The last day of the fact table that ``raw`` makes; None when nothing in it can be loaded.

    Checking all values of a row is costly, so the days around the last requested one are searched first. What they hold
    settles the answer, as later days are among them; only when they hold nothing is the whole feed searched.
    """
    def last(rows: DataFrame) -> dt.date | None:
        loadable = parse_feed(rows).filter(F.col("quarantine_reason").isNull())
        return latest_day(loadable.join(rejected, "delivery_id", "left_anti"))

    requested = latest_day(raw, "requested_to")
    recent = requested and last(rows_of_days(raw, [(requested - dt.timedelta(days=lookback), dt.date.max)]))
    return recent or last(raw)


def restatements(rows: DataFrame) -> DataFrame:
    """What each later delivery changed in days that were already loaded.

    ``rows`` are the applicable rows of all deliveries. One row per (delivery, account, day) that replaced stored rows: how
    many stores it dropped, added and changed in any metric, and the day's revenue before and after.
    """
    day = ["account_id", "day"]
    order = Window.partitionBy(*day).orderBy("landed_at", "delivery_id")
    # One small row per delivery and day it holds.
    steps = rows.select(*day, "landed_at", "delivery_id").distinct().select(
        *day, "delivery_id", F.lead("delivery_id").over(order).alias("next"),
        F.lag("delivery_id").over(order).isNotNull().alias("replaces"))
    metrics = F.struct(*(c for _, c, _ in FEED_METRICS))
    # A row stands in its own delivery's result, and is what the next delivery removes.
    roles = F.filter(F.array(
        F.when(F.col("replaces"), F.struct(F.col("delivery_id").alias("delivery"), F.lit(True).alias("after"))),
        F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("delivery"), F.lit(False).alias("after")))),
        lambda r: r.isNotNull())
    rows = rows.select(*day, "delivery_id", "store_id", metrics.alias("m")).join(steps, [*day, "delivery_id"])
    pairs = (rows.select(*day, "store_id", "m", F.explode(roles).alias("r"))
             .groupBy(F.col("r.delivery").alias("delivery_id"), *day, "store_id")
             .agg(F.max(F.when(~F.col("r.after"), F.col("m"))).alias("before"),
                  F.max(F.when(F.col("r.after"), F.col("m"))).alias("after")))
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    return pairs.groupBy("delivery_id", *day).agg(
        F.count_if(before).alias("stores_before"), F.count_if(after).alias("stores_after"),
        F.count_if(~after).alias("dropped"), F.count_if(~before).alias("added"),
        F.count_if(before & after & (F.col("before") != F.col("after"))).alias("changed"),
        F.sum("before.net_sales_amount").alias("revenue_before"), F.sum("after.net_sales_amount").alias("revenue_after"))


def unpack_payloads(payloads: DataFrame, *keys: str, column: str = "payload", store: str | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """One row per object that the JSON texts of ``column`` list under ``keys``, and the unreadable texts with the reason.

    The objects come as ``fields``, with their key as ``source``: strings as they are, null as null, absent entries absent. A
    text without a key, or with null or an empty list there, gives no rows for it. One that isn't whole JSON, or holds something
    else there, gives none either and counts as unreadable, once for each such key.

    Each result reads the texts when it is used. With ``store``, a new folder, they are read only once, now: what they hold is
    written there, and both results come from it.
    """
    # Texts are parsed whole first, so the beginning of one that was cut off is never read. The parser ignores what follows
    # a value; only one whole value fits both into an object and into a list.
    whole = F.try_parse_json(F.concat(F.lit('{"value":'), column, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), column, F.lit("]")))
    parsed = payloads.withColumn("_json", F.when(listed.isNotNull(), whole))
    parsed = parsed.withColumns({f"_{key}": F.try_variant_get("_json", f"$.value.{key}", "array<map<string,string>>") for key in keys})

    def part(key: str):
        value = F.try_variant_get("_json", f"$.value.{key}", "variant")
        empty = value.isNull() | F.is_variant_null(value)
        reason = F.when(F.col("_json").isNull(), "not_json").when(F.col(f"_{key}").isNull() & ~empty, "not_a_list")
        return F.struct(F.lit(key).alias("source"), F.col(f"_{key}").alias("found"), reason.alias("reason"))

    # Outer, because for others the optimizer adds a filter on the lists, for which every text would be parsed again.
    others = [c for c in payloads.columns if c != column]
    parts = parsed.select(*payloads.columns, F.explode_outer(F.array(*map(part, keys))).alias("_part"))
    entries = parts.select(*others, F.when(F.col("_part.reason").isNotNull(), F.col(column)).alias(column),
                           "_part.source", "_part.reason", F.posexplode_outer("_part.found").alias("place", "fields"))
    if store:
        entries.write.parquet(store)
        entries = payloads.sparkSession.read.schema(entries.schema).parquet(store)
    return (entries.where("place is not null").select(*others, "source", "fields"),
            entries.where("reason is not null").select(*payloads.columns, "reason"))


def write_fact_table(facts: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write the fact table partitioned by ``day``.

    With ``partitionOverwriteMode=dynamic`` an overwrite replaces only the days
    present in ``facts`` - the on-disk form of replacing whole days.
    """
    # Rebalancing on day gathers each day's rows into few files, while adaptive
    # execution splits a day that holds an outsized share of the rows.
    facts.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(path)
    return path


def store_directory(parsed: DataFrame) -> DataFrame:
    """Current code and name per store id: the latest delivered row wins (insert-or-replace).

    first_day and last_day span every day delivered for the store, including
    rows a later delivery replaced.
    """
    rows = parsed.filter(F.col("quarantine_reason").isNull())
    return rows.groupBy("store_id").agg(
        F.max_by(F.struct("store_code", "store_name"),
                 F.struct("landed_at", "delivery_id", "day", "store_name", "store_code")).alias("cur"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).select("store_id", "cur.store_code", "cur.store_name", "first_day", "last_day")


def replace_days(target: DataFrame, batch: DataFrame, keys=("account_id", "day")) -> DataFrame:
    """Delete every target row of each (account, day) present in ``batch``, then add the batch.

    An empty batch changes nothing. Keys are compared null-safely.
    """
    keys = list(keys)
    present = batch.select(*keys).distinct()
    cond = [target[k].eqNullSafe(present[k]) for k in keys]
    kept = target.join(present, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert(target: DataFrame, updates: DataFrame, keys, order) -> DataFrame:
    """Insert or replace by key; other rows stay. Among several rows of one key the greatest
    ``order`` wins, and an update beats the stored row."""
    keys = list(keys)
    order_cols = [order] if isinstance(order, str) else list(order)
    both = target.withColumn("_src", F.lit(0)).unionByName(updates.withColumn("_src", F.lit(1)))
    best = both.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in target.columns if c not in keys]),
                 F.struct("_src", *order_cols)).alias("row"))
    return best.select(*keys, "row.*").select(*target.columns)


def backfill_chunks(start: dt.date, end: dt.date, chunk_days: int = 90) -> list[tuple[dt.date, dt.date]]:
    """The inclusive chunks [start + k*chunk_days, min(start + (k+1)*chunk_days - 1, end)]."""
    if end < start:
        return []
    out, lo = [], start
    while lo <= end:
        hi = min(lo + dt.timedelta(days=chunk_days - 1), end)
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def rows_per_chunk(facts: DataFrame, start: dt.date, end: dt.date, chunk_days: int = 90) -> DataFrame:
    """Fact rows per backfill chunk, every chunk present (zero when empty)."""
    spark = facts.sparkSession
    chunks = spark.createDataFrame(
        [(i, lo, hi) for i, (lo, hi) in enumerate(backfill_chunks(start, end, chunk_days))],
        "chunk int, chunk_start date, chunk_end date",
    )
    counted = (
        facts.filter(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy(F.floor(F.datediff("day", F.lit(start)) / chunk_days).cast("int").alias("chunk"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    # The chunk list is one row per 90 days of the requested range: tiny and bounded.
    return (
        F.broadcast(chunks).join(counted, "chunk", "left")
        .select("chunk_start", "chunk_end", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
    )
