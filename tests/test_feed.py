"""Feed parsing and loading rules on small hand-built deliveries (store names are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.sources import feed

SCHEMA = ("delivery_id bigint, account_id bigint, landed_at timestamp_ntz, requested_from date, "
          "requested_to date, fields map<string,string>")


def _row(delivery, landed, store, day, **extra):
    fields = {"store_id": str(store), "day": day, "store_name": f"Store {store}", "visits": "10"}
    fields.update(extra)
    return (delivery, 7, dt.datetime(2024, 1, 1) + dt.timedelta(hours=landed), dt.date(2024, 1, 1),
            dt.date(2024, 1, 31), fields)


def _load(spark, rows):
    return feed.load_store_feed(spark.createDataFrame(rows, SCHEMA))


def test_numbers_truncate_and_blanks_become_null(spark):
    rows = [_row(1, 0, 1, "2024-01-02", visits="3.9", walk_ins="-3.9", net_sales_items="12.0",
                 net_sales_transactions="", atv="1.5e+03")]
    out = _load(spark, rows).first()
    assert (out.visits, out.walk_ins, out.net_sales_items) == (3, -3, 12)
    assert out.net_sales_transactions is None and out.atv == 1500.0


def test_absent_text_is_empty_and_explicit_null_stays_null(spark):
    rows = [_row(1, 0, 1, "2024-01-02", store_code=None)]
    out = _load(spark, rows).first()
    assert out.store_code is None and out.store_type == "" and out.tier == ""


def test_junk_metric_quarantines_the_row(spark):
    rows = [_row(1, 0, 1, "2024-01-02", visits="N/A"), _row(1, 0, 2, "2024-01-02")]
    out = _load(spark, rows)
    assert [r.store_id for r in out.collect()] == [2]
    parsed = feed.parse_feed(spark.createDataFrame(rows, SCHEMA))
    assert feed.quarantined_rows(parsed).first().quarantine_reason == "bad_number:visits"


def test_later_delivery_replaces_the_whole_day(spark):
    rows = [_row(1, 0, 1, "2024-01-02"), _row(1, 0, 2, "2024-01-02"), _row(1, 0, 2, "2024-01-03"),
            _row(2, 5, 1, "2024-01-02", visits="99")]
    out = {(r.store_id, str(r.day)): r.visits for r in _load(spark, rows).collect()}
    # The partial re-delivery of 2 January drops store 2 for that day; 3 January is untouched.
    assert out == {(1, "2024-01-02"): 99, (2, "2024-01-03"): 10}


def test_landing_order_not_arrival_order_decides(spark):
    rows = [_row(2, 5, 1, "2024-01-02", visits="50"), _row(1, 0, 1, "2024-01-02", visits="1")]
    assert _load(spark, rows).first().visits == 50


def test_conflicting_delivery_is_rejected_whole_and_repeats_count_once(spark):
    rows = [_row(1, 0, 1, "2024-01-02"), _row(1, 0, 1, "2024-01-02"),
            _row(2, 5, 1, "2024-01-02", visits="20"), _row(2, 5, 1, "2024-01-02", visits="21"),
            _row(2, 5, 3, "2024-01-02")]
    out = _load(spark, rows).collect()
    assert [(r.store_id, r.visits, r.delivery_id) for r in out] == [(1, 10, 1)]
    keys = feed.duplicate_feed_keys(feed.parse_feed(spark.createDataFrame(rows, SCHEMA)))
    assert {(r.delivery_id, r.copies, r.conflicting) for r in keys.collect()} == {(1, 2, False), (2, 2, True)}


def test_replace_days_and_upsert(spark):
    target = spark.createDataFrame([(7, dt.date(2024, 1, 1), 1), (7, dt.date(2024, 1, 2), 2)],
                                   "account_id long, day date, v int")
    empty = target.limit(0)
    assert sorted(feed.replace_days(target, empty).collect()) == sorted(target.collect())
    batch = spark.createDataFrame([(7, dt.date(2024, 1, 2), 9)], "account_id long, day date, v int")
    assert sorted(r.v for r in feed.replace_days(target, batch).collect()) == [1, 9]
    updates = spark.createDataFrame([(7, dt.date(2024, 1, 1), 5), (7, dt.date(2024, 1, 1), 6)],
                                    "account_id long, day date, v int").withColumn("seq", F.col("v"))
    out = feed.upsert(target.withColumn("seq", F.lit(0)), updates, ["account_id", "day"], "seq")
    assert sorted((str(r.day), r.v) for r in out.collect()) == [("2024-01-01", 6), ("2024-01-02", 2)]


def test_backfill_chunks_cover_the_range():
    chunks = feed.backfill_chunks(dt.date(2024, 1, 1), dt.date(2024, 7, 1), 90)
    assert chunks[0] == (dt.date(2024, 1, 1), dt.date(2024, 3, 30))
    assert chunks[-1][1] == dt.date(2024, 7, 1)
    assert sum((b - a).days + 1 for a, b in chunks) == (dt.date(2024, 7, 1) - dt.date(2024, 1, 1)).days + 1


def test_last_loaded_day_skips_what_is_not_loaded(spark):
    def last(rows):
        raw = spark.createDataFrame(rows, SCHEMA)
        return feed.last_loaded_day(raw, feed.rejected_deliveries(feed.parse_feed(raw)))

    good = _row(1, 0, 1, "2024-01-20")
    bad = [_row(2, 1, 1, "2024-01-25", visits="N/A"), _row(2, 1, 1, "2024-1-26"),
           _row(3, 2, 1, "2024-01-27", visits="1"), _row(3, 2, 1, "2024-01-27", visits="2")]
    assert last([good, *bad]) == dt.date(2024, 1, 20)
    assert last([good, *bad, _row(4, 3, 1, "2024-02-09")]) == dt.date(2024, 2, 9)  # after the requested days
    assert last([_row(1, 0, 1, "2021-05-06"), *bad]) == dt.date(2021, 5, 6)  # long before them
    assert last(bad) is None


def test_days_loaded_alone_equal_the_same_days_of_the_whole_table(spark):
    days = [f"2024-01-{d:02}" for d in range(1, 11)]
    rows = [_row(n, n, store, day, visits=str(10 * n + store)) for n in (1, 2) for store in (1, 2) for day in days[3 * (n - 1):]]
    # Delivery 3 contradicts itself on a day outside the windows, so none of it counts.
    rows += [_row(3, 3, 1, "2024-01-02", visits="5"), _row(3, 3, 1, days[9], visits="6"), _row(3, 3, 1, days[9], visits="7")]
    raw = spark.createDataFrame(rows, SCHEMA)
    windows = [(dt.date(2024, 1, 2), dt.date(2024, 1, 3)), (dt.date(2024, 1, 5), dt.date(2024, 1, 5))]
    part = feed.parse_feed(feed.rows_of_days(raw, windows))
    got = feed.facts_from_rows(feed.applicable_rows(part, feed.rejected_deliveries(feed.parse_feed(raw))))
    wanted = feed.load_store_feed(raw).where("day in (date'2024-01-02', date'2024-01-03', date'2024-01-05')")
    assert sorted(got.collect()) == sorted(wanted.collect()) and got.count() == 6
