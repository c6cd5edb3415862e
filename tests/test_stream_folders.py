"""Streams over tables that are stored as folders of many files. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from storelens.plans import streams

DAY = dt.datetime(2024, 1, 5, 12)


def _after(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def _folder(spark, data_dir, table, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{data_dir}/{table}.parquet")


def test_chargebacks(spark, scratch):
    rows = [(i, 4, _after(i), "refunded") for i in range(3)]
    _folder(spark, scratch, "purchases", rows, "order_id long, store_id long, ordered_at timestamp_ntz, status string")
    # Another table whose name begins alike takes no part.
    _folder(spark, scratch, "purchases_old", rows, "order_id long, store_id long, ordered_at timestamp_ntz, status string")
    assert [tuple(r) for r in streams.chargeback_alerts_stream(spark, scratch).collect()] == [(4, _after(0), _after(2), 3)]


def test_health(spark, scratch):
    _folder(spark, scratch, "touches", [(i, 7, _after(i), "page_view") for i in range(12)],
            "touch_id long, visitor_id long, occurred_at timestamp_ntz, event_type string")
    _folder(spark, scratch, "subscription_events", [(1, 7, "start", _after(-400))],
            "sub_event_id long, shopper_id long, event_type string, effective_at timestamp_ntz")
    found = streams.health_alerts_stream(spark, scratch).where("week_end >= '2024-01-07'").orderBy("week_end", "kind")
    # 25 for the long relationship, 25 without payment trouble, 10 for unknown satisfaction, and 2.5 for each active day.
    assert [(r.kind, r.week_end.isoformat(), r.score) for r in found.collect()] == [("above_70", "2024-01-14", 85.0)]


def test_inactivity(spark, scratch):
    _folder(spark, scratch, "touches", [(1, 7, _after(0), "login"), (2, 7, _after(20), "login"), (3, 8, _after(1), "cancel_view")],
            "touch_id long, visitor_id long, occurred_at timestamp_ntz, event_type string")
    found = streams.inactivity_alerts_stream(spark, scratch).orderBy("visitor_id").collect()
    assert [tuple(r) for r in found] == [(7, "inactive", _after(14)), (8, "cancel_view", _after(1))]


def test_sentiment(spark, scratch):
    _folder(spark, scratch, "survey_responses", [(i, _after(i / 10), "a plain remark") for i in range(4)],
            "response_id long, submitted_at timestamp_ntz, comment string")
    found = streams.sentiment_alerts_stream(spark, scratch).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 1), 4, 0, 0.0, False)]


def test_store_feed(spark, scratch):
    rows = [(delivery, 7, _after(delivery), DAY.date(), DAY.date(),
             {"store_id": str(store), "day": "2024-01-05", "store_name": f"Store {store}", "visits": str(10 * delivery)})
            for delivery in (1, 2) for store in (3, 4, 5)]
    _folder(spark, scratch, "report_rows", rows, "delivery_id long, account_id long, landed_at timestamp_ntz, "
                                                 "requested_from date, requested_to date, fields map<string,string>")
    found = streams.sync_store_feed_stream(spark, scratch).orderBy("store_id").collect()
    assert [(r.store_id, r.visits, r.delivery_id) for r in found] == [(3, 20, 2), (4, 20, 2), (5, 20, 2)]
