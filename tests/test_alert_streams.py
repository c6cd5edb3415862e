"""Alert streams: their rules on small tables, and the same result after a stop and in any order of arrival."""

from __future__ import annotations

import datetime as dt
from storelens.streaming import alerts

PURCHASES = "order_id long, store_id long, ordered_at timestamp_ntz, status string"


def test_three_refunds_within_90_days_in_two_deliveries(spark, scratch):
    start = dt.datetime(2024, 1, 5, 23)
    days = {1: [0, 40, 90], 2: [0, 40, 90.01], 3: [0, 10, 20, 30]}
    rows = [(100 * store + i, store, start + dt.timedelta(days=d), " Refunded") for store, ds in days.items()
            for i, d in enumerate(ds)]
    rows += [(900 + i, 2, start, "completed") for i in range(5)]
    # The second delivery repeats an order and brings an early one late.
    for name, part in (("a", rows[1:]), ("b", rows[:2])):
        spark.createDataFrame(part, PURCHASES).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        source = spark.readStream.schema(PURCHASES).option("recursiveFileLookup", True).parquet(f"{scratch}/in")
        alerts.start_chargeback_alerts(source, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    found = spark.read.parquet(f"{scratch}/out/alerts").where("store_id is not null").collect()
    assert sorted((r.store_id, (r.window_end - start).days, r.chargebacks) for r in found) == [(1, 90, 3), (3, 20, 3), (3, 30, 4)]


def test_health_alerts_follow_all_parts_of_the_score(spark, scratch):
    monday = dt.datetime(2024, 3, 4, 12)
    touch = "touch_id long, visitor_id long, occurred_at timestamp_ntz, event_type string"
    # Active for 12 days, then silent; another visitor only keeps the data going.
    touches = [(i, 7, monday + dt.timedelta(days=i), "page_view") for i in range(12)]
    touches += [(50, 8, monday + dt.timedelta(days=69), "login")]
    events = spark.createDataFrame([(1, 7, "start", dt.datetime(2023, 3, 4)), (2, 7, "payment_failed", monday)],
                                   "sub_event_id long, shopper_id long, event_type string, effective_at timestamp_ntz")
    events = events.union(events.selectExpr("sub_event_id + 10", "8L", "event_type", "effective_at").where("event_type = 'start'"))
    for name, part in (("a", touches[6:]), ("b", touches[:8])):
        spark.createDataFrame(part, touch).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        source = spark.readStream.schema(touch).option("recursiveFileLookup", True).parquet(f"{scratch}/in")
        alerts.start_health_alerts(source, events, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    found = alerts.due_health_alerts(spark, f"{scratch}/out").where("visitor_id = 7").orderBy("week_end", "kind").collect()
    # Relationship 25, financial 15 after the failed payment, satisfaction 10, and 2.5 points per active day up to 30.
    last = [r for r in found if r.week_end >= dt.date(2024, 3, 10)]
    assert [(r.kind, r.week_end.isoformat(), r.score) for r in last] == [
        ("above_70", "2024-03-17", 80.0), ("below_70", "2024-04-07", 67.5)]
