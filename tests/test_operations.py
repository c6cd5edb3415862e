"""Peer benchmarks and support figures on small made-up rows."""

from __future__ import annotations

import datetime as dt

from storelens.operators import operations as O


def test_benchmark_gaps_compare_within_the_peer_group(spark):
    stores = spark.createDataFrame([("a", "street", 0.1), ("b", "street", 0.2), ("c", "street", 0.3), ("d", "mall", 0.9),
                                    ("e", None, 0.5)], "store string, kind string, cr double")
    got = {r.store: (r.median, r.position) for r in O.benchmark_gaps(stores, "store", "kind", ["cr"]).collect()}
    assert got == {"a": (0.2, "below_median"), "b": (0.2, "above_median"), "c": (0.2, "top_quartile"),
                   "d": (0.9, "top_quartile"), "e": (0.5, "top_quartile")}


def test_support_metrics_leave_out_the_shared_kiosk(spark):
    day = dt.datetime(2024, 1, 5, 9)
    touches = spark.createDataFrame([(1, 1, day, "search", "/a"), (2, 1, day, "support_ticket", "/a"), (3, 5, day, "search", "/b"),
                                     (4, 6, day, "search", "/c"), (5, 6, day, "support_ticket", "/c")],
                                    "touch_id long, visitor_id long, occurred_at timestamp_ntz, event_type string, page_url string")
    row, = O.support_metrics(touches).collect()
    assert (row.searches, row.tickets, row.self_service_rate, row.top_failed_searches) == (2, 1, 0.5, ["/c"])
