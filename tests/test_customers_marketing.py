"""Laws and brute-force checks for customer and marketing analytics on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import customers as C
from storelens.operators import marketing as M

T = dt.datetime


def test_mrr_movements_reconcile(spark):
    ev = spark.createDataFrame([
        (1, 10, "basic", "start", T(2024, 1, 5), Decimal(100)), (2, 10, "plus", "upgrade", T(2024, 2, 5), Decimal(150)),
        (3, 10, "plus", "downgrade", T(2024, 3, 5), Decimal(120)), (4, 10, "plus", "cancel", T(2024, 4, 5), None),
        (5, 10, "plus", "reactivate", T(2024, 6, 5), Decimal(90)), (6, 11, "basic", "start", T(2024, 2, 9), Decimal(50)),
        (7, 11, "basic", "renew", T(2024, 3, 9), None),
    ], "sub_event_id long, shopper_id long, plan string, event_type string, effective_at timestamp_ntz, "
       "mrr decimal(12,2)")
    rows = C.mrr_movements(ev).orderBy("month").collect()
    prev = 0
    for r in rows:
        assert r.mrr == prev + r.new + r.reactivation + r.expansion - r.contraction - r.churned
        prev = r.mrr
    by_month = {str(r.month): r for r in rows}
    assert by_month["2024-05-01"].mrr == 50 and by_month["2024-06-01"].reactivation == 90


def test_duplicate_contacts_match_brute_force(spark):
    people = [(2, "An@Shop.test ", "Lê  An"), (3, "an@shop.test", "lê an"), (4, "an1@shop.test", "Lê An"),
              (5, "bo@shop.test", "Lê An"), (6, None, "Lê An"), (1, "an@shop.test", "kiosk"),
              (7, "bx@shop.test", "Bo"), (8, "by@shop.test", "bo")]
    df = spark.createDataFrame(people, "shopper_id long, email string, full_name string")
    got = {(r.shopper_a, r.shopper_b): r.reason for r in C.duplicate_contacts(df).collect()}

    def lev(a, b):
        d = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, d[0] = d[0], i
            for j, cb in enumerate(b, 1):
                prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
        return d[-1]

    norm = {i: ((e or "").strip().lower() or None, " ".join(n.lower().split())) for i, e, n in people if i != 1}
    want = {}
    for a, b in itertools.combinations(sorted(norm), 2):
        (ea, na), (eb, nb) = norm[a], norm[b]
        if ea and ea == eb:
            want[(a, b)] = "email"
        elif ea and eb and na == nb and lev(ea, eb) <= 2:
            want[(a, b)] = "name"
    assert got == want


def test_near_emails_of_any_length_are_found_without_a_broadcast(spark, capsys):
    rng = random.Random(3)
    people = [(i, "".join(rng.choices("ab", k=rng.randint(1, 9))), "An") for i in range(2, 150)]
    df = spark.createDataFrame(people, "shopper_id long, email string, full_name string").repartition(3)
    got = C.duplicate_contacts(df)
    a, b = df.alias("a"), df.alias("b")
    want = a.join(b, F.expr("a.shopper_id < b.shopper_id and levenshtein(a.email, b.email) <= 2")).selectExpr(
        "a.shopper_id", "b.shopper_id", "if(a.email = b.email, 'email', 'name')")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    capsys.readouterr()
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out


TOUCH_SCHEMA = ("touch_id long, visitor_id long, occurred_at timestamp_ntz, event_type string, channel string, "
                "value double")


def test_attribution_credit_sums_to_converted_purchases(spark):
    rows = [(1, 5, T(2024, 1, 1), "page_view", "Email ", None), (2, 5, T(2024, 1, 10), "ad_click", "social", None),
            (3, 5, T(2024, 1, 12), "page_view", None, None), (4, 5, T(2024, 1, 20), "purchase", "web", 100.0),
            (4, 5, T(2024, 1, 20), "purchase", "web", 100.0), (5, 6, T(2024, 1, 20), "purchase", "web", 50.0),
            (6, 5, T(2023, 11, 1), "page_view", "organic", None)]
    t = spark.createDataFrame(rows, TOUCH_SCHEMA)
    credit = M.attribute(t).collect()
    for model in ("linear", "time_decay", "position"):
        assert abs(sum(r.conversions for r in credit if r.model == model) - 1.0) < 1e-9
    single = {(r.model, r.channel): r.conversions for r in M.single_touch(t).collect()}
    assert single == {("first", "email"): 1, ("last", "social"): 1, ("first", "none"): 1, ("last", "none"): 1}


def test_funnel_never_grows(spark):
    rows = [(i, v, T(2024, 1, 1, h), e, "web", None) for i, (v, h, e) in enumerate([
        (5, 1, "product_view"), (5, 2, "add_to_cart"), (5, 3, "checkout_start"), (5, 4, "purchase"),
        (6, 3, "add_to_cart"), (6, 4, "product_view"), (7, 1, "product_view"), (7, 1, "add_to_cart")])]
    out = M.funnel(spark.createDataFrame(rows, TOUCH_SCHEMA)).orderBy("step").collect()
    assert [r.visitors for r in out] == [3, 1, 1, 1]
    assert [r.biggest_leak for r in out] == [False, True, False, False]


def test_product_pairs_match_counting(spark):
    lines = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 10, 1), (2, 11, 2), (2, 12, 1), (3, 10, 1),
                                   (3, 10, 1), (4, 12, -1), (4, 10, 1)], "order_id long, product_id long, quantity int")
    orders = spark.createDataFrame([(1, "completed"), (2, " Completed "), (3, "completed"), (4, "completed")],
                                   "order_id long, status string")
    out = {(r.product_a, r.product_b): r for r in M.product_pairs(lines, orders, min_count=1).collect()}
    assert set(out) == {(10, 11), (10, 12), (11, 12)}
    assert out[(10, 11)].baskets == 2 and abs(out[(10, 11)].support - 1.0) < 1e-9


PURCHASE_SCHEMA = "order_id long, shopper_id long, store_id long, ordered_at timestamp_ntz, status string, total_amount decimal(14,2)"


def _orders(spark, rows):
    return spark.createDataFrame([(i, *row, "completed", Decimal(amount)) for i, (*row, amount) in enumerate(rows)], PURCHASE_SCHEMA)


def test_loyalty_points_expire_by_the_hour(spark):
    start = T(2023, 1, 1, 10)
    orders = _orders(spark, [(5, 1, start, 3000), (5, 1, T(2024, 1, 1, 9), 2000),  # just under 365 days
                             (6, 1, start, 3000), (6, 1, T(2024, 1, 1, 11), 2000),  # just over
                             (7, 1, T(2023, 1, 1, 10, 30), 9000)])
    assert {r.shopper_id: r.balance for r in C.loyalty_balances(orders).collect()} == {5: 5, 6: 2, 7: 0}


def test_retargeting_counts_back_from_the_latest_touch_of_all(spark):
    touches = spark.createDataFrame([(1, 1, T(2024, 3, 1), "page_view", "web", None, 9000),
                                     (2, 5, T(2024, 2, 20), "add_to_cart", "web", None, None)],
                                    TOUCH_SCHEMA + ", duration_ms long")
    assert [(r.visitor_id, r.tier) for r in M.retargeting_tiers(touches).collect()] == [(5, "engager")]


def test_trust_flags_mark_only_the_first_days_of_a_fast_seller(spark):
    orders = _orders(spark, [(5, 1, T(2024, 1, d), 100) for d in (1, 2, 3, 4, 5, 6)] + [(5, 1, T(2024, 3, 1), 100)]
                     + [(5, 2, T(2024, 1, 1), 100)])
    lines = spark.createDataFrame([(0, 1, 1, 100.0)], "order_id long, product_id long, quantity int, unit_price double")
    products = spark.createDataFrame([(1, "frames")], "product_id long, category string")
    flagged = M.trust_flags(orders, lines, products).collect()
    assert {r.order_id for r in flagged} == set(range(6))
    assert all(r.flags == ["fast_new_seller"] for r in flagged)


def test_marketplace_liquidity_is_the_share_of_listings_that_sell_in_time(spark):
    orders = _orders(spark, [(5, 1, T(2024, 1, d), 100) for d in (1, 2, 31)])
    ids = [r.order_id for r in orders.orderBy("ordered_at").collect()]
    # Product 8 sells on the last day of the month, too late; product 9 isn't in stock.
    lines = spark.createDataFrame([(ids[0], 6, 1), (ids[1], 6, 1), (ids[1], 9, 1), (ids[2], 8, 1)],
                                  "order_id long, product_id long, quantity int")
    stock = spark.createDataFrame([(1, p, T(2024, 1, 1), n) for p, n in ((6, 2), (7, 1), (8, 4), (10, 1), (9, 0))],
                                  "store_id long, product_id long, snapshot_on timestamp_ntz, on_hand int")
    row, = M.marketplace_health(orders, lines, stock).collect()
    assert (row.liquidity, row.orders, row.gmv) == (0.25, 3, 300)


def test_usage_is_dated_by_the_latest_touch_of_anyone(spark):
    touches = spark.createDataFrame([(5, T(2024, 1, 1)), (1, T(2024, 2, 15))], "visitor_id long, occurred_at timestamp_ntz")
    rows = C.usage_segments(touches).collect()
    assert [(r.visitor_id, r.usage, r.lapse) for r in rows] == [(5, "inactive", "lapsed_30")]
