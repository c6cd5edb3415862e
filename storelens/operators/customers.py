"""Customer, subscription and loyalty analytics.

Inputs are the purchase headers, subscription events, touches and shoppers.
Purchase rows repeat after retried loads; "completed purchases" are the
distinct rows with a shopper and status ``completed`` (trimmed, lower-cased).
Per-customer state (MRR, points) is computed with windows partitioned by
customer, whose groups are small; ranks inside large groups use the
skew-safe numbering in ``functions.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import lower_median, safe_div
from storelens.functions.periods import latest_day
from storelens.functions.ranking import discrete_percentiles, row_number_in_groups
from storelens.functions.text import collapse_spaces, nfc, norm_label
from storelens.session import checkpoint_root

KIOSK_ID = 1


def completed_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchase rows with a shopper and status 'completed'."""
    return (purchases.filter(F.col("shopper_id").isNotNull() & (norm_label("status") == "completed"))
            .dropDuplicates(["order_id"]))


def _month(c: str) -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _last_month(df: DataFrame, column: str = "month") -> dt.date:
    return df.agg(F.max(column).alias("m")).first()["m"]


def cohort_retention(purchases: DataFrame, periods: int = 6) -> DataFrame:
    """Share of each first-purchase month cohort buying again at ages 0..``periods`` months."""
    active = completed_purchases(purchases).select("shopper_id", _month("ordered_at").alias("month")).distinct()
    first = active.groupBy("shopper_id").agg(F.min("month").alias("cohort"))
    last = _last_month(active)
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "shopper_id")
              .withColumn("age", _months_between(F.col("month"), F.col("cohort")))
              .filter(F.col("age") <= periods)
              .groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("active")))
    span = F.least(F.lit(periods), _months_between(F.lit(last), F.col("cohort")))
    grid = sizes.withColumn("age", F.explode(F.sequence(F.lit(0), span)))
    return grid.join(counts, ["cohort", "age"], "left").select(
        "cohort", "age", F.col("cohort_size").cast("bigint"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"))


def cohort_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and cumulative revenue per first-purchase month cohort and age in months."""
    p = completed_purchases(purchases).select("shopper_id", _month("ordered_at").alias("month"), "total_amount")
    first = p.groupBy("shopper_id").agg(F.min("month").alias("cohort"))
    last = _last_month(p)
    rev = (p.join(first, "shopper_id").withColumn("age", _months_between(F.col("month"), F.col("cohort")))
           .groupBy("cohort", "age").agg(F.sum("total_amount").alias("revenue")))
    grid = first.select("cohort").distinct().withColumn(
        "age", F.explode(F.sequence(F.lit(0), _months_between(F.lit(last), F.col("cohort")))))
    j = grid.join(rev, ["cohort", "age"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)"))
    w = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("cohort", "age", "revenue", F.sum("revenue").over(w).cast("decimal(24,2)").alias("cumulative"))


# RFM rules: recency bounds in days (score 5..2, else 1) and frequency bands (score 1..5).
RECENCY_DAYS = (7, 30, 90, 180)
FREQUENCY_MIN = (1, 2, 3, 6, 10)
# Segments, first match wins: (name, condition on r, f, m scores).
RFM_SEGMENTS = [
    ("champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("loyal", lambda r, f, m: f >= 4),
    ("at_risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("new", lambda r, f, m: (r >= 4) & (f == 1)),
    ("hibernating", lambda r, f, m: r <= 2),
]


def rfm(purchases: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and spend scores (1-5) per shopper and a named segment.

    Spend scores use quintile cut points c_k = the ceil(k N / 5)-th smallest spend.
    """
    checkpoint_root(purchases.sparkSession)
    p = completed_purchases(purchases)
    if as_of is None:
        as_of = p.agg(F.max(F.col("ordered_at").cast("date")).alias("d")).first()["d"]
    per = (p.filter(F.col("ordered_at").cast("date") <= F.lit(as_of)).groupBy("shopper_id").agg(
        F.datediff(F.lit(as_of), F.max(F.col("ordered_at").cast("date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(24,2)").alias("monetary")))
    per = per.checkpoint()
    cuts = discrete_percentiles(per, "monetary", [k / 5 for k in range(1, 5)])
    r = F.lit(1)
    for score, bound in zip((2, 3, 4, 5), reversed(RECENCY_DAYS)):
        r = F.when(F.col("recency_days") < bound, F.lit(score)).otherwise(r)
    f = F.lit(0)
    for score, low in enumerate(FREQUENCY_MIN, start=1):
        f = F.when(F.col("frequency") >= low, F.lit(score)).otherwise(f)
    m = F.lit(1)
    for c in cuts:
        if c is not None:
            m = m + F.when(F.col("monetary") >= F.lit(c).cast("decimal(24,2)"), 1).otherwise(0)
    scored = per.withColumns({"r_score": r.cast("int"), "f_score": f.cast("int"), "m_score": m.cast("int")})
    seg = F.lit("other")
    for name, rule in reversed(RFM_SEGMENTS):
        seg = F.when(rule(F.col("r_score"), F.col("f_score"), F.col("m_score")), F.lit(name)).otherwise(seg)
    return scored.select("shopper_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"),
                         "monetary", "r_score", "f_score", "m_score", seg.alias("segment"))


def _segments_at_two_dates(purchases: DataFrame, as_of: dt.date | None, before: dt.date | None, days: int
                           ) -> tuple[DataFrame, DataFrame]:
    if as_of is None:
        as_of = latest_day(completed_purchases(purchases).select(F.col("ordered_at").cast("date").alias("day")))
    if as_of is not None:
        before = before or as_of - dt.timedelta(days=days)
    return rfm(purchases, as_of), rfm(purchases, before)


def segment_summary(purchases: DataFrame, as_of: dt.date | None = None, before: dt.date | None = None,
                    days: int = 90) -> DataFrame:
    """Size, revenue share and mean value of each customer segment at ``as_of``, and how its size changed since ``before``.

    By default ``as_of`` is the latest day of an order, and ``before`` lies ``days`` earlier.
    """
    now, then = _segments_at_two_dates(purchases, as_of, before, days)
    both = (now.groupBy("segment").agg(F.count("*").alias("shoppers"), F.sum("monetary").alias("value"))
            .join(then.groupBy("segment").agg(F.count("*").alias("previous_shoppers")), "segment", "full")
            .fillna(0, ["shoppers", "previous_shoppers"]))
    # One row per segment.
    total = Window.partitionBy()
    change = F.col("shoppers") - F.col("previous_shoppers")
    return both.select(
        "segment", "shoppers", "previous_shoppers",
        safe_div(F.col("shoppers"), F.sum("shoppers").over(total)).alias("share"),
        safe_div(F.coalesce("value", F.lit(0)), F.sum("value").over(total)).alias("revenue_share"),
        safe_div(F.col("value"), F.col("shoppers")).alias("mean_value"),
        F.when(change > 0, "growing").when(change < 0, "declining").otherwise("stable").alias("trend"))


def segment_migration(purchases: DataFrame, as_of: dt.date | None = None, before: dt.date | None = None,
                      days: int = 90) -> DataFrame:
    """How many shoppers moved from each segment to each other one between two dates; those without earlier purchases come
    from 'none'. Dates default as in ``segment_summary``."""
    now, then = _segments_at_two_dates(purchases, as_of, before, days)
    moved = now.select("shopper_id", F.col("segment").alias("to_segment")).join(
        then.select("shopper_id", F.col("segment").alias("from_segment")), "shopper_id", "left")
    return (moved.groupBy(F.coalesce("from_segment", F.lit("none")).alias("from_segment"), "to_segment")
            .agg(F.count("*").alias("shoppers")))


def relation_summary(shoppers: DataFrame, purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """For every shopper, at how many stores they bought and the stores' names in code-point order; 0 and null for none.

    Orders of any status count. A shopper's names are no more than there are stores, however many orders they placed.
    """
    pairs = purchases.select("shopper_id", "store_id").distinct().join(stores.select("store_id", "store_name"), "store_id")
    named = pairs.groupBy("shopper_id").agg(F.count("*").alias("stores"),
                                            F.array_join(F.array_sort(F.collect_list("store_name")), ", ").alias("store_names"))
    return (shoppers.select("shopper_id").join(named, "shopper_id", "left")
            .select("shopper_id", F.coalesce("stores", F.lit(0)).alias("stores"), "store_names"))


def usage_segments(touches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Daily, weekly, occasional or inactive visitors, with lapse tiers at 30, 60 and 120 idle days."""
    t = touches.select("visitor_id", F.col("occurred_at").cast("date").alias("d"))
    if as_of is None:
        as_of = t.agg(F.max("d").alias("d")).first()["d"]
    t = t.filter((F.col("visitor_id") != KIOSK_ID) & (F.col("d") <= F.lit(as_of)))
    start = as_of - dt.timedelta(days=29)
    per = t.groupBy("visitor_id").agg(
        F.max("d").alias("last_active"),
        F.count_distinct(F.when(F.col("d") >= F.lit(start), F.col("d"))).cast("int").alias("active_days_30"))
    idle = F.datediff(F.lit(as_of), F.col("last_active"))
    usage = (F.when(idle >= 30, "inactive").when(F.col("active_days_30") >= 20, "daily")
             .when(F.col("active_days_30") >= 4, "weekly").otherwise("occasional"))
    lapse = F.when(idle >= 120, "lapsed_120").when(idle >= 60, "lapsed_60").when(idle >= 30, "lapsed_30")
    return per.select("visitor_id", "last_active", "active_days_30", usage.alias("usage"), lapse.alias("lapse"))


def lifetime_value(purchases: DataFrame, shoppers: DataFrame, margin: float = 1.0) -> DataFrame:
    """Historical value per shopper segment: order value x purchases per year x lifespan (x margin)."""
    p = completed_purchases(purchases).withColumn("d", F.col("ordered_at").cast("date"))
    span = p.agg(F.datediff(F.max("d"), F.min("d")).alias("s")).first()["s"] or 0
    years = span / 365.25
    per = p.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
        ((F.datediff(F.max("d"), F.min("d")) + 1) / 365.25).alias("life"))
    seg = per.join(shoppers.select("shopper_id", "segment"), "shopper_id", "left")
    g = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("shoppers"), F.sum("n").alias("purchases"), F.sum("rev").alias("revenue"),
        F.avg("life").alias("lifespan_years"))
    aov = F.col("revenue").cast("double") / F.col("purchases")
    ppy = F.col("purchases") / F.col("shoppers") / F.lit(years) if years > 0 else F.lit(None).cast("double")
    out = g.select("segment", F.col("shoppers").cast("bigint"), aov.alias("avg_order_value"),
                   ppy.alias("purchases_per_year"), "lifespan_years")
    ltv = F.col("avg_order_value") * F.col("purchases_per_year") * F.col("lifespan_years")
    return out.withColumn("ltv", ltv).withColumn("ltv_margin", ltv * F.lit(margin))


def unit_economics(shoppers: DataFrame, ad_stats: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per acquisition channel and month: CAC, 12-month LTV from first-90-day revenue, ratio band, payback."""
    s = shoppers.filter(F.col("signed_up_at").isNotNull()).select(
        "shopper_id", "signed_up_at", norm_label("acquisition_channel").alias("channel"),
        _month("signed_up_at").alias("month"))
    early = (completed_purchases(purchases).select("shopper_id", "ordered_at", "total_amount")
             .join(s.select("shopper_id", "signed_up_at"), "shopper_id")
             .filter((F.col("ordered_at") >= F.col("signed_up_at")) &
                     (F.col("ordered_at") < F.col("signed_up_at") + F.expr("INTERVAL 90 DAYS")))
             .groupBy("shopper_id").agg(F.sum("total_amount").alias("early")))
    new = s.join(early, "shopper_id", "left").groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("new_shoppers"), F.sum(F.coalesce("early", F.lit(0))).alias("early_rev"))
    spend = ad_stats.groupBy(norm_label("channel").alias("channel"), _month("stat_day").alias("month")).agg(
        F.sum("spend").alias("spend"))
    j = new.join(spend, ["channel", "month"], "full")
    n = F.coalesce(F.col("new_shoppers"), F.lit(0))
    cac = F.when(n > 0, F.col("spend").cast("double") / n)
    contrib = F.when(n > 0, F.col("early_rev").cast("double") / 3 / n)
    out = j.select("channel", "month", n.cast("bigint").alias("new_shoppers"),
                   F.col("spend").cast("decimal(24,2)").alias("spend"), cac.alias("cac"), contrib.alias("_c"))
    out = out.withColumn("ltv", F.col("_c") * 12)
    out = out.withColumn("ratio", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac")))
    band = F.when(F.col("ratio").isNull(), None).when(F.col("ratio") < 1, "poor").when(F.col("ratio") < 3, "ok") \
        .otherwise("good")
    return out.select("channel", "month", "new_shoppers", "spend", "cac", "ltv", "ratio", band.alias("band"),
                      F.when(F.col("_c") != 0, F.col("cac") / F.col("_c")).alias("payback_months"))


def subscription_state(events: DataFrame) -> DataFrame:
    """Each shopper's MRR at every month end from their first event month to the last month overall.

    MRR after an event is its mrr (0 after a cancel); a null mrr keeps the
    previous value. Windows run per shopper, whose event lists are short.
    """
    e = events.select("shopper_id", "sub_event_id", "effective_at", norm_label("event_type").alias("event_type"),
                      "mrr")
    value = F.when(F.col("event_type") == "cancel", F.lit(0).cast("decimal(12,2)")).otherwise(F.col("mrr"))
    w = Window.partitionBy("shopper_id").orderBy("effective_at", "sub_event_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("after", F.last(value, ignorenulls=True).over(w))
    per_month = e.groupBy("shopper_id", _month("effective_at").alias("month")).agg(
        F.max_by("after", F.struct("effective_at", "sub_event_id")).alias("after"))
    last = _last_month(per_month)
    spine = per_month.groupBy("shopper_id").agg(F.min("month").alias("first")).select(
        "shopper_id", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = spine.join(per_month, ["shopper_id", "month"], "left")
    wf = Window.partitionBy("shopper_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("mrr", F.coalesce(F.last("after", ignorenulls=True).over(wf),
                                                 F.lit(0).cast("decimal(12,2)")))
    wp = Window.partitionBy("shopper_id").orderBy("month")
    prev = F.coalesce(F.lag("mrr").over(wp), F.lit(0).cast("decimal(12,2)"))
    earlier = Window.partitionBy("shopper_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return filled.withColumn("prev", prev).withColumn(
        "was_positive", F.coalesce(F.max(F.col("mrr") > 0).over(earlier), F.lit(False)))


def mrr_movements(events: DataFrame) -> DataFrame:
    """Monthly MRR, ARR, customers and ARPU with new, reactivation, expansion, contraction and churned MRR.

    Law: mrr = previous mrr + new + reactivation + expansion - contraction - churned.
    """
    s = subscription_state(events)
    now, prev = F.col("mrr"), F.col("prev")
    zero = F.lit(0).cast("decimal(12,2)")
    g = s.groupBy("month").agg(
        F.sum(now).alias("mrr"), F.count_if(now > 0).alias("customers"),
        F.sum(F.when((prev == 0) & (now > 0) & ~F.col("was_positive"), now).otherwise(zero)).alias("new"),
        F.sum(F.when((prev == 0) & (now > 0) & F.col("was_positive"), now).otherwise(zero)).alias("reactivation"),
        F.sum(F.when((prev > 0) & (now > prev), now - prev).otherwise(zero)).alias("expansion"),
        F.sum(F.when((prev > 0) & (now > 0) & (now < prev), prev - now).otherwise(zero)).alias("contraction"),
        F.sum(F.when((prev > 0) & (now == 0), prev).otherwise(zero)).alias("churned"),
        F.count_if((prev > 0) & (now == 0)).alias("churned_customers"))
    d = "decimal(24,2)"
    return g.select(
        "month", F.col("mrr").cast(d).alias("mrr"), (F.col("mrr") * 12).cast(d).alias("arr"),
        F.col("customers").cast("bigint"),
        F.when(F.col("customers") > 0, F.col("mrr").cast("double") / F.col("customers")).alias("arpu"),
        *[F.col(c).cast(d).alias(c) for c in ("new", "reactivation", "expansion", "contraction", "churned")],
        F.col("churned_customers").cast("bigint"))


def retention_rates(movements: DataFrame) -> DataFrame:
    """Monthly customer churn, revenue churn, NRR and GRR over the opening (previous month) values."""
    w = Window.orderBy("month")  # one row per month: a short, bounded series
    m = movements.withColumn("opening_mrr", F.lag("mrr").over(w)) \
        .withColumn("opening_customers", F.lag("customers").over(w)).filter(F.col("opening_mrr").isNotNull())
    om, oc = F.col("opening_mrr").cast("double"), F.col("opening_customers")

    def over_mrr(x: Column) -> Column:
        return F.when(om != 0, x / om)

    return m.select(
        "month", F.col("opening_mrr").cast("decimal(24,2)"), F.col("opening_customers").cast("bigint"),
        F.when(oc != 0, F.col("churned_customers") / oc).alias("customer_churn"),
        over_mrr(F.col("churned").cast("double")).alias("revenue_churn"),
        over_mrr(om + F.col("expansion").cast("double") - F.col("contraction").cast("double")
                 - F.col("churned").cast("double")).alias("nrr"),
        over_mrr(om - F.col("contraction").cast("double") - F.col("churned").cast("double")).alias("grr"))


def _reason(c: str = "reason") -> Column:
    return norm_label(c, "unknown")


def churn_breakdown(events: DataFrame) -> DataFrame:
    """Share of cancellations by tenure band, by reason, and after a failed payment (involuntary)."""
    e = events.select("shopper_id", "sub_event_id", "effective_at", norm_label("event_type").alias("t"), "reason")
    before = Window.partitionBy("shopper_id").orderBy("effective_at", "sub_event_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("started", F.last(F.when(F.col("t").isin("start", "reactivate"), F.col("effective_at")),
                                       ignorenulls=True).over(before))
    e = e.withColumn("failed", F.last(F.when(F.col("t") == "payment_failed", F.col("effective_at")),
                                      ignorenulls=True).over(before))
    c = e.filter(F.col("t") == "cancel").cache()
    tenure = F.datediff(F.col("effective_at").cast("date"), F.col("started").cast("date"))
    band = F.when(tenure <= 30, "0-30d").when(tenure <= 182, "1-6m").otherwise("longer")
    invol = (F.col("failed").isNotNull() &
             (F.col("failed") >= F.col("effective_at") - F.expr("INTERVAL 30 DAYS")))
    rows = c.select(F.explode(F.array(
        F.struct(F.lit("tenure").alias("dimension"), band.alias("value")),
        F.struct(F.lit("reason").alias("dimension"), _reason().alias("value")),
        F.when(invol, F.struct(F.lit("involuntary").alias("dimension"), F.lit("after_failed_payment").alias("value"))),
    )).alias("r")).filter(F.col("r").isNotNull()).select("r.*")
    g = rows.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("cancels"))
    total = c.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return g.withColumn("share", F.col("cancels") / F.lit(total) if total else F.lit(None).cast("double"))


def _touch_counts(touches: DataFrame, as_of: dt.date) -> DataFrame:
    t = touches.select("visitor_id", "touch_id", F.col("occurred_at").cast("date").alias("d"),
                       norm_label("event_type").alias("t"))
    d = F.col("d")
    last30 = d.between(F.lit(as_of - dt.timedelta(days=29)), F.lit(as_of))
    prior30 = d.between(F.lit(as_of - dt.timedelta(days=59)), F.lit(as_of - dt.timedelta(days=30)))
    return t.filter(d.between(F.lit(as_of - dt.timedelta(days=59)), F.lit(as_of))).groupBy("visitor_id").agg(
        F.count_distinct(F.when(d >= F.lit(as_of - dt.timedelta(days=13)), F.col("touch_id"))).alias("n14"),
        F.count_distinct(F.when(last30, F.col("touch_id"))).alias("n30"),
        F.count_distinct(F.when(prior30, F.col("touch_id"))).alias("p30"),
        F.count_distinct(F.when(last30 & (F.col("t") == "support_ticket"), F.col("touch_id"))).alias("k30"),
        F.count_distinct(F.when(prior30 & (F.col("t") == "support_ticket"), F.col("touch_id"))).alias("kp30"),
        F.count_distinct(F.when(last30 & (F.col("t") == "cancel_view"), F.col("touch_id"))).alias("cv30"),
        F.count_distinct(F.when(last30, d)).alias("days30"))


def mrr_at(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each shopper's MRR at the end of ``as_of`` (0 after a cancel; null mrr keeps the previous)."""
    e = events.filter(F.col("effective_at") < F.lit(as_of + dt.timedelta(days=1)))
    value = F.when(norm_label("event_type") == "cancel", F.lit(0).cast("decimal(12,2)")).otherwise(F.col("mrr"))
    w = Window.partitionBy("shopper_id").orderBy("effective_at", "sub_event_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("v", F.last(value, ignorenulls=True).over(w))
    return e.groupBy("shopper_id").agg(
        F.coalesce(F.max_by("v", F.struct("effective_at", "sub_event_id")), F.lit(0).cast("decimal(12,2)"))
        .alias("mrr"), F.min("effective_at").alias("first_event"))


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _default_as_of(events: DataFrame) -> dt.date:
    return events.agg(F.max(F.col("effective_at").cast("date")).alias("d")).first()["d"]


def churn_signals(events: DataFrame, touches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per shopper with MRR above 0 at ``as_of``: idle, usage drop, tickets up, downgrade, failed payment."""
    as_of = as_of or _default_as_of(events)
    subs = mrr_at(events, as_of).filter(F.col("mrr") > 0).select("shopper_id")
    tc = _touch_counts(touches.filter(F.col("visitor_id") != KIOSK_ID), as_of) \
        .withColumnRenamed("visitor_id", "shopper_id")
    lo = as_of - dt.timedelta(days=29)
    ev = events.filter(F.col("effective_at").cast("date").between(F.lit(lo), F.lit(as_of))).groupBy("shopper_id").agg(
        F.max(norm_label("event_type") == "downgrade").alias("downgraded"),
        F.max(norm_label("event_type") == "payment_failed").alias("failed_payment"))
    j = subs.join(tc, "shopper_id", "left").join(ev, "shopper_id", "left")
    n = _zero_if_null
    out = j.select(
        "shopper_id",
        (n("n14") == 0).alias("idle_14"),
        ((n("p30") > 0) & (n("n30") < n("p30") / 2.0)).alias("usage_drop"),
        ((n("k30") >= 3) & (n("k30") >= n("kp30") * 3)).alias("tickets_up"),
        F.coalesce("downgraded", F.lit(False)).alias("downgraded"),
        F.coalesce("failed_payment", F.lit(False)).alias("failed_payment"))
    flags = ["idle_14", "usage_drop", "tickets_up", "downgraded", "failed_payment"]
    return out.withColumn("signal_count", sum(F.col(f).cast("int") for f in flags).cast("int"))


def health_parts(active_days: Column, tenure_days: Column, failed_payments: Column, downgrades: Column, satisfaction: Column,
                 tickets: Column, cancel_views: Column) -> dict[str, Column]:
    """The parts of a customer's health score, and the score itself; see ``health_score``. Satisfaction runs from 0 to 1."""
    engagement = F.least(F.lit(30.0), active_days / 12.0 * 30)
    relationship = F.least(F.lit(25.0), tenure_days / 365.0 * 25)
    financial = F.greatest(F.lit(0.0), 25.0 - 10 * failed_payments - 5 * downgrades)
    content = F.coalesce(satisfaction * 20, F.lit(10.0))
    penalty = F.when(tickets >= 3, 10.0).otherwise(0.0) + F.when(cancel_views > 0, 5.0).otherwise(0.0)
    total = engagement + relationship + financial + content - penalty
    return {"engagement": engagement, "relationship": relationship, "financial": financial, "satisfaction": content,
            "penalty": penalty, "score": F.greatest(F.lit(0.0), F.least(F.lit(100.0), total))}


def health_score(events: DataFrame, touches: DataFrame, responses: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """Customer health 0-100 for shoppers with MRR above 0, with zones and revenue at risk.

    Parts (each floored at 0): engagement 30 (active days in the last 30, full at
    12); relationship 25 (tenure, full at one year); financial 25 (less 10 per
    failed payment and 5 per downgrade in the last 90 days); satisfaction 20 (the
    latest NPS or CSAT answer, 10 when there is none). Penalties: 10 for 3+
    support tickets and 5 for a cancellation view in the last 30 days.
    Zones: healthy from 70, at_risk from 40, else critical.
    """
    as_of = as_of or _default_as_of(events)
    subs = mrr_at(events, as_of).filter(F.col("mrr") > 0)
    tc = _touch_counts(touches.filter(F.col("visitor_id") != KIOSK_ID), as_of) \
        .withColumnRenamed("visitor_id", "shopper_id")
    lo90 = as_of - dt.timedelta(days=89)
    ev = events.filter(F.col("effective_at").cast("date").between(F.lit(lo90), F.lit(as_of))).groupBy("shopper_id") \
        .agg(F.count_if(norm_label("event_type") == "payment_failed").alias("fails"),
             F.count_if(norm_label("event_type") == "downgrade").alias("downs"))
    r = responses.filter(F.col("submitted_at").isNotNull() & (F.col("submitted_at").cast("date") <= F.lit(as_of)))
    scaled = (F.when((F.col("survey") == "nps") & F.col("score").between(0, 10), F.col("score") / 10.0)
              .when((F.col("survey") == "csat") & F.col("score").between(1, 5), (F.col("score") - 1) / 4.0))
    sat = r.filter(F.col("shopper_id").isNotNull()).withColumn("s", scaled).filter(F.col("s").isNotNull()) \
        .groupBy("shopper_id").agg(F.max_by("s", F.struct("submitted_at", "response_id")).alias("sat"))
    j = subs.join(tc, "shopper_id", "left").join(ev, "shopper_id", "left").join(sat, "shopper_id", "left")
    n = _zero_if_null
    tenure_days = F.datediff(F.lit(as_of), F.col("first_event").cast("date"))
    parts = health_parts(n("days30"), tenure_days, n("fails"), n("downs"), F.col("sat"), n("k30"), n("cv30"))
    out = j.select("shopper_id", *(part.alias(name) for name, part in parts.items()), "mrr")
    zone = F.when(F.col("score") >= 70, "healthy").when(F.col("score") >= 40, "at_risk").otherwise("critical")
    return out.withColumn("zone", zone).withColumn(
        "revenue_at_risk", F.when(F.col("zone") != "healthy", F.col("mrr")).otherwise(F.lit(0).cast("decimal(12,2)")))


def activation(shoppers: DataFrame, touches: DataFrame, within_days: int = 7) -> DataFrame:
    """Per sign-up month: share reaching a purchase within 7 days, lower-median hours to it, 7-day return."""
    s = shoppers.filter((F.col("shopper_id") != KIOSK_ID) & F.col("signed_up_at").isNotNull()).select(
        "shopper_id", "signed_up_at")
    t = touches.filter(F.col("visitor_id") != KIOSK_ID).select(
        F.col("visitor_id").alias("shopper_id"), "occurred_at", norm_label("event_type").alias("t"))
    horizon = F.col("signed_up_at") + F.expr(f"INTERVAL {within_days} DAYS")
    j = t.join(s, "shopper_id").filter((F.col("occurred_at") >= F.col("signed_up_at")) &
                                       (F.col("occurred_at") <= horizon))
    per = j.groupBy("shopper_id").agg(
        F.min(F.when(F.col("t") == "purchase", F.col("occurred_at"))).alias("first_purchase"),
        F.max(F.col("occurred_at").cast("date") > F.col("signed_up_at").cast("date")).alias("returned"))
    a = s.join(per, "shopper_id", "left")
    hours = (F.unix_micros(F.col("first_purchase").cast("timestamp")) -
             F.unix_micros(F.col("signed_up_at").cast("timestamp"))) / 3.6e9
    g = a.withColumn("hours", hours).groupBy(_month("signed_up_at").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"),
        F.count(F.col("first_purchase")).alias("reached"),
        F.count_if(F.coalesce(F.col("returned"), F.lit(False))).alias("ret"),
        lower_median("hours").alias("median_hours"))
    return g.select("month", F.col("signups").cast("bigint"), (F.col("reached") / F.col("signups")).alias(
        "activation_rate"), (F.col("ret") / F.col("signups")).alias("return_rate"),
        F.col("median_hours").cast("double"))


# Loyalty tiers by point balance, highest first.
LOYALTY_TIERS = [("gold", 10000), ("silver", 3000)]


def loyalty_balances(purchases: DataFrame, as_of: dt.datetime | None = None, per_points: int = 1000,
                     expiry_days: int = 365) -> DataFrame:
    """Points per shopper (one per ``per_points`` spent); a gap over ``expiry_days`` expires earlier points.

    Purchases are first summed per (shopper, day), so the window that finds
    gaps sees at most one row per day for even the busiest shopper. Gaps are
    measured to the microsecond, from a day's last purchase to the next one.
    """
    p = completed_purchases(purchases).withColumn("d", F.col("ordered_at").cast("date"))
    if as_of is None:
        as_of = p.agg(F.max("ordered_at").alias("m")).first()["m"]
    until = F.lit(as_of).cast("timestamp_ntz")

    def days(n: int) -> Column:
        return F.expr(f"INTERVAL {n} DAYS")

    daily = p.filter(F.col("ordered_at") <= until).groupBy("shopper_id", "d").agg(
        F.sum(F.floor(F.col("total_amount") / per_points)).alias("pts"),
        F.min("ordered_at").alias("opens"), F.max("ordered_at").alias("closes"))
    w = Window.partitionBy("shopper_id").orderBy("d")
    gap = (F.col("opens") > F.lag("closes").over(w) + days(expiry_days)).cast("int")
    daily = daily.withColumn("seg", F.sum(F.coalesce(gap, F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = daily.groupBy("shopper_id").agg(F.max("seg").alias("last_seg"), F.max("closes").alias("last"))
    seg_pts = daily.groupBy("shopper_id", "seg").agg(F.sum("pts").alias("pts"))
    j = per.join(seg_pts, (per["shopper_id"] == seg_pts["shopper_id"]) & (per["last_seg"] == seg_pts["seg"])) \
        .select(per["shopper_id"], "last", "pts")
    balance = F.when(F.col("last") + days(expiry_days) < until, F.lit(0)).otherwise(F.col("pts")).cast("bigint")
    tier = F.lit("basic")
    for name, low in reversed(LOYALTY_TIERS):
        tier = F.when(F.col("balance") >= low, F.lit(name)).otherwise(tier)
    return j.select("shopper_id", balance.alias("balance"), (F.col("last") + days(90) >= until).alias("active_90")).select(
        "shopper_id", "balance", tier.alias("tier"), "active_90")


def _segments(length: Column, parts: int) -> Column:
    """Where the ``parts`` even segments of a string of ``length`` lie, as (i, p, n) structs: number, 1-based start, length."""
    cuts = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return F.array(*(F.struct(F.lit(i).alias("i"), (cuts[i] + 1).alias("p"), (cuts[i + 1] - cuts[i]).alias("n"))
                     for i in range(parts)))


def duplicate_contacts(shoppers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of shopper records that look like one person: same email, or same name and near email.

    Emails compare trimmed and lower-cased; names lower-cased, NFC-normalised,
    spaces collapsed. The near-email pairs are found without comparing every
    pair in a name: by the pigeonhole principle, two strings within edit
    distance d share one of the d + 1 segments of the shorter one, so candidates
    come from an equi-join on (name, length, segment) before the exact
    Levenshtein check. If the longer string has k letters more and the segment
    is shifted by s in it, at least |s| edits lie before and |k - s| after it,
    so only shifts from -(d - k) / 2 to (d + k) / 2 are looked up.
    """
    base = shoppers.filter(F.col("shopper_id") != KIOSK_ID).select(
        "shopper_id",
        F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"),
        F.nullif(collapse_spaces(F.lower(nfc(F.col("full_name")))), F.lit("")).alias("name"))
    by_email = base.filter(F.col("email").isNotNull())
    # No side of these joins is broadcast: Spark judges them by the compressed files, and they hold far more.
    a, b = by_email.alias("a"), by_email.hint("merge").alias("b")
    email_pairs = a.join(b, (F.col("a.email") == F.col("b.email")) & (F.col("a.shopper_id") < F.col("b.shopper_id"))) \
        .select(F.col("a.shopper_id").alias("shopper_a"), F.col("b.shopper_id").alias("shopper_b"),
                F.lit("email").alias("reason"))
    d = max_distance
    named = base.filter(F.col("email").isNotNull() & F.col("name").isNotNull()).withColumn("len", F.length("email"))
    index = named.select("*", F.explode(_segments(F.col("len"), d + 1)).alias("s")).select(
        "shopper_id", "name", "email", "len", "s.i", F.substring("email", F.col("s.p"), F.col("s.n")).alias("seg"))
    # Every substring that could be a segment of a string as long or up to d letters shorter.
    shifts = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(s).alias("shift"))
                       for k in range(d + 1) for s in range(-((d - k) // 2), (d + k) // 2 + 1)))
    probes = named.select("*", F.explode(shifts).alias("t")).select("*", (F.col("len") - F.col("t.k")).alias("L")) \
        .filter(F.col("L") > 0).select("*", F.explode(_segments(F.col("L"), d + 1)).alias("s")) \
        .select("shopper_id", "name", "email", "len", "L", "s.i", "s.n", (F.col("s.p") + F.col("t.shift")).alias("q")) \
        .filter((F.col("q") >= 1) & (F.col("q") + F.col("n") <= F.col("len") + 1)) \
        .withColumn("seg", F.substring("email", F.col("q"), F.col("n")))
    ix, pr = index.hint("merge").alias("ix"), probes.alias("pr")
    x, y = F.col("pr.shopper_id"), F.col("ix.shopper_id")
    near = pr.join(ix, (F.col("pr.name") == F.col("ix.name")) & (F.col("pr.L") == F.col("ix.len")) &
                   (F.col("pr.i") == F.col("ix.i")) & (F.col("pr.seg") == F.col("ix.seg")) &
                   ((x < y) | ((x > y) & (F.col("pr.len") > F.col("ix.len")))) &
                   (F.levenshtein("pr.email", "ix.email", d) >= 0)) \
        .select(F.least(x, y).alias("shopper_a"), F.greatest(x, y).alias("shopper_b"), F.lit("name").alias("reason"))
    both = email_pairs.unionByName(near)
    return both.groupBy("shopper_a", "shopper_b").agg(F.min("reason").alias("reason"))


def account_tiers(shoppers: DataFrame, purchases: DataFrame, a: int = 8, b: int = 20) -> DataFrame:
    """Per home store: the top ``a`` shoppers by spend are A, the next ``b`` B, the rest C."""
    spend = completed_purchases(purchases).groupBy("shopper_id").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("spend"))
    s = shoppers.filter(F.col("home_store_id").isNotNull()).select("shopper_id", "home_store_id")
    j = s.join(spend, "shopper_id")
    ranked = row_number_in_groups(j, ["home_store_id"], [F.col("spend").desc(), F.col("shopper_id").asc()])
    tier = F.when(F.col("rank") <= a, "A").when(F.col("rank") <= a + b, "B").otherwise("C")
    return ranked.select("home_store_id", "shopper_id", "spend", "rank", tier.alias("tier"))


def cancellation_outcomes(events: DataFrame, horizons=(30, 60, 90)) -> DataFrame:
    """Per reason: cancellation requests, share saved by an offer, reactivations within 30/60/90 days, rank."""
    e = events.select("shopper_id", "sub_event_id", "effective_at", norm_label("event_type").alias("t"), "reason",
                      "offer_accepted")
    after = Window.partitionBy("shopper_id").orderBy("effective_at", "sub_event_id") \
        .rowsBetween(1, Window.unboundedFollowing)
    e = e.withColumn("next_react", F.first(F.when(F.col("t") == "reactivate", F.col("effective_at")),
                                            ignorenulls=True).over(after))
    req = e.filter(F.col("t").isin("cancel_request", "cancel"))
    gap = F.unix_micros(F.col("next_react").cast("timestamp")) - F.unix_micros(F.col("effective_at").cast("timestamp"))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.count_if(F.coalesce(F.col("offer_accepted"), F.lit(False))).cast("bigint").alias("saved")]
    for h in horizons:
        aggs.append(F.count_if((F.col("t") == "cancel") & F.col("next_react").isNotNull() &
                               (gap <= F.lit(h * 86400 * 10**6))).cast("bigint").alias(f"reactivated_{h}"))
    g = req.groupBy(_reason().alias("reason")).agg(*aggs)
    w = Window.orderBy(F.col("requests").desc(), "reason")  # one row per reason: a short list
    return g.select("reason", "requests", "saved", (F.col("saved") / F.col("requests")).alias("save_rate"),
                    *[f"reactivated_{h}" for h in horizons], F.row_number().over(w).alias("rank"))
