"""Inventory and operations: reorder status, ABC classes, demand forecasts, seasonal orders, scorecards."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.ranking import global_row_number
from storelens.functions.text import norm_label
from storelens.operators.customers import KIOSK_ID
from storelens.operators.finance import MONEY, _line_revenue


def completed_lines(lines: DataFrame, purchases: DataFrame, with_header: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of completed orders, optionally with header columns (``ordered_at``, ``store_id``)."""
    h = purchases.dropDuplicates(["order_id"]).filter(norm_label("status") == "completed").select(
        "order_id", *with_header)
    return lines.dropDuplicates().join(h, "order_id")


def reorder_status(stock: DataFrame, lines: DataFrame, purchases: DataFrame, window_days: int = 90,
                   safety_days: int = 7, default_lead: int = 14) -> DataFrame:
    """Per store and product at its latest snapshot: daily sales, reorder point and a status band."""
    snap = stock.dropDuplicates(["store_id", "product_id", "snapshot_on"])
    latest = snap.groupBy("store_id", "product_id").agg(F.max("snapshot_on").alias("snapshot_on"))
    s = snap.join(latest, ["store_id", "product_id", "snapshot_on"])
    sold = (completed_lines(lines, purchases, ["ordered_at", "store_id"])
            .filter((F.col("quantity") > 0) & F.col("store_id").isNotNull())
            .groupBy("store_id", "product_id", F.col("ordered_at").cast("date").alias("d"))
            .agg(F.sum("quantity").alias("units")))
    recent = s.select("store_id", "product_id", "snapshot_on").join(sold, ["store_id", "product_id"]).filter(
        (F.col("d") < F.col("snapshot_on")) & (F.col("d") >= F.date_sub("snapshot_on", window_days))
    ).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    j = s.join(recent, ["store_id", "product_id"], "left")
    daily = F.coalesce(F.col("units"), F.lit(0)) / float(window_days)
    j = j.withColumn("daily_sales", daily)
    rp = F.col("daily_sales") * (F.coalesce("lead_days", F.lit(default_lead)) + safety_days)
    j = j.withColumn("reorder_point", rp)
    status = (F.when(F.col("on_hand").isNull() | (F.col("on_hand") <= 0), "critical")
              .when(F.col("on_hand") <= F.col("reorder_point"), "red")
              .when(F.col("on_hand") <= F.col("reorder_point") * 1.2, "yellow").otherwise("green"))
    return j.select("store_id", "product_id", "snapshot_on", "on_hand", "daily_sales", "reorder_point",
                    status.alias("status"))


def abc_classes(lines: DataFrame, purchases: DataFrame, a_share: float = 0.2, b_share: float = 0.5) -> DataFrame:
    """Products ranked by revenue: the top 20% of products are A, the next 30% B, the rest C.

    The rank is an exact global row number computed without a single-partition window.
    """
    rev = completed_lines(lines, purchases).groupBy("product_id").agg(
        F.sum(_line_revenue()).cast(MONEY).alias("revenue"))
    n = rev.count()
    ranked = global_row_number(rev, [F.col("revenue").desc(), F.col("product_id").asc()], "rank")
    a, b = math.ceil(a_share * n), math.ceil(b_share * n)
    cls = F.when(F.col("rank") <= a, "A").when(F.col("rank") <= b, "B").otherwise("C")
    return ranked.select("product_id", "revenue", F.col("rank").cast("bigint"), cls.alias("class"))


def monthly_units(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units sold per product and month (positive quantities of completed orders)."""
    return (completed_lines(lines, purchases, ["ordered_at"]).filter(F.col("quantity") > 0)
            .groupBy("product_id", F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"))
            .agg(F.sum("quantity").alias("units")))


def demand_forecast(lines: DataFrame, purchases: DataFrame, seasonal_factor: float = 1.0, miss: float = 0.3
                    ) -> DataFrame:
    """Per product and month: mean of the three previous months' units x a seasonal factor, and large misses."""
    m = monthly_units(lines, purchases)
    last = m.agg(F.max("month").alias("m")).first()["m"]
    spine = m.groupBy("product_id").agg(F.min("month").alias("lo")).select(
        "product_id", F.explode(F.sequence("lo", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    f = spine.join(m, ["product_id", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    w = Window.partitionBy("product_id").orderBy("month")
    prev3 = w.rowsBetween(-3, -1)
    fc = F.when(F.count(F.lit(1)).over(prev3) == 3, F.avg("units").over(prev3) * seasonal_factor)
    f = f.withColumn("forecast", fc)
    return f.select("product_id", "month", F.col("units").cast("bigint"), "forecast",
                    F.when(F.col("forecast") != 0, F.abs(F.col("units") - F.col("forecast")) / F.col("forecast") > miss)
                    .alias("miss"))


def seasonal_orders(lines: DataFrame, purchases: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                    growth: float = 1.3, buffer: float = 0.2, early_share: float = 0.3) -> DataFrame:
    """Next season's order per product from the same season last year, growth and buffer.

    Default season: the last three full calendar months before the latest order.
    reorder when at least half the forecast sold in the first 30% of this season's days.
    """
    sold = completed_lines(lines, purchases, ["ordered_at"]).filter(F.col("quantity") > 0).withColumn(
        "d", F.col("ordered_at").cast("date"))
    if start is None or end is None:
        latest = sold.agg(F.max("d").alias("d")).first()["d"]
        first_of = latest.replace(day=1)
        end = first_of - dt.timedelta(days=1)
        start = first_of
        for _ in range(3):
            start = (start - dt.timedelta(days=1)).replace(day=1)
    from storelens.functions.periods import year_earlier

    ly_start, ly_end = year_earlier(start), year_earlier(end)
    days = (end - start).days + 1
    early_end = start + dt.timedelta(days=math.ceil(early_share * days) - 1)
    g = sold.filter(F.col("d").between(F.lit(ly_start), F.lit(end))).groupBy("product_id").agg(
        F.sum(F.when(F.col("d").between(F.lit(ly_start), F.lit(ly_end)), F.col("quantity"))).alias("last_units"),
        F.sum(F.when(F.col("d").between(F.lit(start), F.lit(early_end)), F.col("quantity"))).alias("sold_early"))
    g = g.withColumns({"last_units": F.coalesce("last_units", F.lit(0)).cast("bigint"),
                       "sold_early": F.coalesce("sold_early", F.lit(0)).cast("bigint")})
    fc = F.col("last_units") * growth
    return g.select("product_id", "last_units", fc.alias("forecast"),
                    F.floor(fc * (1 + buffer) + 0.5).cast("bigint").alias("order_qty"), "sold_early",
                    (F.col("sold_early") >= fc * 0.5).alias("reorder"))


def kpi_scorecard(values: DataFrame, targets: DataFrame, on_track: float = 0.9, at_risk: float = 0.7) -> DataFrame:
    """Evaluate metrics against targets: On Track from 90% of target, At Risk from 70%, else Off Track.

    ``values`` holds (metric, numerator, denominator); ``targets`` (metric, target,
    higher_is_better). When lower is better the ratio is inverted.
    """
    v = values.withColumn("value", F.when(F.col("denominator") != 0,
                                          F.col("numerator").cast("double") / F.col("denominator")))
    j = v.join(F.broadcast(targets), "metric", "left")
    ratio = F.when(F.col("higher_is_better"), F.col("value") / F.col("target")).otherwise(
        F.col("target") / F.col("value"))
    status = F.when(ratio.isNull(), None).when(ratio >= on_track, "On Track").when(ratio >= at_risk, "At Risk") \
        .otherwise("Off Track")
    return j.select("metric", "value", "target", ratio.alias("attainment"), status.alias("status"))


def store_kpi_values(facts: DataFrame) -> DataFrame:
    """Chain-level declared metrics (numerator / denominator) from the store facts, for ``kpi_scorecard``."""
    defs = {"conversion": ("net_sales_transactions", "visits"), "basket_value": ("net_sales_amount",
                                                                                  "net_sales_transactions"),
            "units_per_transaction": ("net_sales_items", "net_sales_transactions"),
            "capture_rate": ("walk_ins", "pass_by_traffic")}
    agg = facts.agg(*[F.sum(c).cast("double").alias(f"{k}__{i}") for k, pair in defs.items()
                      for i, c in enumerate(pair)])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(f"{k}__0").alias("numerator"),
                                                   F.col(f"{k}__1").alias("denominator")) for k in defs])).alias("m")
                      ).select("m.*")


def benchmark_gaps(metrics: DataFrame, key: str, peers: str, columns: Sequence[str],
                   higher_is_better: dict | None = None) -> DataFrame:
    """Position of each entity against the median and top quartile of its peers, allowing for direction.

    Peers share a value of ``peers``; null is a value too. Benchmarks are exact percentiles.
    """
    hib = higher_is_better or {}
    stats = metrics.groupBy(F.col(peers).alias("_peers")).agg(
                        *[F.expr(f"percentile_cont(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(f"{c}__med")
                          for c in columns],
                        *[F.expr(f"percentile_cont({0.75 if hib.get(c, True) else 0.25}) WITHIN GROUP "
                                 f"(ORDER BY `{c}`)").alias(f"{c}__top") for c in columns])
    rows = []
    for c in columns:
        up = hib.get(c, True)
        med, top = F.col(f"{c}__med"), F.col(f"{c}__top")
        sign = 1.0 if up else -1.0
        gap_med = (F.col(c) - med) * sign
        pos = F.when((F.col(c) - top) * sign >= 0, "top_quartile").when(gap_med >= 0, "above_median") \
            .otherwise("below_median")
        rows.append(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"),
                             med.cast("double").alias("median"), top.cast("double").alias("top_quartile"),
                             gap_med.cast("double").alias("gap_to_median"),
                             ((top - F.col(c)) * sign).cast("double").alias("gap_to_top"),
                             pos.alias("position")))
    return metrics.join(stats, F.col(peers).eqNullSafe(F.col("_peers"))).select(
        key, peers, F.explode(F.array(*rows)).alias("r")).select(key, peers, "r.*")


def weighted_scorecard(ratings: DataFrame, weights: DataFrame, by: str = "option", spread: float = 2.0
                       ) -> DataFrame:
    """Sum of score x weight per rater, averaged over raters; rank and band; flag rater disagreement.

    ``ratings`` holds (option, rater, criterion, score); ``weights`` (criterion, weight).
    """
    j = ratings.join(F.broadcast(weights), "criterion")
    per_rater = j.groupBy(by, "rater").agg(F.sum(F.col("score") * F.col("weight")).alias("total"))
    per_crit = ratings.groupBy(by, "criterion").agg((F.max("score") - F.min("score")).alias("range"))
    disagree = per_crit.groupBy(by).agg(F.max(F.col("range") >= spread).alias("raters_disagree"))
    g = per_rater.groupBy(by).agg(F.avg("total").alias("score"))
    w = Window.orderBy(F.col("score").desc())  # one row per option
    band = F.when(F.col("score") >= 80, "strong").when(F.col("score") >= 60, "acceptable").otherwise("weak")
    return g.join(disagree, by).withColumn("rank", F.rank().over(w)).withColumn("band", band)


def prioritize(items: DataFrame, method: str = "rice", by: str = "item") -> DataFrame:
    """Aggregate requests per item and rank by RICE (R x I x C / E), ICE (I x C x E / 10) or risk (L x I)."""
    g = items.groupBy(by).agg(*[F.avg(c).alias(c) for c in items.columns if c != by])
    if method == "rice":
        score = F.col("reach") * F.col("impact") * F.col("confidence") / F.col("effort")
    elif method == "ice":
        score = F.col("impact") * F.col("confidence") * F.col("ease") / 10
    elif method == "risk":
        score = F.col("likelihood") * F.col("impact")
    else:
        raise ValueError(f"unknown method {method!r}")
    w = Window.orderBy(F.col("score").desc())  # one row per aggregated item
    return g.withColumn("score", score).withColumn("rank", F.rank().over(w))


def time_allocation(entries: DataFrame, targets: DataFrame | None = None, available_hours: float = 160.0
                    ) -> DataFrame:
    """Hours and share per person and category against target shares; billable over available hours.

    ``entries`` holds (person, category, hours, billable).
    """
    g = entries.groupBy("person", "category").agg(F.sum("hours").alias("hours"),
                                                  F.sum(F.when(F.col("billable"), F.col("hours"))).alias("billable"))
    per = Window.partitionBy("person")
    g = g.withColumn("share", F.col("hours") / F.sum("hours").over(per)).withColumn(
        "utilisation", F.sum("billable").over(per) / available_hours)
    if targets is not None:
        g = g.join(F.broadcast(targets), "category", "left").withColumn("gap", F.col("share") - F.col("target_share"))
    return g


def fulfillment_metrics(purchases: DataFrame) -> DataFrame:
    """Per week and channel: orders, orders per hour of activity, mean hours to record, error and cancel rates.

    Time to record is ``ingested_at - ordered_at``; refunded orders count as
    errors and cancelled ones as complaints.
    """
    p = purchases.dropDuplicates(["order_id"]).withColumns({
        "status": norm_label("status"), "week": F.to_date(F.date_trunc("week", "ordered_at"))})
    hours = (F.unix_micros(F.col("ingested_at").cast("timestamp")) -
             F.unix_micros(F.col("ordered_at").cast("timestamp"))) / 3.6e9
    g = p.groupBy("week", norm_label("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.date_trunc("hour", "ordered_at")).alias("active_hours"),
        F.avg(hours).alias("mean_hours_to_record"),
        F.count_if(F.col("status") == "refunded").alias("errors"),
        F.count_if(F.col("status") == "cancelled").alias("complaints"))
    return g.select("week", "channel", F.col("orders").cast("bigint"),
                    (F.col("orders") / F.col("active_hours")).alias("orders_per_hour"), "mean_hours_to_record",
                    (F.col("errors") / F.col("orders")).alias("error_rate"),
                    (F.col("complaints") / F.col("orders")).alias("complaint_rate"))


def support_metrics(touches: DataFrame, k: int = 10) -> DataFrame:
    """Per month: searches, self-service rate (searches not followed by a ticket that day), tickets,
    and the ``k`` most searched pages that led to a ticket the same day.

    The shared kiosk visitor is left out: one person's ticket there says nothing about another's search.
    """
    t = touches.filter(F.col("visitor_id") != KIOSK_ID).dropDuplicates(["touch_id"]).withColumns({
        "event_type": norm_label("event_type"), "d": F.col("occurred_at").cast("date")})
    per_day = t.groupBy("visitor_id", "d").agg(
        F.count_if(F.col("event_type") == "search").alias("searches"),
        F.count_if(F.col("event_type") == "support_ticket").alias("tickets"))
    m = per_day.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.sum("searches").alias("searches"), F.sum("tickets").alias("tickets"),
        F.sum(F.when(F.col("tickets") == 0, F.col("searches"))).alias("self_served"))
    m = m.withColumn("self_service_rate", F.when(F.col("searches") > 0, F.col("self_served") / F.col("searches")))
    failing = t.filter(F.col("event_type") == "search").join(
        per_day.filter(F.col("tickets") > 0).select("visitor_id", "d"), ["visitor_id", "d"]) \
        .groupBy(F.trunc("d", "month").alias("month"), "page_url").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month").orderBy(F.col("n").desc(), "page_url")
    top = failing.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k).groupBy("month").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "page_url"))), lambda s: s["page_url"])
        .alias("top_failed_searches"))
    return m.join(top, "month", "left")

