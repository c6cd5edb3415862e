"""Marketing, attribution, experiment and sales analytics over touches, ads and orders.

Touches are cleaned once: resent copies share a ``touch_id`` and count once;
event types and channels are trimmed and lower-cased; a null channel is
'unknown'. The shared kiosk visitor (id 1) stands for anonymous in-store
traffic and is left out of per-person analyses.

Joins between conversions and the touches before them are equi-joins on the
visitor plus a 30-day time bucket, so a visitor with a long history never
pairs every conversion with every touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import rel_change
from storelens.functions.ranking import discrete_percentiles
from storelens.functions.text import norm_label
from storelens.operators.customers import KIOSK_ID, completed_purchases
from storelens.session import checkpoint_root

FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout_start", "purchase"]
EMAIL_EVENTS = ["email_open", "email_click", "email_bounce", "spam_complaint", "unsubscribe"]
DAY_US = 86400 * 10**6


def clean_touches(touches: DataFrame) -> DataFrame:
    """Distinct touches with normalised event type and channel ('unknown' when null)."""
    out = touches.dropDuplicates(["touch_id"])
    out = out.withColumn("event_type", norm_label("event_type"))
    if "channel" in touches.columns:
        out = out.withColumn("channel", norm_label("channel", "unknown"))
    return out


def _us(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def funnel(touches: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Visitors reaching each step with all earlier steps at strictly increasing times.

    The earliest qualifying time of each step is carried forward step by step:
    a per-visitor aggregate joined back to that step's events.
    """
    t = clean_touches(touches).filter(F.col("visitor_id") != KIOSK_ID).select("visitor_id", "event_type", "occurred_at")
    reached = t.filter(F.col("event_type") == steps[0]).groupBy("visitor_id").agg(F.min("occurred_at").alias("ts"))
    counts = [reached.agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit(1))]
    for i, step in enumerate(steps[1:], start=2):
        ev = t.filter(F.col("event_type") == step).select("visitor_id", F.col("occurred_at").alias("t"))
        reached = (ev.join(reached, "visitor_id").filter(F.col("t") > F.col("ts"))
                   .groupBy("visitor_id").agg(F.min("t").alias("ts")))
        counts.append(reached.agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit(i)))
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    names = F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step"))
    w = Window.orderBy("step")  # one row per funnel step
    out = allc.select(F.col("step").cast("int"), names.alias("event_type"), F.col("n").cast("bigint").alias("visitors"))
    prev = F.lag("visitors").over(w)
    first = F.first("visitors").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = out.withColumns({
        "step_conversion": F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
            F.when(prev != 0, F.col("visitors") / prev)),
        "cumulative": F.when(first != 0, F.col("visitors") / first),
        "lost": F.when(F.col("step") == 1, F.lit(0)).otherwise(prev - F.col("visitors")).cast("bigint"),
    })
    top = F.first("step").over(Window.orderBy(F.col("lost").desc(), "step")
                               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.withColumn("biggest_leak", F.col("step") == top)


def conversion_touches(touches: DataFrame, window_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(conversions, their qualifying touches).

    Conversions are purchase events of identified visitors. A qualifying touch is
    a non-purchase event of the same visitor with a known channel in
    [t - window_days, t). The pairing joins on (visitor, time bucket) with
    buckets ``window_days`` long, so each conversion meets only its own and the
    previous bucket.
    """
    t = clean_touches(touches).filter(F.col("visitor_id") != KIOSK_ID)
    span = window_days * DAY_US
    conv = t.filter(F.col("event_type") == "purchase").select(
        F.col("touch_id").alias("conversion_id"), "visitor_id", F.col("occurred_at").alias("conv_at"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))
    tc = t.filter((F.col("event_type") != "purchase") & (F.col("channel") != "unknown")).select(
        "visitor_id", "touch_id", "occurred_at", "channel", F.floor(_us("occurred_at") / span).alias("bucket"))
    cb = conv.withColumn("b0", F.floor(_us("conv_at") / span)).select(
        "*", F.explode(F.array(F.col("b0"), F.col("b0") - 1)).alias("bucket")).drop("b0")
    pairs = cb.join(tc, ["visitor_id", "bucket"]).filter(
        (F.col("occurred_at") < F.col("conv_at")) &
        (F.col("occurred_at") >= F.col("conv_at") - F.expr(f"INTERVAL {window_days} DAYS")))
    return conv, pairs.drop("bucket")


def attribute(touches: DataFrame, window_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Linear, time-decay and position (40/20/40) credit per channel over all conversions.

    Per model the credits of one conversion sum to 1, so per model the credits
    sum to the number of conversions that have qualifying touches.
    """
    _, pairs = conversion_touches(touches, window_days)
    by_conv = Window.partitionBy("conversion_id")
    ordered = by_conv.orderBy("occurred_at", "touch_id")
    age_days = (_us("conv_at") - _us("occurred_at")) / float(DAY_US)
    p = pairs.withColumns({
        "n": F.count(F.lit(1)).over(by_conv),
        "pos": F.row_number().over(ordered),
        "decay": F.pow(F.lit(2.0), -age_days / half_life_days),
    }).withColumn("decay_sum", F.sum("decay").over(by_conv))
    position = (F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, 0.5)
                .when((F.col("pos") == 1) | (F.col("pos") == F.col("n")), 0.4)
                .otherwise(F.lit(0.2) / (F.col("n") - 2)))
    credits = p.select("channel", "value", F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), (F.lit(1.0) / F.col("n")).alias("credit")),
        F.struct(F.lit("time_decay").alias("model"), (F.col("decay") / F.col("decay_sum")).alias("credit")),
        F.struct(F.lit("position").alias("model"), position.alias("credit")),
    )).alias("c"))
    return credits.groupBy("c.model", "channel").agg(
        F.sum("c.credit").alias("conversions"), F.sum(F.col("c.credit") * F.col("value")).alias("value_credit")
    ).select("model", "channel", "conversions", "value_credit")


def single_touch(touches: DataFrame, window_days: int = 30) -> DataFrame:
    """All credit to the first or the last qualifying touch; conversions without touches go to 'none'."""
    conv, pairs = conversion_touches(touches, window_days)
    ends = pairs.groupBy("conversion_id").agg(
        F.min_by("channel", F.struct("occurred_at", "touch_id")).alias("first"),
        F.max_by("channel", F.struct("occurred_at", "touch_id")).alias("last"))
    j = conv.join(ends, "conversion_id", "left")
    rows = j.select("value", F.explode(F.array(
        F.struct(F.lit("first").alias("model"), F.coalesce("first", F.lit("none")).alias("channel")),
        F.struct(F.lit("last").alias("model"), F.coalesce("last", F.lit("none")).alias("channel")),
    )).alias("r"))
    return rows.groupBy("r.model", "r.channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("conversions"), F.sum("value").alias("value"))


def conversion_paths(touches: DataFrame, window_days: int = 30) -> DataFrame:
    """Ordered channel paths to purchase (repeats collapsed) and 'assist:' counts per channel.

    Consecutive repeats are dropped with a window before the path is gathered,
    so only channel changes are collected per conversion.
    """
    conv, pairs = conversion_touches(touches, window_days)
    w = Window.partitionBy("conversion_id").orderBy("occurred_at", "touch_id")
    marked = pairs.withColumn("prev", F.lag("channel").over(w)).withColumn("pos", F.row_number().over(w))
    changes = marked.filter(F.col("prev").isNull() | (F.col("prev") != F.col("channel")))
    paths = changes.groupBy("conversion_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "channel"))), lambda s: s["channel"]),
                     " > ").alias("path"))
    last = pairs.groupBy("conversion_id").agg(F.max_by("channel", F.struct("occurred_at", "touch_id")).alias("last"))
    j = conv.join(paths, "conversion_id", "left")
    by_path = j.groupBy(F.coalesce("path", F.lit("none")).alias("path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("conversions"), F.sum("value").alias("value"))
    assists = (pairs.select("conversion_id", "channel").distinct().join(last, "conversion_id")
               .filter(F.col("channel") != F.col("last")).join(conv.select("conversion_id", "value"), "conversion_id")
               .groupBy(F.concat(F.lit("assist:"), F.col("channel")).alias("path"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("conversions"), F.sum("value").alias("value")))
    return by_path.unionByName(assists)


def ad_performance(ads: DataFrame) -> DataFrame:
    """Per campaign and month: spend, value, ROAS, CPA, CTR, CPC, CVR, ROAS change on the prior month, high CPA."""
    g = ads.groupBy("campaign_id", F.trunc("stat_day", "month").alias("month")).agg(
        F.sum("spend").cast("decimal(24,2)").alias("spend"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(F.coalesce("conversions", F.lit(0))).alias("conversions"),
        F.sum("conversion_value").cast("decimal(24,2)").alias("value"))

    def div(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))

    g = g.withColumns({"roas": div("value", "spend"), "cpa": div("spend", "conversions"),
                       "ctr": div("clicks", "impressions"), "cpc": div("spend", "clicks"),
                       "cvr": div("conversions", "clicks"), "aov": div("value", "conversions")})
    w = Window.partitionBy("campaign_id").orderBy("month")  # one row per campaign month
    prev_month, prev_roas = F.lag("month").over(w), F.lag("roas").over(w)
    change = F.when((prev_month == F.add_months(F.col("month"), -1)) & (prev_roas != 0) & F.col("roas").isNotNull(),
                    (F.col("roas") - prev_roas) / prev_roas)
    return g.select("campaign_id", "month", "spend", "value", "roas", "cpa", "ctr", "cpc", "cvr",
                    change.alias("roas_change"), (F.col("cpa") > F.col("aov") * 0.5).alias("high_cpa"))


# Two-sided 5% and 80% power standard-normal quantiles.
Z_ALPHA_2 = 1.959964
Z_POWER = 0.841621


def experiment_readout(touches: DataFrame, variant: Column | None = None) -> DataFrame:
    """Conversion per variant, lift, pooled two-proportion z-test and sample adequacy for 80% power.

    By default the stand-in assignment is 'A' for even and 'B' for odd visitor ids.
    """
    t = clean_touches(touches).filter(F.col("visitor_id") != KIOSK_ID)
    v = variant if variant is not None else F.when(F.col("visitor_id") % 2 == 0, "A").otherwise("B")
    users = t.groupBy("visitor_id").agg(F.max(F.col("event_type") == "purchase").alias("conv")).withColumn("variant", v)
    g = users.groupBy("variant").agg(F.count(F.lit(1)).alias("users"), F.count_if("conv").alias("converted"))
    g = g.withColumn("rate", F.when(F.col("users") > 0, F.col("converted") / F.col("users")))
    # One row per variant: a window over them attaches the control figures to every row.
    both = Window.partitionBy(F.lit(0))
    j = g.withColumns({f"a_{c}": F.max(F.when(F.col("variant") == "A", F.col(c))).over(both)
                       for c in ("users", "converted", "rate")})
    p1, p2, n1, n2 = F.col("a_rate"), F.col("rate"), F.col("a_users"), F.col("users")
    pooled = (F.col("a_converted") + F.col("converted")) / (n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    z = F.when(se > 0, (p2 - p1) / se)
    pbar = (p1 + p2) / 2
    need = F.pow(Z_ALPHA_2 * F.sqrt(2 * pbar * (1 - pbar)) + Z_POWER * F.sqrt(p1 * (1 - p1) + p2 * (1 - p2)), 2) / \
        F.pow(p1 - p2, 2)
    is_b = F.col("variant") == "B"
    return j.select(
        "variant", F.col("users").cast("bigint"), F.col("converted").cast("bigint"), "rate",
        F.when(is_b & (p1 != 0), p2 / p1 - 1).alias("lift"),
        F.when(is_b, z).alias("z"),
        F.when(is_b, F.coalesce(F.abs(z) >= Z_ALPHA_2, F.lit(False))).alias("significant"),
        F.when(is_b, F.coalesce((p1 != p2) & (n1 >= F.ceil(need)) & (n2 >= F.ceil(need)), F.lit(False)))
        .alias("adequate"))


ROLE_PREFIXES = ("info", "admin", "sales", "support")


def subscriber_hygiene(shoppers: DataFrame, touches: DataFrame, purchases: DataFrame,
                       as_of: dt.date | None = None) -> DataFrame:
    """Engagement class per shopper with an email, and whether to suppress the address."""
    t = touches.select("visitor_id", F.col("occurred_at").cast("date").alias("d"),
                       norm_label("event_type").alias("event_type"))
    if as_of is None:
        as_of = t.agg(F.max("d").alias("d")).first()["d"]
    t = t.filter(F.col("d") <= F.lit(as_of))
    eng = t.groupBy(F.col("visitor_id").alias("shopper_id")).agg(
        F.max(F.when(F.col("event_type").isin("email_open", "email_click"), F.col("d"))).alias("last_engaged"),
        F.max(F.col("event_type").isin("email_bounce", "spam_complaint")).alias("bad"))
    buyers = completed_purchases(purchases).select("shopper_id").distinct().withColumn("buyer", F.lit(True))
    s = shoppers.filter(F.col("email").isNotNull()).select("shopper_id", "email")
    j = s.join(eng, "shopper_id", "left").join(buyers, "shopper_id", "left")
    idle = F.datediff(F.lit(as_of), F.col("last_engaged"))
    buyer = F.coalesce(F.col("buyer"), F.lit(False))

    def within(n: int) -> Column:
        return F.coalesce(idle <= n, F.lit(False))

    cls = (F.when(within(90), "active").when(within(180), "at_risk")
           .when(~within(365) & ~buyer, "ghost").when(~within(180) & buyer, "inactive_buyer").otherwise("inactive"))
    local = F.substring_index(F.lower(F.trim("email")), "@", 1)
    role = F.lit(False)
    for p in ROLE_PREFIXES:
        role = role | local.startswith(p)
    suppress = F.coalesce(F.col("bad"), F.lit(False)) | (F.lower(F.trim("email")).contains("@") & role)
    return j.select("shopper_id", "email", "last_engaged", cls.alias("class"), suppress.alias("suppress"))


# Deliverability limits: bounce 2%, complaint 0.1%, unsubscribe 0.5%.
EMAIL_LIMITS = {"bounce_rate": 0.02, "complaint_rate": 0.001, "unsubscribe_rate": 0.005}


def email_health(touches: DataFrame) -> DataFrame:
    """Per campaign: sends and open, click, bounce, complaint and unsubscribe rates, flagged over limits."""
    t = clean_touches(touches).filter(F.col("campaign").isNotNull() & F.col("event_type").isin(EMAIL_EVENTS))

    def who(kind: str) -> Column:
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("visitor_id")))

    g = t.groupBy("campaign").agg(
        F.count_distinct("visitor_id").alias("sends"), who("email_open").alias("o"), who("email_click").alias("c"),
        who("email_bounce").alias("b"), who("spam_complaint").alias("s"), who("unsubscribe").alias("u"))
    rates = {"open_rate": "o", "click_rate": "c", "bounce_rate": "b", "complaint_rate": "s", "unsubscribe_rate": "u"}
    out = g.select("campaign", F.col("sends").cast("bigint"),
                   *[(F.col(c) / F.col("sends")).alias(n) for n, c in rates.items()])
    over = F.lit(False)
    for name, limit in EMAIL_LIMITS.items():
        over = over | (F.col(name) > limit)
    return out.withColumn("over_limit", over)


# Retargeting audiences, first match wins: (tier, event types or None for any, days).
RETARGETING_TIERS = [
    ("cart_abandoner", ["add_to_cart"], 7),
    ("product_viewer", ["product_view"], 14),
    ("engager", None, 30),
    ("visitor", None, 60),
]


def retargeting_tiers(touches: DataFrame, as_of: dt.datetime | None = None, min_view_ms: int = 5000,
                      buyer_days: int = 30) -> DataFrame:
    """Retargeting audience per visitor by recent behaviour; recent buyers are excluded.

    ``as_of`` defaults to the time of the latest of all touches, those left out of the audiences included.
    """
    if as_of is None:
        as_of = touches.agg(F.max("occurred_at").alias("m")).first()["m"]
    t = clean_touches(touches).filter(F.col("visitor_id") != KIOSK_ID)
    short_view = F.col("event_type").isin("page_view", "product_view") & (F.col("duration_ms") < min_view_ms)
    t = t.filter(~F.coalesce(short_view, F.lit(False)))
    t = t.filter(F.col("occurred_at") <= F.lit(as_of))

    def since(days: int) -> Column:
        return F.col("occurred_at") >= F.lit(as_of - dt.timedelta(days=days))

    aggs = [F.max("occurred_at").alias("last_event"),
            F.max((F.col("event_type") == "purchase") & since(buyer_days)).alias("buyer")]
    for name, kinds, days in RETARGETING_TIERS:
        cond = since(days) if kinds is None else (since(days) & F.col("event_type").isin(kinds))
        aggs.append(F.max(cond).alias(name))
    g = t.groupBy("visitor_id").agg(*aggs)
    tier = F.lit(None).cast("string")
    for name, _, _ in reversed(RETARGETING_TIERS):
        tier = F.when(F.col(name), F.lit(name)).otherwise(tier)
    return g.filter(~F.col("buyer")).select("visitor_id", tier.alias("tier"), "last_event") \
        .filter(F.col("tier").isNotNull())


def _pair_counts(lines: DataFrame, purchases: DataFrame, min_count: int, min_size: int, max_size: int) -> DataFrame:
    """(product_a, product_b, baskets, na, nb, total): baskets with both products, with each, and all baskets."""
    done = purchases.filter(norm_label("status") == "completed").select("order_id").distinct()
    items = lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct() \
        .join(done, "order_id", "left_semi")
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    ok = sizes.filter(F.col("size").between(min_size, max_size)).select("order_id")
    checkpoint_root(lines.sparkSession)
    basket = items.join(ok, "order_id", "left_semi").checkpoint()
    total = basket.select("order_id").distinct().count()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = basket.alias("a"), basket.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id"))) \
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")) \
        .agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_count)
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    return pairs.join(pa, "product_a").join(pb, "product_b").withColumn("total", F.lit(total))


def product_pairs(lines: DataFrame, purchases: DataFrame, min_count: int = 5, min_size: int = 2,
                  max_size: int = 50) -> DataFrame:
    """Product pairs bought together in completed orders, with support, confidence and lift.

    Baskets larger than ``max_size`` products are left out, which bounds the
    pairs any one order can produce.
    """
    counts = _pair_counts(lines, purchases, min_count, min_size, max_size)
    support = F.col("baskets") / F.col("total")
    return counts.select("product_a", "product_b", F.col("baskets").cast("bigint"), support.alias("support"),
                         (F.col("baskets") / F.col("na")).alias("confidence_ab"),
                         (support / ((F.col("na") / F.col("total")) * (F.col("nb") / F.col("total")))).alias("lift"))


def cross_sell_offers(lines: DataFrame, purchases: DataFrame, offers: int = 3, delay_days: int = 7, min_count: int = 5,
                      min_size: int = 2, max_size: int = 50) -> DataFrame:
    """Up to ``offers`` products to offer each shopper next: those that others most often bought with one of the shopper's own.

    ``because_of`` is that own product, and the offer is due ``delay_days`` after the shopper last bought it.
    """
    counts = _pair_counts(lines, purchases, min_count, min_size, max_size)
    both = F.explode(F.array(
        F.struct(F.col("product_a").alias("because_of"), F.col("product_b").alias("product_id"),
                 (F.col("baskets") / F.col("na")).alias("confidence")),
        F.struct(F.col("product_b").alias("because_of"), F.col("product_a").alias("product_id"),
                 (F.col("baskets") / F.col("nb")).alias("confidence"))))
    best_first = Window.partitionBy("because_of").orderBy(F.desc("confidence"), "product_id")
    partners = counts.select(both.alias("p")).select("p.*").withColumn("place", F.row_number().over(best_first))

    orders = completed_purchases(purchases).where(F.col("shopper_id") != KIOSK_ID).select("order_id", "shopper_id", "ordered_at")
    own = (lines.where(F.col("quantity") > 0).select("order_id", "product_id").join(orders, "order_id")
           .groupBy("shopper_id", "product_id").agg(F.max(F.col("ordered_at").cast("date")).alias("bought_on"))).checkpoint()
    # Of a product's partners, those beyond this place can't be among the best: too many before them are not owned.
    reach = own.groupBy("shopper_id").agg((F.count("*") + offers).alias("reach"))
    found = (own.withColumnRenamed("product_id", "because_of").join(reach, "shopper_id").join(partners, "because_of")
             .where(F.col("place") <= F.col("reach")).join(own.select("shopper_id", "product_id"), ["shopper_id", "product_id"],
                                                           "left_anti"))
    reason = F.min(F.struct((-F.col("confidence")).alias("order"), "because_of", "confidence", "bought_on")).alias("r")
    best = found.groupBy("shopper_id", "product_id").agg(reason).select("shopper_id", "product_id", "r.*")
    position = F.row_number().over(Window.partitionBy("shopper_id").orderBy("order", "product_id"))
    return best.withColumn("position", position).where(F.col("position") <= offers).select(
        "shopper_id", "position", "product_id", "because_of", "confidence",
        F.date_add("bought_on", delay_days).alias("offer_on"))


# Touches that don't happen on the site.
NOT_VISITS = ("email_open", "email_bounce", "unsubscribe", "spam_complaint")


def sessions(touches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a visitor's touches with one session id, split wherever over ``gap_minutes`` lie between two.

    A session's channel is that of its first touch. Touches are partitioned once: copies of a touch share its session.
    """
    keys = ["visitor_id", "session_id"]
    t = (touches.where((F.col("visitor_id") != KIOSK_ID) & ~norm_label("event_type").isin(*NOT_VISITS))
         .select("touch_id", *keys, "occurred_at", norm_label("event_type").alias("event_type"),
                 norm_label("channel", "unknown").alias("channel"))
         .repartition(*keys).dropDuplicates([*keys, "touch_id"]))
    in_order = Window.partitionBy(*keys).orderBy("occurred_at", "touch_id")
    starts = _us("occurred_at") - _us(F.lag("occurred_at").over(in_order)) > gap_minutes * 60 * 10**6
    t = t.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int"))
    t = t.withColumn("visit", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return t.groupBy(*keys, "visit").agg(
        F.min("occurred_at").alias("started_at"), F.min_by("channel", F.struct("occurred_at", "touch_id")).alias("channel"),
        ((F.max(_us("occurred_at")) - F.min(_us("occurred_at"))) / 1e6).alias("seconds"),
        F.count("*").alias("touches"), F.count_if(F.col("event_type").isin("page_view", "product_view")).alias("pageviews"),
        F.max(F.col("event_type") == "purchase").alias("purchase"))


def traffic_report(touches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions, users, page views, duration, bounces and conversions per month and channel, with the change in sessions
    on the month before and the same month last year (null where the channel had none)."""
    visits = sessions(touches, gap_minutes).withColumn("month", F.trunc(F.col("started_at").cast("date"), "month"))
    # Counting a visitor once per month and channel before the sums keeps every task's share small.
    per_user = visits.groupBy("month", "channel", "visitor_id").agg(
        F.count("*").alias("sessions"), F.sum("pageviews").alias("pageviews"), F.sum("seconds").alias("seconds"),
        F.count_if((F.col("touches") == 1) & ~F.col("purchase")).alias("bounces"), F.count_if("purchase").alias("conversions"))
    g = per_user.groupBy("month", "channel").agg(
        F.count("*").alias("users"), *(F.sum(c).alias(c) for c in ("sessions", "pageviews", "seconds", "bounces", "conversions")))
    months = Window.partitionBy("channel").orderBy(F.year("month") * 12 + F.month("month"))

    def change(months_ago: int) -> Column:
        return rel_change(F.col("sessions"), F.max("sessions").over(months.rangeBetween(-months_ago, -months_ago)))

    return g.select(
        "month", "channel", "sessions", "users", "pageviews", (F.col("seconds") / F.col("sessions")).alias("mean_seconds"),
        (F.col("bounces") / F.col("sessions")).alias("bounce_rate"), "conversions",
        (F.col("conversions") / F.col("sessions")).alias("conversion_rate"),
        change(1).alias("sessions_mom"), change(12).alias("sessions_yoy"))


def marketplace_health(purchases: DataFrame, lines: DataFrame, stock: DataFrame, take_rate: float = 0.14,
                       sold_within: int = 30) -> DataFrame:
    """Per month: GMV, platform revenue at ``take_rate``, active sellers (stores) and buyers, their ratio, liquidity and the
    repeat-buyer share.

    Liquidity is the share of listings, products that a store had in stock at the start of the month, that sold within
    ``sold_within`` days.
    """
    p = completed_purchases(purchases).filter(F.col("store_id").isNotNull()).withColumn(
        "month", F.trunc(F.col("ordered_at").cast("date"), "month"))
    listed = stock.where(F.col("on_hand") > 0).select(
        F.trunc("snapshot_on", "month").alias("month"), "store_id", "product_id").distinct()
    early = purchases.where((norm_label("status") == "completed")
                            & (F.dayofmonth(F.col("ordered_at").cast("date")) <= sold_within)).select(
        "order_id", "store_id", F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"))
    sold = (lines.where(F.col("quantity") > 0).select("order_id", "product_id").join(early, "order_id")
            .select("month", "store_id", "product_id").distinct().withColumn("sold", F.lit(1)))
    liquid = listed.join(sold, ["month", "store_id", "product_id"], "left").groupBy("month").agg(
        (F.count("sold") / F.count("*")).alias("liquidity"))
    per_buyer = p.groupBy("month", "shopper_id").agg(F.count(F.lit(1)).alias("n"))
    buyers = per_buyer.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"),
                                            F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    g = p.groupBy("month").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("gmv"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("store_id").alias("sellers"))
    j = g.join(buyers, "month").join(liquid, "month", "left")
    return j.select(
        "month", "gmv", (F.col("gmv") * F.lit(take_rate)).cast("decimal(24,2)").alias("platform_revenue"),
        F.lit(take_rate).alias("take_rate"), F.col("orders").cast("bigint"), F.col("sellers").cast("bigint"),
        F.col("buyers").cast("bigint"), (F.col("sellers") / F.col("buyers")).alias("seller_buyer_ratio"),
        "liquidity",
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_buyer_share"))


def win_loss(purchases: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Win rate, cycle length and factor frequencies of orders treated as deals.

    A deal is an order: 'completed' is won; 'cancelled' and 'refunded' are lost;
    'pending' is open and left out. Cycle length is the hours from order to
    ingestion. Factors are the sales channel and, when ``lines`` are given,
    whether a promotion code was used. One row per (month, factor, value).
    """
    p = purchases.dropDuplicates(["order_id"]).withColumn("status", norm_label("status")) \
        .filter(F.col("status").isin("completed", "cancelled", "refunded"))
    p = p.withColumn("won", F.col("status") == "completed")
    if lines is not None:
        promo = lines.filter(F.col("promo_code").isNotNull()).select("order_id").distinct() \
            .withColumn("promo", F.lit("yes"))
        p = p.join(promo, "order_id", "left").withColumn("promo", F.coalesce("promo", F.lit("no")))
    factors = [F.struct(F.lit("channel").alias("factor"), norm_label("channel", "unknown").alias("value"))]
    if lines is not None:
        factors.append(F.struct(F.lit("promo_code").alias("factor"), F.col("promo").alias("value")))
    x = p.select(F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"), "won",
                 ((_us("ingested_at") - _us("ordered_at")) / 3.6e9).alias("cycle_hours"),
                 F.explode(F.array(*factors)).alias("f"))
    return x.groupBy("month", "f.factor", "f.value").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"), F.count_if("won").cast("bigint").alias("won"),
        (F.count_if("won") / F.count(F.lit(1))).alias("win_rate"),
        F.avg("cycle_hours").alias("avg_cycle_hours"))


def seed_audiences(purchases: DataFrame, shoppers: DataFrame, touches: DataFrame, minimum: int = 100,
                   top_share: float = 0.25) -> DataFrame:
    """Lookalike seed audiences: top quarter by value, buyers, repeat buyers, engaged subscribers.

    Returns one row per (audience, shopper) plus the audience size and whether
    it reaches ``minimum`` members.
    """
    checkpoint_root(purchases.sparkSession)
    spend = completed_purchases(purchases).groupBy("shopper_id").agg(
        F.sum("total_amount").alias("value"), F.count(F.lit(1)).alias("orders")).checkpoint()
    cut = discrete_percentiles(spend, "value", [1 - top_share])[0]
    engaged = touches.filter(norm_label("event_type").isin("email_open", "email_click")).select(
        F.col("visitor_id").alias("shopper_id")).distinct()
    subscribers = shoppers.filter(F.col("marketing_opt_in")).select("shopper_id").join(engaged, "shopper_id", "left_semi")
    parts = [
        spend.filter(F.col("value") >= F.lit(cut)).select("shopper_id", F.lit("top_value").alias("audience")),
        spend.select("shopper_id", F.lit("buyers").alias("audience")),
        spend.filter(F.col("orders") >= 2).select("shopper_id", F.lit("repeat_buyers").alias("audience")),
        subscribers.select("shopper_id", F.lit("engaged_subscribers").alias("audience")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Four counts, joined back: a window would gather each audience in one task.
    sizes = out.groupBy("audience").agg(F.count("*").alias("audience_size"))
    return (out.join(F.broadcast(sizes), "audience").select("shopper_id", "audience", "audience_size")
            .withColumn("meets_minimum", F.col("audience_size") >= minimum))


# Points for each kind of touch, and tags from the highest score down.
LEAD_POINTS = {"opens": ("email_open", 5), "clicks": ("email_click", 10), "product_views": ("product_view", 25)}
LEAD_TAGS = (("hot_lead", 80), ("engaged", 50))
NOT_LEADS = ("purchase", "unsubscribe")


def lead_scores(touches: DataFrame, points: dict[str, tuple[str, int]] | None = None,
                tags: Sequence[tuple[str, int]] = LEAD_TAGS, excluded: Sequence[str] = NOT_LEADS) -> DataFrame:
    """Score visitors by their touches and tag those above a score, leaving out whoever ever bought or unsubscribed.

    ``points`` maps a column of the result to an event type and its points.
    """
    points = points or LEAD_POINTS
    kind = F.col("event_type")
    t = (touches.where(F.col("visitor_id") != KIOSK_ID).select("visitor_id", "touch_id", norm_label("event_type").alias("event_type"))
         .where(kind.isin(*excluded, *(event for event, _ in points.values())))
         # Copies of a touch belong to one visitor, so one shuffle serves both steps.
         .repartition("visitor_id").dropDuplicates(["visitor_id", "touch_id"]))
    found = t.groupBy("visitor_id").agg(*(F.count_if(kind == event).alias(name) for name, (event, _) in points.items()),
                                        F.max(kind.isin(*excluded)).alias("_out")).where("not _out").drop("_out")
    found = found.withColumn("score", sum(F.col(name) * worth for name, (_, worth) in points.items()))
    tag = F.lit(None).cast("string")
    for name, low in reversed(tags):
        tag = F.when(F.col("score") > low, name).otherwise(tag)
    return found.withColumn("tag", tag)


def trust_flags(purchases: DataFrame, lines: DataFrame, products: DataFrame, high_factor: float = 3.0,
                new_seller_days: int = 14, new_seller_sales: int = 5) -> DataFrame:
    """Orders with an amount over ``high_factor`` x the mean of their main category, and all orders of a seller's
    (store's) first ``new_seller_days`` days if they are more than ``new_seller_sales``."""
    p = completed_purchases(purchases).filter(F.col("store_id").isNotNull())
    cat = lines.join(products.select("product_id", "category"), "product_id").groupBy("order_id").agg(
        F.max_by("category", F.col("quantity") * F.col("unit_price")).alias("category"))
    x = p.join(cat, "order_id", "left").withColumn("category", F.coalesce("category", F.lit("unknown")))
    means = x.groupBy("category").agg(F.avg("total_amount").alias("cat_mean"))
    first = x.groupBy("store_id").agg(F.min("ordered_at").alias("first_sale"))
    is_early = F.col("ordered_at") < F.col("first_sale") + F.expr(f"INTERVAL {new_seller_days} DAYS")
    early = x.join(first, "store_id").filter(is_early) \
        .groupBy("store_id", "first_sale").agg(F.count(F.lit(1)).alias("early_sales"))
    j = x.join(means, "category").join(early, "store_id", "left")
    flags = F.array(
        F.when(F.col("total_amount") > F.col("cat_mean") * high_factor, F.lit("high_amount")),
        F.when(is_early & (F.col("early_sales") > new_seller_sales), F.lit("fast_new_seller")))
    return j.select("order_id", "store_id", "category", "total_amount",
                    F.filter(flags, lambda f: f.isNotNull()).alias("flags")).filter(F.size("flags") > 0)


def social_performance(posts: DataFrame, by: str = "account") -> DataFrame:
    """Engagement rate ((likes + comments) / followers), posts per week, longest gap and content mix.

    ``posts`` holds (account, posted_at, likes, comments, followers, content_type).
    """
    w = Window.partitionBy(by).orderBy("posted_at")
    gap = (_us("posted_at") - _us(F.lag("posted_at").over(w))) / float(DAY_US)
    x = posts.withColumn("gap_days", gap)
    g = x.groupBy(by).agg(
        F.avg((F.col("likes") + F.col("comments")) / F.col("followers")).alias("engagement_rate"),
        (F.count(F.lit(1)) / F.greatest(F.lit(1.0), (F.max(_us("posted_at")) - F.min(_us("posted_at"))) /
                                         float(7 * DAY_US))).alias("posts_per_week"),
        F.max("gap_days").alias("longest_gap_days"))
    mix = posts.groupBy(by, "content_type").agg(F.count(F.lit(1)).alias("n"))
    mix = mix.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(by)))
    return g.join(mix.select(by, "content_type", "share"), by)


def pipeline_summary(deals: DataFrame, as_of: dt.date, follow_up_days: int = 7) -> DataFrame:
    """Count and share of deals per stage, open deals, and follow-ups due (no touch in ``follow_up_days``).

    ``deals`` holds (deal_id, stage, last_contact, closed).
    """
    total = F.sum("deals").over(Window.partitionBy(F.lit(1)))
    g = deals.groupBy("stage").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(~F.col("closed")).alias("open"),
        F.count_if(~F.col("closed") & (F.datediff(F.lit(as_of), F.col("last_contact")) >= follow_up_days))
        .alias("follow_ups_due"))
    return g.withColumn("share", F.col("deals") / total)

