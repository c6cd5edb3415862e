"""Alert streams over survey comments, touches and orders.

The results must match the same rule applied to the whole table, late rows
included, so no watermark drops data: aggregates keep state per (bounded)
time bucket, and per-visitor rules are recomputed for the visitors a batch
touches from the stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.customers import KIOSK_ID, health_parts
from storelens.operators.surveys import comment_score
from storelens.sources.tables import read_if_exists
from storelens.streaming.sinks import finish_overwrite, overwrite_partitions

BUCKETS = 64


def weekly_sentiment(responses: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per Monday week of submission: tagged comments, negative ones, share, alert (batch or stream)."""
    c = responses.filter(F.col("submitted_at").isNotNull() & F.col("comment").isNotNull() &
                         (F.length(F.trim("comment")) > 0))
    g = c.groupBy(F.to_date(F.date_trunc("week", "submitted_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(comment_score(F.col("comment")) < 0).alias("negative"))
    return g.select("week_start", F.col("comments").cast("bigint"), F.col("negative").cast("bigint"),
                    (F.col("negative") / F.col("comments")).alias("share"),
                    (F.col("negative") / F.col("comments") > threshold).alias("alert"))


def start_sentiment_alerts(responses: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Weekly negative-share alerts; the complete (small, one row per week) result is rewritten each batch."""
    agg = weekly_sentiment(responses)

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    return agg.writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def inactivity_rule(events: DataFrame, gap_days: int = 14) -> DataFrame:
    """Alerts for a set of visitors' events: each gap over ``gap_days`` between consecutive events
    ('inactive' at the earlier event + gap_days), and each failed payment or cancellation view."""
    e = events.dropDuplicates(["touch_id"])
    w = Window.partitionBy("visitor_id").orderBy("occurred_at", "touch_id")
    nxt = F.lead("occurred_at").over(w)
    gaps = e.withColumn("next", nxt).filter(
        F.col("next") > F.col("occurred_at") + F.expr(f"INTERVAL {gap_days} DAYS")).select(
        "visitor_id", F.lit("inactive").alias("kind"),
        (F.col("occurred_at") + F.expr(f"INTERVAL {gap_days} DAYS")).alias("at"))
    kind = F.lower(F.trim("event_type"))
    instant = e.filter(kind.isin("payment_failed", "cancel_view")).select(
        "visitor_id", kind.alias("kind"), F.col("occurred_at").alias("at"))
    return gaps.unionByName(instant).distinct()


def _bucket(c: str) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")


def apply_touch_batch(batch: DataFrame, batch_id: int, out_dir: str, gap_days: int = 14) -> None:
    """Store the batch's new events and recompute alerts of the visitor buckets it touched."""
    spark = batch.sparkSession
    b = batch.filter(F.col("visitor_id") != KIOSK_ID).select(
        "touch_id", "visitor_id", "occurred_at", "event_type").dropDuplicates(["touch_id"]) \
        .withColumn("bucket", _bucket("visitor_id")).cache()
    buckets = [r[0] for r in b.select("bucket").distinct().collect()]
    if buckets:
        stored = read_if_exists(spark, f"{out_dir}/events")
        new = b if stored is None else b.join(
            stored.filter(F.col("bucket").isin(buckets)).select("touch_id"), "touch_id", "left_anti")
        new.write.mode("append").partitionBy("bucket").parquet(f"{out_dir}/events")
        events = spark.read.parquet(f"{out_dir}/events").filter(F.col("bucket").isin(buckets))
        alerts = inactivity_rule(events, gap_days).withColumn("bucket", _bucket("visitor_id"))
        overwrite_partitions(alerts, f"{out_dir}/alerts", f"{out_dir}/alerts_staging", "bucket")
    b.unpersist()


def start_inactivity_alerts(touches: DataFrame, out_dir: str, checkpoint_dir: str, gap_days: int = 14
                            ) -> StreamingQuery:
    return touches.writeStream.foreachBatch(lambda df, bid: apply_touch_batch(df, bid, out_dir, gap_days)) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _recompute(new: DataFrame, row_id: list[str], key: str, out_dir: str, rule) -> None:
    """Add the rows of ``new`` that aren't stored yet, and renew the alerts of the buckets of ``key`` that they fall in.

    A batch that is replayed adds nothing and writes the same alerts again.
    """
    spark = new.sparkSession
    new = new.dropDuplicates(row_id).withColumn("bucket", _bucket(key)).cache()
    buckets = [r[0] for r in new.select("bucket").distinct().collect()]
    if buckets:
        finish_overwrite(spark, f"{out_dir}/alerts", f"{out_dir}/alerts_staging")
        stored = read_if_exists(spark, f"{out_dir}/events")
        if stored is not None:
            known = stored.where(F.col("bucket").isin(buckets)).select(*(F.col(c).alias(f"_{c}") for c in row_id))
            new = new.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in row_id], "left_anti")
        new.write.mode("append").partitionBy("bucket").parquet(f"{out_dir}/events")
        events = spark.read.parquet(f"{out_dir}/events").where(F.col("bucket").isin(buckets))
        # Buckets without an alert keep an empty row, so that alerts that no longer hold go.
        alerts = rule(events).withColumn("bucket", _bucket(key))
        kept = spark.createDataFrame([(b,) for b in buckets], "bucket int").join(alerts, "bucket", "left")
        overwrite_partitions(kept, f"{out_dir}/alerts", f"{out_dir}/alerts_staging", "bucket")
    new.unpersist()


def chargeback_rule(refunds: DataFrame, minimum: int = 3, days: int = 90) -> DataFrame:
    """One alert for each refund that is at least the ``minimum``-th of its store within ``days`` days, both ends included.

    ``chargebacks`` counts the store's refunds in the ``days`` days up to it. ``refunds`` holds each order once.
    """
    at = F.unix_micros(F.col("ordered_at").cast("timestamp"))
    in_order = Window.partitionBy("store_id").orderBy("ordered_at", "order_id")
    recent = Window.partitionBy("store_id").orderBy(at).rangeBetween(-days * 86400 * 10**6, 0)
    found = refunds.withColumns({"first_at": F.lag("ordered_at", minimum - 1).over(in_order),
                                 "chargebacks": F.count("*").over(recent)})
    return found.where(F.col("ordered_at") <= F.col("first_at") + F.expr(f"INTERVAL {days} DAYS")).select(
        "store_id", F.col("first_at").alias("window_start"), F.col("ordered_at").alias("window_end"), "chargebacks")


def start_chargeback_alerts(purchases: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Chargeback alerts per store. Only refunded orders are kept, a small part of all; copies and late rows change nothing."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        refunds = batch.where((F.lower(F.trim("status")) == "refunded") & F.col("store_id").isNotNull())
        _recompute(refunds.select("order_id", "store_id", "ordered_at"), ["order_id"], "store_id", out_dir, chargeback_rule)

    return purchases.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()


# Days after which nothing that happened moves a health score any more.
SETTLED_DAYS = 91


def _sunday(day: F.Column) -> F.Column:
    """The Sunday that ends the week of ``day``."""
    return F.date_add(day, (7 - F.dayofweek(day) + 1) % 7)


def _weeks_after(day: F.Column, days: int) -> F.Column:
    """The Sundays from ``day`` on at which it still lies within the last ``days`` days."""
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(days // 7)), lambda k: F.date_add(_sunday(day), k * 7)),
                    lambda w: F.datediff(w, day) < days)


def weekly_health(activity: DataFrame, events: DataFrame) -> DataFrame:
    """(visitor_id, week_end, score): the health score of each subscriber at the end of each week.

    ``activity`` holds visitor_id, day, and kind ('active', 'support_ticket' or 'cancel_view'); ``events`` the subscription
    history. The parts are those of the customer health score, with satisfaction as unknown. Weeks run from the first
    subscription event to the cancellation, or until the score has settled after the visitor's last activity.
    """
    kind = F.lower(F.trim("event_type"))
    events = events.select(F.col("shopper_id").alias("visitor_id"), F.col("effective_at").cast("date").alias("day"),
                           kind.alias("kind"), "effective_at", "sub_event_id")
    spans = events.groupBy("visitor_id").agg(
        F.min("day").alias("since"), F.max_by(F.struct("kind", "day"), F.struct("effective_at", "sub_event_id")).alias("last"))
    seen = activity.groupBy("visitor_id").agg(F.max("day").alias("seen"))
    settled = F.date_add(F.greatest("seen", "last.day"), SETTLED_DAYS)
    spans = spans.join(seen, "visitor_id").withColumn(
        "until", F.when(F.col("last.kind") == "cancel", F.col("last.day")).otherwise(settled))
    weeks = spans.select("visitor_id", "since", F.explode(F.sequence(_sunday(F.col("since")), _sunday(F.col("until")),
                                                                     F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    counted = (activity.select("visitor_id", "kind", F.explode(_weeks_after(F.col("day"), 30)).alias("week_end"))
               .union(events.where(F.col("kind").isin("payment_failed", "downgrade"))
                      .select("visitor_id", "kind", F.explode(_weeks_after(F.col("day"), 90)).alias("week_end")))
               .groupBy("visitor_id", "week_end").pivot("kind", ["active", "support_ticket", "cancel_view", "payment_failed",
                                                                 "downgrade"]).count())
    found = weeks.join(counted, ["visitor_id", "week_end"], "left").fillna(0)
    score = health_parts(F.col("active"), F.datediff("week_end", "since"), F.col("payment_failed"), F.col("downgrade"),
                         F.lit(None).cast("double"), F.col("support_ticket"), F.col("cancel_view"))["score"]
    return found.select("visitor_id", "week_end", score.alias("score"))


def health_rule(weekly: DataFrame, bands=(70, 40), jump: float = 20.0) -> DataFrame:
    """Alerts when a visitor's weekly score crosses a band edge, either way, or moves by ``jump`` points or more."""
    before = F.lag("score").over(Window.partitionBy("visitor_id").orderBy("week_end"))
    now, prev = F.col("score"), F.col("prev")
    kinds = [F.when((prev >= b) & (now < b), f"below_{b}").when((prev < b) & (now >= b), f"above_{b}") for b in bands]
    kinds.append(F.when(now - prev <= -jump, "drop").when(now - prev >= jump, "rise"))
    return weekly.withColumn("prev", before).select("visitor_id", "week_end", "prev", "score",
                                                    F.explode(F.array_compact(F.array(*kinds))).alias("kind"))


def start_health_alerts(touches: DataFrame, events: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Health alerts for subscribers. Of all touches only the active days, support tickets and cancellation views are kept.

    A visitor's silence lowers the score without any new row, so its alerts are written ahead; see ``due_health_alerts``.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        kind = F.lower(F.trim("event_type"))
        notable = kind.isin("support_ticket", "cancel_view")
        rows = F.array(F.struct(F.lit("active").alias("kind"), F.lit(None).cast("long").alias("touch_id")),
                       F.when(notable, F.struct(kind.alias("kind"), "touch_id")))
        new = (batch.where(F.col("visitor_id") != KIOSK_ID)
               .join(events.select(F.col("shopper_id").alias("visitor_id")).distinct(), "visitor_id", "left_semi")
               .select("visitor_id", F.col("occurred_at").cast("date").alias("day"), F.explode(F.array_compact(rows)).alias("r"))
               .select("visitor_id", "day", "r.*"))
        _recompute(new, ["visitor_id", "day", "kind", "touch_id"], "visitor_id", out_dir,
                   lambda activity: health_rule(weekly_health(activity, events)))

    return touches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()


def due_health_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The health alerts up to the last week in which anybody was active."""
    latest = spark.read.parquet(f"{out_dir}/events").agg(F.max("day")).first()[0]
    alerts = spark.read.parquet(f"{out_dir}/alerts").where("visitor_id is not null")
    return alerts.where(F.col("week_end") <= _sunday(F.lit(latest))).select("visitor_id", "week_end", "prev", "score", "kind")
