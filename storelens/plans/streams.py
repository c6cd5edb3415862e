"""Runnable streaming jobs: each streams one table's files from a data folder to completion.

Output and progress go to fresh folders under the session's checkpoint root;
the returned DataFrame reads the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import scratch_path
from storelens.sources.tables import read_table, table_path
from storelens.streaming import alerts, feed_sync


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The files of ``table``, which may be one file or a folder of many. Only a pattern can stand for either in a stream."""
    return feed_sync.feed_stream(spark, table_path(data_dir, f"[{table[0]}]{table[1:]}"), "*")


def sync_store_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the landed feed into the fact table, resumable from saved progress."""
    out, ckpt = scratch_path(spark, "feed_sync"), scratch_path(spark, "feed_sync_progress")
    feed_sync.start_sync(_stream(spark, data_dir, "report_rows"), out, ckpt).awaitTermination()
    return feed_sync.read_facts(spark, out)


def sentiment_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly alert when the negative share of survey comments exceeds 30%."""
    out, ckpt = scratch_path(spark, "sentiment"), scratch_path(spark, "sentiment_progress")
    alerts.start_sentiment_alerts(_stream(spark, data_dir, "survey_responses"), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def inactivity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on 14-day activity gaps, failed payments and cancellation views."""
    out, ckpt = scratch_path(spark, "inactivity"), scratch_path(spark, "inactivity_progress")
    alerts.start_inactivity_alerts(_stream(spark, data_dir, "touches"), out, ckpt).awaitTermination()
    return spark.read.parquet(f"{out}/alerts").select("visitor_id", "kind", "at")


def chargeback_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with three or more chargebacks (refunded orders) within 90 days."""
    out, ckpt = scratch_path(spark, "chargebacks"), scratch_path(spark, "chargebacks_progress")
    alerts.start_chargeback_alerts(_stream(spark, data_dir, "purchases"), out, ckpt).awaitTermination()
    found = spark.read.parquet(f"{out}/alerts").where("store_id is not null")
    return found.select("store_id", "window_start", "window_end", "chargebacks")


def health_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly health-score alerts (crossing 70 or 40, or moving 20 points) for subscribed shoppers."""
    subs = read_table(spark, data_dir, "subscription_events", ["sub_event_id", "shopper_id", "event_type", "effective_at"])
    out, ckpt = scratch_path(spark, "health"), scratch_path(spark, "health_progress")
    alerts.start_health_alerts(_stream(spark, data_dir, "touches"), subs, out, ckpt).awaitTermination()
    return alerts.due_health_alerts(spark, out)
