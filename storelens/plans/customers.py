"""Runnable customer, subscription and loyalty jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import customers as C
from storelens.session import scratch_path
from storelens.sources.tables import evolve, read_table
from storelens.sources.versions import publish

PURCHASE_COLS = ["order_id", "shopper_id", "store_id", "channel", "ordered_at", "status", "total_amount"]
EVENT_COLS = ["sub_event_id", "shopper_id", "plan", "event_type", "effective_at", "mrr", "reason", "offer_accepted"]


def _purchases(spark, d):
    return read_table(spark, d, "purchases", PURCHASE_COLS)


def _events(spark, d):
    return read_table(spark, d, "subscription_events", EVENT_COLS)


def _touches(spark, d):
    return read_table(spark, d, "touches", ["touch_id", "visitor_id", "occurred_at", "event_type"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly first-purchase cohort buying again in each of the next six months."""
    return C.cohort_retention(_purchases(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per first-purchase month cohort by months since the first purchase."""
    return C.cohort_revenue(_purchases(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and spend scores per shopper and a named segment."""
    return C.rfm(_purchases(spark, data_dir), as_of)


def usage_segments(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Visitors classed daily, weekly, occasional or inactive, with lapse tiers."""
    return C.usage_segments(_touches(spark, data_dir), as_of)


def lifetime_value(spark: SparkSession, data_dir: str, margin: float = 1.0) -> DataFrame:
    """Historical customer value per shopper segment."""
    return C.lifetime_value(_purchases(spark, data_dir),
                            read_table(spark, data_dir, "shoppers", ["shopper_id", "segment"]), margin)


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition channel and month: CAC, LTV to CAC band and payback months."""
    return C.unit_economics(
        read_table(spark, data_dir, "shoppers", ["shopper_id", "signed_up_at", "acquisition_channel"]),
        read_table(spark, data_dir, "ad_stats", ["stat_day", "channel", "spend"]),
        _purchases(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue with new, reactivation, expansion, contraction and churned amounts."""
    return C.mrr_movements(_events(spark, data_dir)).drop("churned_customers")


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer churn, revenue churn, net and gross revenue retention."""
    return C.retention_rates(C.mrr_movements(_events(spark, data_dir)))


def churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancellations by tenure band, by reason and after failed payments."""
    return C.churn_breakdown(_events(spark, data_dir))


def churn_signals(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per subscribed shopper, the churn warning signals active at a date."""
    return C.churn_signals(_events(spark, data_dir), _touches(spark, data_dir), as_of)


def health_score(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer health 0-100 with zones and revenue at risk."""
    responses = read_table(spark, data_dir, "survey_responses",
                           ["response_id", "shopper_id", "survey", "score", "submitted_at"])
    return C.health_score(_events(spark, data_dir), _touches(spark, data_dir), responses, as_of)


def activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new sign-ups reaching a first purchase within 7 days, and returning within 7 days."""
    return C.activation(read_table(spark, data_dir, "shoppers", ["shopper_id", "signed_up_at"]),
                        _touches(spark, data_dir))


def loyalty_balances(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Loyalty points per shopper with expiry after 12 idle months, and tier."""
    return C.loyalty_balances(_purchases(spark, data_dir), as_of)


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shopper records that look like the same person."""
    return C.duplicate_contacts(read_table(spark, data_dir, "shoppers", ["shopper_id", "email", "full_name"]))


def account_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home store, shoppers tiered A/B/C by spend rank."""
    return C.account_tiers(read_table(spark, data_dir, "shoppers", ["shopper_id", "home_store_id"]),
                           _purchases(spark, data_dir))


def cancellation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation requests saved by an offer, ranked reasons and reactivations."""
    return C.cancellation_outcomes(_events(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Size, revenue share, mean value and trend of each customer segment."""
    return C.segment_summary(_purchases(spark, data_dir), as_of)


def segment_migration(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How many shoppers moved from each customer segment to each other one within 90 days."""
    return C.segment_migration(_purchases(spark, data_dir), as_of)


def relation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shopper, how many stores they bought at and which."""
    return C.relation_summary(read_table(spark, data_dir, "shoppers", ["shopper_id"]), _purchases(spark, data_dir),
                              read_table(spark, data_dir, "store_master", ["store_id", "store_name"]))


def public_shoppers(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the next version of the shopper table, without contact details and with every column described."""
    df = evolve(read_table(spark, data_dir, "shoppers"), drop=["email", "full_name", "phone"],
                rename={"acquisition_channel": "first_channel"}, add={"loyalty_tier": "string"},
                comments={"shopper_id": "Identifier; 1 stands for unidentified visitors in stores",
                          "signed_up_at": "Local time of registration", "home_store_id": "Store of registration",
                          "segment": "retail, vip, staff or wholesale", "first_channel": "Channel that brought the shopper",
                          "marketing_opt_in": "Whether marketing may be sent", "loyalty_tier": "Tier of the loyalty programme"})
    return publish(df, table or scratch_path(spark, "shoppers"), "Registered shoppers, without contact details")
