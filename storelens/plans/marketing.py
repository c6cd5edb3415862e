"""Runnable marketing, attribution, experiment and sales jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import marketing as M
from storelens.plans.customers import PURCHASE_COLS
from storelens.sources.tables import read_table

TOUCH_COLS = ["touch_id", "visitor_id", "occurred_at", "event_type", "channel", "campaign", "value", "duration_ms"]


def _touches(spark, d):
    return read_table(spark, d, "touches", TOUCH_COLS)


def _purchases(spark, d):
    return read_table(spark, d, "purchases", PURCHASE_COLS + ["ingested_at"])


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors reaching product view, add to cart, checkout start and purchase in strict time order."""
    return M.funnel(_touches(spark, data_dir))


def attribution_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, time-decay and position credit of purchases to channels touched in the prior 30 days."""
    return M.attribute(_touches(spark, data_dir))


def single_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch and last-touch credit of purchases to channels within 30 days."""
    return M.single_touch(_touches(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered channel paths leading to a purchase, and assisted conversions per channel."""
    return M.conversion_paths(_touches(spark, data_dir))


def ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and month: spend, ROAS, CPA, click rates and change on the prior month."""
    return M.ad_performance(read_table(spark, data_dir, "ad_stats"))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per test variant, lift, two-proportion z-test and sample adequacy."""
    return M.experiment_readout(_touches(spark, data_dir))


def subscriber_hygiene(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Engagement class of shoppers with an email, and addresses to suppress."""
    return M.subscriber_hygiene(read_table(spark, data_dir, "shoppers", ["shopper_id", "email"]),
                                _touches(spark, data_dir), _purchases(spark, data_dir), as_of)


def email_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign email open, click, bounce, complaint and unsubscribe rates against limits."""
    return M.email_health(_touches(spark, data_dir))


def retargeting_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retargeting audiences by recent behaviour, excluding recent buyers."""
    return M.retargeting_tiers(_touches(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Products bought together, with support, confidence and lift."""
    return M.product_pairs(read_table(spark, data_dir, "purchase_lines", ["order_id", "product_id", "quantity"]),
                           read_table(spark, data_dir, "purchases", ["order_id", "status"]), min_count)


def marketplace_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV, take rate, liquidity, seller-buyer ratio and repeat buyers per month (stores as sellers)."""
    return M.marketplace_health(_purchases(spark, data_dir),
                                read_table(spark, data_dir, "purchase_lines", ["order_id", "product_id", "quantity"]),
                                read_table(spark, data_dir, "stock_snapshots", ["store_id", "product_id", "snapshot_on",
                                                                                "on_hand"]))


def win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate, cycle length and factors of orders treated as deals."""
    return M.win_loss(_purchases(spark, data_dir),
                      read_table(spark, data_dir, "purchase_lines", ["order_id", "promo_code"]))


def seed_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookalike seed audiences with size checks."""
    return M.seed_audiences(_purchases(spark, data_dir),
                            read_table(spark, data_dir, "shoppers", ["shopper_id", "marketing_opt_in"]),
                            _touches(spark, data_dir))


def trust_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders far above their category mean, and fast sales by new sellers (stores)."""
    return M.trust_flags(_purchases(spark, data_dir),
                         read_table(spark, data_dir, "purchase_lines", ["order_id", "product_id", "quantity",
                                                                        "unit_price"]),
                         read_table(spark, data_dir, "product_catalog", ["product_id", "category"]))


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly web traffic per channel against the month before and the same month last year."""
    return M.traffic_report(read_table(spark, data_dir, "touches", ["touch_id", "visitor_id", "session_id", "occurred_at",
                                                                    "event_type", "channel"]))


def lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who haven't bought yet, scored by their email and product page activity."""
    return M.lead_scores(read_table(spark, data_dir, "touches", ["touch_id", "visitor_id", "event_type"]))


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three products to offer each shopper next."""
    return M.cross_sell_offers(read_table(spark, data_dir, "purchase_lines", ["order_id", "product_id", "quantity"]),
                               _purchases(spark, data_dir))
