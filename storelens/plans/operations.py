"""Runnable inventory and operations jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import operations as O
from storelens.plans.finance import _lines, _purchases
from storelens.plans.retail import dashboard_inputs, this_week
from storelens.sources.tables import read_table


def reorder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and product: reorder point from recent daily sales and a stock status band."""
    return O.reorder_status(read_table(spark, data_dir, "stock_snapshots"), _lines(spark, data_dir),
                            _purchases(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by revenue into A, B and C classes."""
    return O.abc_classes(_lines(spark, data_dir), _purchases(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str, seasonal_factor: float = 1.0) -> DataFrame:
    """Per product and month: three-month mean forecast times a seasonal factor, and large misses."""
    return O.demand_forecast(_lines(spark, data_dir), _purchases(spark, data_dir), seasonal_factor)


def seasonal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next season's order per product from last season's units, growth and buffer."""
    return O.seasonal_orders(_lines(spark, data_dir), _purchases(spark, data_dir))


# Chain targets for the store scorecard: (metric, target, higher is better).
STORE_TARGETS = [("conversion", 0.25, True), ("basket_value", 1_000_000.0, True),
                 ("units_per_transaction", 1.6, True), ("capture_rate", 0.15, True)]


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-to-date chain KPIs against targets: On Track, At Risk or Off Track."""
    _, week, _ = dashboard_inputs(spark, data_dir, days=this_week)
    targets = spark.createDataFrame(STORE_TARGETS, "metric string, target double, higher_is_better boolean")
    return O.kpi_scorecard(O.store_kpi_values(week), targets)


def benchmark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's week-to-date KPIs against the median and top quartile of its store type."""
    from storelens.operators.retail import store_kpis

    _, week, _ = dashboard_inputs(spark, data_dir, days=this_week)
    per = store_kpis(week, ["store_name", "store_type"])
    return O.benchmark_gaps(per, "store_name", "store_type", ["cr", "atv", "upt", "revenue"])


def fulfillment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel: order volume, time to record, error and complaint rates."""
    return O.fulfillment_metrics(_purchases(spark, data_dir))


def support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: self-service rate, tickets and the searches that most often end in a ticket."""
    return O.support_metrics(read_table(spark, data_dir, "touches",
                                        ["touch_id", "visitor_id", "occurred_at", "event_type", "page_url"]))
