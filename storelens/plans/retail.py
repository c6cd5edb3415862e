"""Runnable retail jobs: each reads the feed and the store list from a data folder.

The fact table is derived from the landed feed (``report_rows``) by the feed
loader; dashboard sections then run over the open-store facts. The anchor day
is resolved once per job, so every later date bound is a literal, and a section
loads only the days it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.periods import ReportPeriods, months_earlier, report_periods
from storelens.operators import retail, review
from storelens.session import checkpoint_root, scratch_path
from storelens.sources import feed
from storelens.sources.tables import read_table
from storelens.sources.versions import read_version, replace_where


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_rows",
                      ["delivery_id", "account_id", "landed_at", "requested_from", "requested_to", "fields"])


# What the dashboard reads of a fact.
COLUMNS = ["store_id", "store_name", "store_type", "tier", "day", "visits", "walk_ins", "pass_by_traffic",
           "net_sales_transactions", "net_sales_amount", "net_sales_items", "interaction_rate", "greeting_rate"]

Windows = list[tuple[dt.date, dt.date]]


def dashboard_inputs(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                     days: Callable[[ReportPeriods], Windows] | None = None):
    """(all facts, open-store facts, report periods) for the dashboard sections.

    ``days`` names the days that a section reads, as windows around the anchor day; no others are loaded. Without it the facts
    hold all days.
    """
    checkpoint_root(spark)
    rows = feed_rows(spark, data_dir)
    # The anchor day and the facts both need the rejected deliveries: a short list, but found by a pass over the whole feed.
    rejected = feed.rejected_deliveries(feed.parse_feed(rows)).checkpoint()
    periods = report_periods(as_of or feed.last_loaded_day(rows, rejected))
    # Sections read their facts several times, so these are materialised once in the shared checkpoint folder.
    parsed = feed.parse_feed(feed.rows_of_days(rows, days(periods)) if days else rows)
    facts = feed.facts_from_rows(feed.applicable_rows(parsed, rejected)).select(*COLUMNS).checkpoint()
    stores = read_table(spark, data_dir, "store_master", ["store_name", "closed_on"])
    return facts, retail.open_store_facts(facts, stores), periods


def this_week(periods: ReportPeriods) -> Windows:
    return [(periods.cw_start, periods.anchor)]


def two_weeks(periods: ReportPeriods) -> Windows:
    return [(periods.lw_start, periods.anchor)]


def this_year(periods: ReportPeriods) -> Windows:
    return [(periods.year_start, periods.anchor)]


def last_days(count: int) -> Callable[[ReportPeriods], Windows]:
    """The ``count`` days ending at the anchor."""
    return lambda periods: [(periods.anchor - dt.timedelta(days=count - 1), periods.anchor)]


def last_year(days: Callable[[ReportPeriods], Windows]) -> Callable[[ReportPeriods], Windows]:
    """The same dates a year earlier."""
    return lambda periods: [periods.shifted(window) for window in days(periods)]


def and_last_year(days: Callable[[ReportPeriods], Windows]) -> Callable[[ReportPeriods], Windows]:
    """The days and the same dates a year earlier."""
    return lambda periods: days(periods) + last_year(days)(periods)


def _section(fn, days: Callable[[ReportPeriods], Windows], /, **kw):
    def job(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
        _, facts, periods = dashboard_inputs(spark, data_dir, as_of, days)
        return fn(facts, periods, **kw)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


period_kpis = _section(retail.period_kpis, and_last_year(lambda periods: [*periods.windows().values()]))
kpis_by_type = _section(retail.kpis_by_type, and_last_year(this_week))
daily_trend = _section(retail.daily_trend, last_days(30), days=30)
daily_trend_last_year = _section(retail.daily_trend_last_year, last_year(last_days(30)), days=30)
store_rankings = _section(retail.store_rankings, and_last_year(this_week))
weekly_trend = _section(retail.weekly_trend, last_days(85), days=85)
revenue_drivers = _section(retail.revenue_drivers, two_weeks)
weekly_summary = _section(retail.weekly_summary, two_weeks)
peer_benchmarks = _section(retail.peer_benchmarks, this_week)
top_performers = _section(retail.top_performers, this_week)
weak_stores = _section(retail.weak_stores, this_week)
uplift_focus = _section(retail.uplift_focus, this_week)
red_flags = _section(retail.red_flags, and_last_year(this_week))
to_date_mix = _section(retail.to_date_mix, this_year)
revenue_causes = _section(retail.revenue_causes, and_last_year(this_week))


def _goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_goals", ["store_id", "week_start", "goal", "forecast"])


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_actions", ["store_id", "week_start", "issue", "target"])


def goal_scoreboard(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Weekly store results against goal, forecast and last year, banded Star to Critical."""
    _, facts, periods = dashboard_inputs(spark, data_dir, as_of, and_last_year(this_week))
    return retail.goal_scoreboard(facts, periods, _goals(spark, data_dir))


def action_progress(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Last week's store actions, rated Done, Improving, No change or Worse by this week's results."""
    _, facts, periods = dashboard_inputs(spark, data_dir, as_of)
    return retail.action_progress(facts, periods, review.last_actions(facts, periods, _actions(spark, data_dir), None))


def weekly_review(spark: SparkSession, data_dir: str, history: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Hold the weekly store review and return next week's actions with their targets.

    The folder ``history`` keeps four tables that grow by a week with each review: ``weeks`` (the chain's totals and causes),
    ``stores`` (bands, causes, flags and explanations), ``ratings`` (of last week's actions) and ``actions`` (for next week,
    which the next review rates). Reviewing a week again replaces it. By default each run starts a history of its own.
    """
    history = history or scratch_path(spark, "weekly_review")
    _, facts, periods = dashboard_inputs(spark, data_dir, as_of)
    board = retail.goal_scoreboard(facts, periods, _goals(spark, data_dir))
    last = review.last_actions(facts, periods, _actions(spark, data_dir), read_version(spark, f"{history}/actions"))
    week = F.lit(periods.cw_start)
    parts = {
        "weeks": review.chain_week(facts, periods, board), "stores": review.store_week(facts, periods, board),
        "ratings": retail.action_progress(facts, periods, last), "actions": review.next_actions(facts, periods)}
    for name, rows in parts.items():
        stored = replace_where(rows.withColumn("week_start", week), f"{history}/{name}", F.col("week_start") == week)
    return stored.where(F.col("week_start") == week).select(parts["actions"].columns)


def report_metadata(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Date span of all facts, open store count and the report period bounds."""
    facts, open_facts, periods = dashboard_inputs(spark, data_dir, as_of)
    return retail.report_metadata(facts, open_facts, periods)


def dashboard_document(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every dashboard section as one nested JSON document; return it as a one-row DataFrame.

    All sections read one copy of the facts instead of loading the feed per section.
    """
    doc = retail.dashboard_document(*dashboard_inputs(spark, data_dir))
    target = out_path or scratch_path(spark, "dashboard")
    doc.coalesce(1).write.mode("overwrite").text(target)
    return spark.read.text(target).withColumnRenamed("value", "document")


def revenue_trend(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Per store type, statistics of the last complete months' revenue and a one-month projection."""
    from storelens.operators.finance import revenue_trend as trend

    _, facts, periods = dashboard_inputs(
        spark, data_dir, days=lambda p: [(months_earlier(p.month_start, months), p.month_start)])
    monthly = (facts.filter(F.col("day") < F.lit(periods.month_start))
               .groupBy("store_type", F.trunc("day", "month").alias("month"))
               .agg(F.sum(F.coalesce("net_sales_amount", F.lit(0.0))).alias("revenue")))
    return trend(monthly, "store_type", periods.month_start, months)

