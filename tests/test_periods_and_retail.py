"""Report periods and dashboard rules on small hand-built facts (store names are made up for the test)."""

from __future__ import annotations

import datetime as dt

from storelens.functions.periods import ReportPeriods, year_earlier

FACT_SCHEMA = ("store_name string, store_type string, tier string, day date, visits int, walk_ins int, "
               "pass_by_traffic int, net_sales_transactions int, net_sales_amount double, net_sales_items int, "
               "interaction_rate double, greeting_rate double")


def test_year_earlier_clamps_leap_day():
    assert year_earlier(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert year_earlier(dt.date(2024, 1, 15)) == dt.date(2023, 1, 15)


def test_periods_on_a_monday_anchor():
    p = ReportPeriods(dt.date(2024, 12, 23))
    assert p.cw_start == dt.date(2024, 12, 23)
    assert (p.lw_start, p.lw_end) == (dt.date(2024, 12, 16), dt.date(2024, 12, 22))
    assert p.month_start == dt.date(2024, 12, 1) and p.quarter_start == dt.date(2024, 10, 1)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)
