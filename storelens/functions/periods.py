"""Report periods anchored on the latest day of data.

The anchor is resolved once, as a one-row aggregate, so the period bounds that
follow are literals: filters on them reach the Parquet scan and prune
``day`` partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def year_earlier(d: dt.date) -> dt.date:
    """The same calendar date a year earlier; 29 February becomes 28 February."""
    if d.month == 2 and d.day == 29:
        return dt.date(d.year - 1, 2, 28)
    return d.replace(year=d.year - 1)


def months_earlier(d: dt.date, n: int) -> dt.date:
    """``d`` moved back ``n`` calendar months, clamping the day to the month's end."""
    y, m = divmod(d.year * 12 + (d.month - 1) - n, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


@dataclass(frozen=True)
class ReportPeriods:
    """Day, week-to-date, prior week and month-to-date windows around ``anchor``."""

    anchor: dt.date

    @property
    def cw_start(self) -> dt.date:
        return self.anchor - dt.timedelta(days=self.anchor.weekday())

    @property
    def lw_start(self) -> dt.date:
        return self.cw_start - dt.timedelta(days=7)

    @property
    def lw_end(self) -> dt.date:
        return self.cw_start - dt.timedelta(days=1)

    @property
    def month_start(self) -> dt.date:
        return self.anchor.replace(day=1)

    @property
    def quarter_start(self) -> dt.date:
        return dt.date(self.anchor.year, 3 * ((self.anchor.month - 1) // 3) + 1, 1)

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.anchor.year, 1, 1)

    @property
    def anchor_ly(self) -> dt.date:
        return year_earlier(self.anchor)

    def windows(self) -> dict[str, tuple[dt.date, dt.date]]:
        """Named current-year windows, both ends inclusive."""
        return {
            "day": (self.anchor, self.anchor),
            "week": (self.cw_start, self.anchor),
            "month": (self.month_start, self.anchor),
        }

    def shifted(self, window: tuple[dt.date, dt.date]) -> tuple[dt.date, dt.date]:
        """A window's same calendar dates a year earlier."""
        return year_earlier(window[0]), year_earlier(window[1])


def latest_day(facts: DataFrame, column: str = "day") -> dt.date | None:
    """The greatest value of a date column (a one-row action)."""
    return facts.agg(F.max(column).alias("a")).first()["a"]


def report_periods(anchor: dt.date | None) -> ReportPeriods:
    """Periods anchored at the latest day of data; an error when there is none."""
    if anchor is None:
        raise ValueError("no facts to anchor the report periods on")
    return ReportPeriods(anchor)
