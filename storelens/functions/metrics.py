"""Null- and zero-safe arithmetic on Columns.

Spark runs with ANSI semantics, where dividing by zero raises; these helpers
state the fallback explicitly instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio(num: Column, den: Column, default=0.0) -> Column:
    """``num / den`` when ``den > 0``, else ``default`` (a KPI ratio of two sums)."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(
        F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    )


def ratio_of_sums(num: str | Column, den: str | Column, default=0.0) -> Column:
    """``sum(num) / sum(den)`` when ``sum(den) > 0``, else ``default`` (an aggregate)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return ratio(F.sum(n), F.sum(d), default)


def rel_change(now: Column, prior: Column) -> Column:
    """``(now - prior) / prior``; null when ``prior`` is null or 0."""
    return F.when(prior != 0, (now.cast("double") - prior.cast("double")) / prior.cast("double"))


def percentile_disc(column: str, q: float) -> Column:
    """Exact discrete percentile of a named column: its ceil(q N)-th smallest value."""
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{column}`)")


def lower_median(column: str) -> Column:
    """The lower middle value of a named column (exact)."""
    return percentile_disc(column, 0.5)
