"""Column helpers shared by the operators."""

from storelens.functions.metrics import ratio, ratio_of_sums, rel_change, safe_div
from storelens.functions.periods import ReportPeriods, report_periods, year_earlier
from storelens.functions.text import norm_label

__all__ = [
    "ReportPeriods",
    "norm_label",
    "ratio",
    "ratio_of_sums",
    "rel_change",
    "report_periods",
    "safe_div",
    "year_earlier",
]
