"""Runnable finance jobs over a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import finance as FN
from storelens.plans.customers import PURCHASE_COLS
from storelens.plans.retail import revenue_trend as _revenue_trend
from storelens.sources.tables import read_table

LINE_COLS = ["order_id", "line_no", "product_id", "quantity", "unit_price", "discount_pct", "tax_rate", "promo_code",
             "bundle_code"]


def _ledger(spark, d):
    return read_table(spark, d, "ledger_entries", ["entry_id", "store_id", "posted_on", "kind", "category", "amount",
                                                   "tags"])


def _purchases(spark, d):
    return read_table(spark, d, "purchases", PURCHASE_COLS + ["ingested_at"])


def _lines(spark, d):
    return read_table(spark, d, "purchase_lines", LINE_COLS)


def _products(spark, d):
    return read_table(spark, d, "product_catalog", ["product_id", "category", "unit_cost", "list_price"])


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit and loss per store and for the chain."""
    return FN.profit_and_loss(_ledger(spark, data_dir))


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals per category and month, with recurring spend and deductibility."""
    return FN.expense_summary(_ledger(spark, data_dir))


def cash_position(spark: SparkSession, data_dir: str, opening: float = 0.0) -> DataFrame:
    """Monthly cash per store: opening, net flow, closing, burn, low cash and runway."""
    return FN.cash_position(_ledger(spark, data_dir), opening)


revenue_trend = _revenue_trend


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's discount, tax and total recomputed from its lines and compared with the header."""
    return FN.invoice_totals(_lines(spark, data_dir), read_table(spark, data_dir, "purchases",
                                                                 ["order_id", "total_amount"]))


def product_margins(spark: SparkSession, data_dir: str, fixed_cost: float = 0.0) -> DataFrame:
    """Per product: units, revenue, cost, margin, contribution and break-even units."""
    return FN.product_margins(_lines(spark, data_dir), _purchases(spark, data_dir), _products(spark, data_dir),
                              fixed_cost)


def promotion_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by discount level and bundle, and extra volume needed to offset each discount."""
    return FN.promotion_margins(_lines(spark, data_dir), _purchases(spark, data_dir), _products(spark, data_dir))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger revenue entries matched one to one with completed order totals."""
    return FN.reconcile(_ledger(spark, data_dir), _purchases(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual expense against budget per category and month with yellow and red bands."""
    return FN.budget_variance(_ledger(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid order balances by days overdue with late fees."""
    return FN.receivables_aging(_purchases(spark, data_dir))


def commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered monthly commissions per store with ramped quotas and clawbacks."""
    return FN.commissions(_purchases(spark, data_dir))


def fee_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace fees and payouts per store and month."""
    return FN.fee_settlement(_purchases(spark, data_dir))


def classify_by_keyword(spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str, str]] = FN.TAX_RULES) -> DataFrame:
    """Tax category and deductibility of each expense, by the first keyword that its category holds."""
    return FN.classify_expenses(_ledger(spark, data_dir), rules)
