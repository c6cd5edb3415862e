"""The weekly store review: what the week brought, how last week's actions did, and what to do next week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import ReportPeriods
from storelens.functions.text import norm_label
from storelens.operators import retail
from storelens.operators.retail import STORE_KEY


def last_actions(facts: DataFrame, periods: ReportPeriods, actions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(store_name, issue, target) of the actions issued a week ago: those noted by hand and those of a stored review.

    ``actions`` holds store_id, week_start, issue and target. Actions without an issue can't be rated and are left out.
    """
    noted = (actions.where(F.col("week_start") == F.lit(periods.lw_start))
             .join(retail.store_names(facts), "store_id")
             .select("store_name", norm_label("issue").alias("issue"), "target").where("issue is not null"))
    if stored is None:
        return noted
    return noted.union(stored.where(F.col("week_start") == F.lit(periods.lw_start)).select("store_name", "issue", "target"))


def chain_week(facts: DataFrame, periods: ReportPeriods, board: DataFrame) -> DataFrame:
    """One row: the chain's revenue against goal, forecast and last year, and what caused the change on last year.

    Goals and forecasts are compared with the revenue of the stores that have one.
    """
    def against(plan: str) -> F.Column:
        return (F.sum(F.when(F.col(plan) > 0, F.coalesce("revenue", F.lit(0.0)))) / F.sum(F.when(F.col(plan) > 0, F.col(plan)))
                - 1).alias(f"vs_{plan}")

    totals = board.agg(F.sum("revenue").alias("revenue"), F.sum("goal").alias("goal"), F.sum("forecast").alias("forecast"),
                       against("goal"), against("forecast"))
    chain = facts.withColumn("chain", F.lit(1))
    causes = retail.revenue_causes(chain, periods, ["chain"]).drop("chain")
    return retail.single_row(totals, causes)


def store_week(facts: DataFrame, periods: ReportPeriods, board: DataFrame) -> DataFrame:
    """One row per store: its band against the goal, the causes of its change, its red flags, and, for the top and bottom
    five, what explains their place."""
    flags = retail.red_flags(facts, periods).groupBy("store_name").agg(F.array_sort(F.collect_set("flag")).alias("red_flags"))
    top = retail.top_performers(facts, periods).groupBy("store_name").agg(F.min("rank").alias("top"),
                                                                         F.min_by("reasons", "rank").alias("strengths"))
    weak = retail.weak_stores(facts, periods).groupBy("store_name").agg(F.min("position").alias("bottom"),
                                                                       F.min_by("issues", "position").alias("issues"))
    found = board
    for part in (retail.revenue_causes(facts, periods), flags, top, weak):
        found = found.join(part, "store_name", "left")
    return found


def next_actions(facts: DataFrame, periods: ReportPeriods, interaction_target: float = 0.5) -> DataFrame:
    """One action per issue of each weak store: where its measure stands and what it should reach next week.

    Conversion and basket measures aim at the targets of the store type, interaction at ``interaction_target``.
    """
    issues = retail.weak_stores(facts, periods).select(*STORE_KEY, F.explode("issues").alias("issue"))
    ranks = retail.store_rankings(facts, periods).where("year_offset = 0").drop("year_offset")
    targets = retail.peer_benchmarks(facts, periods).select(F.col("store_type").alias("_type"), "cr_target", "atv_target",
                                                            "upt_target")
    ranks = ranks.select(*(F.col(c).alias(f"_{c}") if c in STORE_KEY else F.col(c) for c in ranks.columns))
    same = [issues[c].eqNullSafe(ranks[f"_{c}"]) for c in STORE_KEY]
    rows = issues.join(ranks, same).drop(*(f"_{c}" for c in STORE_KEY))
    rows = rows.join(F.broadcast(targets), rows["store_type"].eqNullSafe(targets["_type"]), "left")
    issue = F.col("issue")
    target = F.when(issue == "interaction", F.lit(interaction_target))
    for code in ("cr", "atv", "upt"):
        target = target.when(issue == code, F.col(f"{code}_target"))
    return rows.select(F.lit(periods.cw_start).alias("week_start"), *STORE_KEY, "issue",
                       retail.issue_measure(issue).alias("current"), target.alias("target"))
