"""Runnable survey jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import surveys as S
from storelens.sources.tables import read_table

RESPONSE_COLS = ["response_id", "shopper_id", "store_id", "survey", "question", "score", "touchpoint", "invited_at",
                 "submitted_at", "comment"]


def _responses(spark, d):
    return read_table(spark, d, "survey_responses", RESPONSE_COLS)


def nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score by month and touchpoint with band and change on the prior month."""
    return S.nps(_responses(spark, data_dir))


def csat(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Share scoring 4 or 5 by month and touchpoint, against a target."""
    return S.csat(_responses(spark, data_dir), target)


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey: response rate, mean, median and score distribution."""
    return S.survey_summary(_responses(spark, data_dir))


def cross_tab(spark: SparkSession, data_dir: str, survey: str = "csat") -> DataFrame:
    """Counts and shares of each score by shopper segment for one survey."""
    return S.cross_tab(_responses(spark, data_dir), read_table(spark, data_dir, "shoppers", ["shopper_id", "segment"]),
                       survey)


def tag_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment and up to two themes per survey comment from the default lexicon."""
    return S.tag_feedback(_responses(spark, data_dir))


def pre_post_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each respondent's score from first to last answer, and the share who improved."""
    return S.pre_post_change(_responses(spark, data_dir))


def theme_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme by sentiment counts per month with trend and new negative themes."""
    r = _responses(spark, data_dir)
    return S.theme_matrix(S.tag_feedback(r), r)
