"""Runnable jobs over submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import forms as form_checks
from storelens.session import checkpoint_root, scratch_path
from storelens.sources.tables import read_table


def validate_values(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check all submitted answers; returns those with a failure.

    ``out`` receives the answers of faultless submissions as ``accepted`` and all other submissions, whole, as ``rejected``.
    """
    checkpoint_root(spark)
    out = out or scratch_path(spark, "answers")
    answers = form_checks.checked_answers(read_table(spark, data_dir, "forms", ["form_id", "fields", "answers"])).checkpoint()
    accepted, rejected = form_checks.by_acceptance(answers)
    accepted.write.parquet(f"{out}/accepted")
    rejected.write.parquet(f"{out}/rejected")
    return answers.where("failure is not null").select("answer_id", "submission_id", "failure")
