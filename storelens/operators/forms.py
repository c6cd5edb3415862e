"""Submitted form answers, checked against the definitions of their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields whose values must be among their options.
WITH_OPTIONS = ("checkbox", "radio_group", "choice")


def checked_answers(forms: DataFrame) -> DataFrame:
    """Every answer of ``forms`` (form_id, fields, answers) with ``failure``: the first thing wrong with it, or null.

    unknown_field: its form has no such field. wrong_page: the field is on another page. invalid_value: the field takes only
    its options, and the value is none of them; values compare exactly. Nothing entered is never invalid. Of several fields
    with one id the first counts.
    """
    answers = forms.select("form_id", "fields", F.explode("answers").alias("a"))
    same = F.filter("fields", lambda f: f["field_id"] == F.col("a.field_id"))
    answers = answers.select("form_id", "a.*", F.try_element_at(same, F.lit(1)).alias("field"))
    offered = F.coalesce(F.array_contains("field.options", F.col("value")), F.lit(False))
    failure = (F.when(F.col("field").isNull(), "unknown_field")
               .when(~F.col("page_number").eqNullSafe(F.col("field.page_number")), "wrong_page")
               .when(F.col("field.field_type").isin(*WITH_OPTIONS) & F.col("value").isNotNull() & ~offered, "invalid_value"))
    return answers.withColumn("failure", failure).drop("field")


def by_acceptance(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The answers of accepted submissions, and those of submissions with any failure, whole."""
    failed = answers.where("failure is not null").select(F.col("submission_id").alias("_failed")).distinct()
    same = answers["submission_id"].eqNullSafe(failed["_failed"])
    return answers.join(failed, same, "left_anti").drop("failure"), answers.join(failed, same, "left_semi")
