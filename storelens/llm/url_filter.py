"""Judge URLs by host and path rules, with each rule filed under its rarest token.

A rule ``example.net/en/`` fits the host, all its subdomains, and paths that start with ``/en/``; of the rules that fit a
URL the longest wins. Every rule is filed under the one of its tokens (host labels and whole path segments) that is rarest
in the URLs at hand. A URL's tokens fetch the rules filed under them, and only those run their regular expressions.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    scheme = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def tokens(host: Column, path: Column, whole_path: bool = True) -> Column:
    """Host labels and path segments. What ends a rule's path may be cut short and is left out."""
    segments = F.split(path, "/")
    last = F.size(segments) - (1 if whole_path else 2)
    segments = F.when(last > 0, F.slice(segments, F.lit(2), F.greatest(last, F.lit(0)))).otherwise(F.array())
    labels = F.filter(F.split(host, r"\."), lambda t: t != "")
    return F.array_distinct(F.concat(F.transform(labels, lambda t: F.concat(t, F.lit("."))),
                                     F.transform(segments, lambda t: F.concat(F.lit("/"), t))))


def filed_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """(token, rule, verdict, pattern) for each row of ``rules`` (rule, verdict), under its rarest token."""
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    quoted = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule", F.lit(r"\E"))
    rules = rules.withColumn("pattern", quoted).withColumn("token", F.explode(tokens(host, path, whole_path=False)))
    seen = url_tokens.join(rules.select("token").distinct(), "token").groupBy("token").count()
    return (rules.join(seen, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
            .select(F.col("rarest.token").alias("token"), "rule", "verdict", "pattern"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (url, ...) with host, path, the ``rule`` that decides (or null) and its ``verdict``, or ``otherwise``."""
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    addresses = pages.select("host", "path").where("host <> ''").distinct()
    by_token = addresses.withColumn("token", F.explode(tokens(F.col("host"), F.col("path"))))
    fitting = (by_token.join(filed_rules(rules, by_token.select("token")), "token")
               .where(F.expr("concat(host, path) rlike pattern"))
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")))
    return (pages.join(fitting, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}).drop("best"))
