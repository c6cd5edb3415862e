"""Survey analytics: NPS, CSAT, response summaries, cross tabs, comment tagging, pre/post change.

Valid scores are 0-10 for NPS and 1-5 for the other surveys; out-of-range or
missing scores are ignored. A response counts once it has ``submitted_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import lower_median

# NPS bands by lower bound, first match from the top.
NPS_BANDS = [("world_class", 70), ("excellent", 50), ("great", 30), ("good", 0)]

# Default comment lexicon: (term, polarity). Terms in English, Vietnamese, Spanish and Chinese.
POLARITY_TERMS = [
    ("great", 1), ("love", 1), ("good", 1), ("fast", 1), ("friendly", 1), ("helpful", 1), ("clean", 1),
    ("recommend", 1), ("excellent", 1), ("nice", 1), ("bueno", 1), ("rápido", 1), ("nhanh", 1), ("tốt", 1),
    ("hài", 1), ("khuyên", 1), ("很好", 1),
    ("slow", -1), ("rude", -1), ("bad", -1), ("hate", -1), ("broken", -1), ("late", -1), ("never", -1),
    ("wait", -1), ("queue", -1), ("malo", -1), ("espera", -1), ("chậm", -1), ("tệ", -1), ("太慢", -1),
]
# Default comment lexicon: (term, theme).
THEME_TERMS = [
    ("staff", "staff"), ("friendly", "staff"), ("rude", "staff"), ("helpful", "staff"), ("nhân", "staff"),
    ("viên", "staff"), ("员工", "staff"),
    ("fast", "speed"), ("slow", "speed"), ("wait", "speed"), ("queue", "speed"), ("late", "speed"),
    ("rápido", "speed"), ("espera", "speed"), ("nhanh", "speed"), ("chậm", "speed"), ("太慢", "speed"),
    ("price", "price"), ("precio", "price"), ("giá", "price"), ("价格", "price"), ("refund", "price"),
    ("glasses", "product"), ("lens", "product"), ("frame", "product"), ("quality", "product"),
    ("broken", "product"), ("kính", "product"), ("tròng", "product"), ("gọng", "product"),
    ("store", "store"), ("clean", "store"), ("tienda", "store"), ("cửa", "store"), ("hàng", "store"), ("店", "store"),
    ("delivery", "delivery"), ("checkout", "checkout"), ("fitting", "fitting"),
]


def valid_responses(responses: DataFrame, survey: str | None = None) -> DataFrame:
    """Submitted responses with an in-range score, optionally of one survey."""
    r = responses.filter(F.col("submitted_at").isNotNull() & F.col("score").isNotNull())
    r = r.filter(F.when(F.col("survey") == "nps", F.col("score").between(0, 10))
                 .otherwise(F.col("score").between(1, 5)))
    return r.filter(F.col("survey") == survey) if survey else r


def _month() -> Column:
    return F.trunc(F.col("submitted_at").cast("date"), "month")


def _with_prior_month(df: DataFrame, key: str, value: str) -> Column:
    """``value`` minus the same key's value in the previous calendar month (null when that month is absent)."""
    w = Window.partitionBy(key).orderBy("month")
    return F.when(F.lag("month").over(w) == F.add_months(F.col("month"), -1), F.col(value) - F.lag(value).over(w))


def nps(responses: DataFrame) -> DataFrame:
    """Net promoter score per month and touchpoint, its band, and the change on the prior month."""
    r = valid_responses(responses, "nps")
    g = r.groupBy(_month().alias("month"), "touchpoint").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("score") >= 9).alias("pro"),
        F.count_if(F.col("score") <= 6).alias("det"))
    g = g.withColumn("nps", 100.0 * (F.col("pro") - F.col("det")) / F.col("responses"))
    band = F.lit("poor")
    for name, low in reversed(NPS_BANDS):
        band = F.when(F.col("nps") >= low, F.lit(name)).otherwise(band)
    return g.select("month", "touchpoint", F.col("responses").cast("bigint"), "nps", band.alias("band"),
                    _with_prior_month(g, "touchpoint", "nps").alias("change"))


def csat(responses: DataFrame, target: float = 0.8) -> DataFrame:
    """Share of CSAT answers scoring 4 or 5 per month and touchpoint, against ``target``."""
    g = valid_responses(responses, "csat").groupBy(_month().alias("month"), "touchpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        (F.count_if(F.col("score") >= 4) / F.count(F.lit(1))).alias("csat"))
    return g.withColumn("below_target", F.col("csat") < target)


def survey_summary(responses: DataFrame, low_rate: float = 0.2) -> DataFrame:
    """Per survey: invited, responded, response rate (flag below 20%), mean, lower median and distribution."""
    base = responses.groupBy("survey").agg(
        F.count(F.lit(1)).cast("bigint").alias("invited"),
        F.count("submitted_at").cast("bigint").alias("responded"))
    v = valid_responses(responses)
    stats = v.groupBy("survey").agg(F.avg("score").alias("mean"), lower_median("score").cast("int").alias("median"))
    dist = v.groupBy("survey", "score").agg(F.count(F.lit(1)).alias("n")).groupBy("survey").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("score"), F.col("n"))))).alias("distribution"))
    j = base.join(stats, "survey", "left").join(dist, "survey", "left")
    rate = F.col("responded") / F.col("invited")
    return j.select("survey", "invited", "responded", rate.alias("rate"), (rate < low_rate).alias("low_response"),
                    "mean", "median", "distribution")


def cross_tab(responses: DataFrame, shoppers: DataFrame, survey: str = "csat", small: int = 30) -> DataFrame:
    """Counts and shares of each score by shopper segment for one survey; flag segments under ``small``."""
    r = valid_responses(responses, survey).join(
        shoppers.select("shopper_id", "segment"), "shopper_id", "left")
    seg = F.coalesce(F.col("segment"), F.lit("unknown"))
    g = r.groupBy(seg.alias("segment"), "score").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy("segment"))
    return g.select("segment", "score", "count", (F.col("count") / total).alias("share"),
                    (total < small).alias("small_group"))


def lexicon_frames(spark: SparkSession, polarity: Sequence[tuple[str, int]] = POLARITY_TERMS,
                   themes: Sequence[tuple[str, str]] = THEME_TERMS) -> tuple[DataFrame, DataFrame]:
    """The polarity and theme lexicons as small DataFrames (terms lower-cased)."""
    pol = spark.createDataFrame([(t.lower(), int(p)) for t, p in polarity], "term string, polarity int")
    thm = spark.createDataFrame([(t.lower(), th) for t, th in themes], "term string, theme string")
    return pol, thm


def comment_tokens(comment: Column) -> Column:
    """Lower-cased comment split on non-letters (Unicode-aware), empty pieces dropped."""
    return F.filter(F.split(F.lower(comment), r"[^\p{L}]+"), lambda t: t != "")


def comment_score(comment: Column, polarity: Sequence[tuple[str, int]] = POLARITY_TERMS) -> Column:
    """Sum of term polarities over a comment's tokens, as a per-row expression (no join, no state).

    The lexicon becomes a literal map, so the same rule runs in batch and in streaming queries.
    """
    lex = F.create_map(*[x for t, p in polarity for x in (F.lit(t.lower()), F.lit(int(p)))])
    return F.aggregate(F.transform(comment_tokens(comment), lambda t: F.coalesce(F.try_element_at(lex, t), F.lit(0))),
                       F.lit(0), lambda a, b: a + b)


def sentiment_of(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def tag_feedback(responses: DataFrame, polarity: DataFrame | None = None, themes: DataFrame | None = None,
                 max_themes: int = 2) -> DataFrame:
    """Sentiment and up to two themes per non-empty comment from a term lexicon.

    Comments are lower-cased and split on non-letters (Unicode-aware); each
    token matches a term exactly. The lexicons are small and broadcast.
    """
    if polarity is None or themes is None:
        polarity, themes = lexicon_frames(responses.sparkSession)
    c = responses.filter(F.col("comment").isNotNull() & (F.length(F.trim("comment")) > 0)).select(
        "response_id", F.lower(F.col("comment")).alias("text"))
    tokens = c.select("response_id", F.explode(F.split("text", r"[^\p{L}]+")).alias("term")).filter(
        F.col("term") != "")
    pol = tokens.join(F.broadcast(polarity), "term").groupBy("response_id").agg(
        F.sum("polarity").cast("int").alias("score"))
    th = tokens.join(F.broadcast(themes), "term").groupBy("response_id", "theme").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("response_id").orderBy(F.col("n").desc(), "theme")
    top = th.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= max_themes).groupBy("response_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "theme"))), lambda s: s["theme"]).alias("themes"))
    j = c.select("response_id").join(pol, "response_id", "left").join(top, "response_id", "left")
    score = F.coalesce("score", F.lit(0))
    sentiment = F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    return j.select("response_id", score.alias("score"), sentiment.alias("sentiment"),
                    F.coalesce("themes", F.array().cast("array<string>")).alias("themes"))


def pre_post_change(responses: DataFrame) -> DataFrame:
    """Per survey: respondents with 2+ answers, mean change from first to last answer, share who improved."""
    r = valid_responses(responses).filter(F.col("shopper_id").isNotNull())
    order = F.struct("submitted_at", "response_id")
    per = r.groupBy("survey", "shopper_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("score", order).alias("first"), F.max_by("score", order).alias("last"))
    per = per.filter(F.col("n") >= 2)
    return per.groupBy("survey").agg(
        F.count(F.lit(1)).cast("bigint").alias("respondents"),
        F.avg(F.col("last") - F.col("first")).alias("mean_change"),
        (F.count_if(F.col("last") > F.col("first")) / F.count(F.lit(1))).alias("improved_share"))


def theme_matrix(tagged: DataFrame, responses: DataFrame, impact: DataFrame | None = None) -> DataFrame:
    """Theme by sentiment counts per month, net sentiment, month-on-month trend and new negative themes.

    ``impact`` may hold (theme, impact, effort) for priority = impact x frequency / effort.
    """
    t = tagged.join(responses.select("response_id", "submitted_at"), "response_id") \
        .select(_month().alias("month"), "sentiment", F.explode("themes").alias("theme"))
    g = t.groupBy("month", "theme").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))
    g = g.withColumn("net", F.col("positive") - F.col("negative"))
    g = g.withColumn("trend", _with_prior_month(g, "theme", "mentions"))
    first_neg = F.min(F.when(F.col("negative") > 0, F.col("month"))).over(Window.partitionBy("theme"))
    g = g.withColumn("new_negative", F.col("month") == first_neg)
    if impact is not None:
        g = g.join(F.broadcast(impact), "theme", "left").withColumn(
            "priority", F.col("impact") * F.col("mentions") / F.col("effort"))
    return g
