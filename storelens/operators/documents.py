"""Document operators: byte-bounded chunking, timed phrases, span clamping and form-box checks.

Text work runs per row inside the JVM with higher-order functions (``split``,
``aggregate``, ``posexplode``); whole texts are processed, never prefixes.
Box checks pair boxes only within one (document, page) and on overlapping
vertical bands, so a large page never pairs every box with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def clauses(text: Column) -> Column:
    """The text split at (Unicode) white space following . ! ? ; : or ,"""
    return F.split(text, r"(?U)(?<=[.!?;:,])\s+")


def chunk_by_bytes(docs: DataFrame, max_bytes: int = 3000, id_col: str = "doc_id", text_col: str = "text"
                   ) -> DataFrame:
    """Greedy packing of clauses into chunks of at most ``max_bytes`` UTF-8 bytes, joined by one space.

    A clause longer than the limit forms a chunk of its own. Law: the chunks
    joined by spaces give the clauses in order.
    """
    d = docs.filter(F.col(text_col).isNotNull() & (F.col(text_col) != "")).select(
        id_col, clauses(F.col(text_col)).alias("cl"))
    init = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("cur"),
                    F.lit(0).alias("n"))

    def step(acc: Column, c: Column) -> Column:
        b = F.octet_length(c)
        fits = acc["cur"].isNotNull() & (acc["n"] + 1 + b <= max_bytes)
        return F.when(acc["cur"].isNull(), F.struct(acc["done"].alias("done"), c.alias("cur"), b.alias("n"))) \
            .when(fits, F.struct(acc["done"].alias("done"), F.concat(acc["cur"], F.lit(" "), c).alias("cur"),
                                 (acc["n"] + 1 + b).alias("n"))) \
            .otherwise(F.struct(F.concat(acc["done"], F.array(acc["cur"])).alias("done"), c.alias("cur"),
                                b.alias("n")))

    packed = F.aggregate("cl", init, step, lambda acc: F.concat(acc["done"], F.array(acc["cur"])))
    return d.select(id_col, F.posexplode(packed).alias("chunk_no", "chunk")).select(
        id_col, F.col("chunk_no").cast("int"), "chunk", F.octet_length("chunk").cast("int").alias("bytes"))


def timed_phrases(docs: DataFrame, duration: Column | None = None, words_per_second: float = 2.5,
                  max_words: int = 9, split_every: int = 8, min_seconds: float = 1.2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split scripts into phrases and time them by character share of the total duration.

    Clauses of up to ``max_words`` words stay whole; longer ones split every
    ``split_every`` words. Each phrase lasts its share of characters times the
    duration (at least ``min_seconds``) and starts at the share of the characters before it.
    Without a ``duration`` column the script is timed at ``words_per_second``.
    """
    d = docs.filter(F.col(text_col).isNotNull() & (F.trim(F.col(text_col)) != ""))
    given = duration if duration is not None else F.lit(None).cast("double")
    d = d.select(id_col, given.alias("duration"), F.posexplode(clauses(F.trim(F.col(text_col)))).alias("ci", "clause"))
    d = d.withColumn("words", F.split(F.trim("clause"), r"(?U)\s+"))
    n = F.size("words")
    groups = F.when(n <= max_words, F.array(F.col("words"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.floor((n - 1) / split_every)),
                    lambda k: F.slice(F.col("words"), k * split_every + 1, split_every)))
    p = d.select(id_col, "duration", "ci", F.posexplode(groups).alias("pi", "w")).select(
        id_col, "duration", "ci", "pi", F.size("w").alias("n"), F.array_join("w", " ").alias("phrase"))
    p = p.withColumn("chars", F.length("phrase"))
    per_doc = Window.partitionBy(id_col)
    ordered = per_doc.orderBy("ci", "pi")
    # Word counts add up over the phrases, so the whole text is never split again.
    p = p.withColumn("duration", F.coalesce("duration", F.sum("n").over(per_doc) / F.lit(words_per_second)))
    p = p.withColumn("all_chars", F.sum("chars").over(per_doc))
    share = F.col("chars") / F.col("all_chars")
    p = p.withColumn("length", F.greatest(F.lit(min_seconds), share * F.col("duration")))
    p = p.withColumn("phrase_no", F.row_number().over(ordered) - 1)
    before = F.coalesce(F.sum("chars").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = before / F.col("all_chars") * F.col("duration")
    return p.select(id_col, F.col("phrase_no").cast("int"), "phrase", start.alias("start"), "length")


def clamp_intervals(spans: DataFrame, durations: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop spans that start at or after the end, are blank or have no length; trim overruns."""
    j = spans.join(durations.select(id_col, "duration"), id_col)
    end = F.least(F.col("start") + F.col("length"), F.col("duration"))
    return j.filter((F.col("start") < F.col("duration")) & (F.col("length") > 0) &
                    (F.trim(F.coalesce("phrase", F.lit(""))) != "")) \
        .withColumn("length", end - F.col("start")).drop("duration")


DEFAULT_FONT = 14.0
BAND = 50.0


def _boxes_long(boxes: DataFrame) -> DataFrame:
    """One row per rectangle: (doc, page, field, kind, x0, y0, x1, y1)."""
    def rect(kind: str, col: str) -> Column:
        b = F.col(col)
        return F.when(b.isNotNull(), F.struct(F.lit(kind).alias("kind"), b[0].alias("x0"), b[1].alias("y0"),
                                              b[2].alias("x1"), b[3].alias("y1")))

    return boxes.select("doc_id", "page", "field_id",
                        F.explode(F.filter(F.array(rect("label", "label_box"), rect("entry", "entry_box")),
                                           lambda r: r.isNotNull())).alias("r")).select(
        "doc_id", "page", "field_id", "r.*")


# Fields whose boxes one task compares: about 12 MB once they are listed by band.
FIELDS_PER_TASK = 100_000


def overlapping_boxes(boxes: DataFrame, band: float = BAND) -> DataFrame:
    """Pairs of intersecting rectangles on one page, including a field's own label and entry boxes.

    Touching edges do not count. Rectangles are joined on (doc, page, vertical
    band) - each rectangle is listed in every band it spans - so only boxes that
    share a band are compared; a pair found in several bands is kept once.

    ``boxes`` are counted first, so that more of them make more tasks and not larger ones. Cache them if they are costly.
    """
    banded = _boxes_long(boxes).withColumn("band", F.explode(F.sequence(F.floor(F.col("y0") / band).cast("long"),
                                                                        F.floor(F.col("y1") / band).cast("long"))))
    tasks = boxes.count() // FIELDS_PER_TASK
    if tasks > int(boxes.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        banded = banded.repartition(tasks, "doc_id", "page", "band")
    a, b = banded.alias("a"), banded.alias("b")
    cond = ((F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.page") == F.col("b.page")) &
            (F.col("a.band") == F.col("b.band")) &
            (F.col("a.x0") < F.col("b.x1")) & (F.col("b.x0") < F.col("a.x1")) &
            (F.col("a.y0") < F.col("b.y1")) & (F.col("b.y0") < F.col("a.y1")) &
            (F.concat_ws(":", "a.field_id", "a.kind") < F.concat_ws(":", "b.field_id", "b.kind")))
    return a.join(b, cond).select(
        F.col("a.doc_id").alias("doc_id"), F.col("a.page").alias("page"),
        F.col("a.field_id").alias("field_a"), F.col("a.kind").alias("kind_a"),
        F.col("b.field_id").alias("field_b"), F.col("b.kind").alias("kind_b")).distinct()


def undersized_boxes(boxes: DataFrame, default_font: float = DEFAULT_FONT) -> DataFrame:
    """Entry boxes shorter than their font size (default 14), only where entry text is present."""
    has_text = F.col("entry_text").isNotNull()
    font = F.coalesce(F.col("entry_text.font_size"), F.lit(default_font))
    height = F.col("entry_box")[3] - F.col("entry_box")[1]
    return boxes.filter(has_text & F.col("entry_box").isNotNull() & (height < font)).select(
        "doc_id", "page", "field_id", height.alias("height"), font.alias("font_size"))


def layout_order(boxes: DataFrame, pages: DataFrame) -> DataFrame:
    """Scale image boxes to page coordinates (y flipped) and order fields by page, top to bottom, left to right.

    ``pages`` holds (doc_id, page, image_width, image_height, page_width, page_height).
    Fields without an entry box are dropped.
    """
    j = boxes.filter(F.col("entry_box").isNotNull()).join(pages, ["doc_id", "page"])
    sx = F.col("page_width") / F.col("image_width")
    sy = F.col("page_height") / F.col("image_height")
    e = F.col("entry_box")
    x0, x1 = e[0] * sx, e[2] * sx
    y_top, y_bottom = F.col("page_height") - e[1] * sy, F.col("page_height") - e[3] * sy
    out = j.select("doc_id", "page", "field_id", x0.alias("x0"), y_bottom.alias("y0"), x1.alias("x1"),
                   y_top.alias("y1"))
    w = Window.partitionBy("doc_id").orderBy("page", F.col("y1").desc(), "x0", "field_id")
    return out.withColumn("order", F.row_number().over(w))
