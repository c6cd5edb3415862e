"""Data-quality operators: table descriptions, manifest drift, key checks, load status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_status(facts: DataFrame) -> DataFrame:
    """Rows, date span and distinct stores: overall, per store type and per tier, in one pass.

    A grouping-sets aggregate: the three levels share one scan and one shuffle.
    """
    # Distinct stores per level need the store ids, so the rollup runs on a (type, tier, store) pre-aggregate.
    pre = facts.groupBy("store_type", "tier", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi"))
    spark = facts.sparkSession
    return spark.sql("""
        SELECT CASE WHEN grouping(store_type) = 0 THEN 'store_type'
                    WHEN grouping(tier) = 0 THEN 'tier' ELSE 'all' END AS level,
               CASE WHEN grouping(store_type) = 0 THEN store_type WHEN grouping(tier) = 0 THEN tier END AS group_value,
               CAST(sum(n) AS BIGINT) AS rows, min(lo) AS first_day, max(hi) AS last_day,
               CAST(count(DISTINCT store_id) AS BIGINT) AS stores
        FROM {pre}
        GROUP BY GROUPING SETS ((), (store_type), (tier))
    """, pre=pre)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and ordered (position, column, type) for each table.

    Counts run as distributed aggregates; the schema rows come from metadata.
    """
    spark: SparkSession | None = None
    parts = []
    for name, df in tables.items():
        spark = df.sparkSession
        schema_rows = [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        cols = spark.createDataFrame(schema_rows, "table string, position int, column string, type string")
        count = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn("table", F.lit(name))
        parts.append(cols.join(F.broadcast(count), "table"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rows", "position", "column", "type")


def manifest_from_tables(tables: Mapping[str, DataFrame], descriptions: Mapping[str, str] | None = None) -> DataFrame:
    """A manifest (one row per table and column, with comments from field metadata) describing ``tables``."""
    desc = describe_tables(tables)
    spark = desc.sparkSession
    comments = [(t, f.name, f.metadata.get("comment")) for t, df in tables.items() for f in df.schema.fields]
    c = spark.createDataFrame(comments, "table string, column string, description string")
    tdesc = spark.createDataFrame([(t, (descriptions or {}).get(t)) for t in tables],
                                  "table string, table_description string")
    return desc.join(c, ["table", "column"], "left").join(tdesc, "table", "left")


def manifest_drift(actual: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare a manifest (table, column, type, rows) with the actual description.

    Errors: manifest entries lacking a table name, column or type. Warnings: tables
    on one side only, columns on one side only, type changes and row-count changes.
    """
    m = manifest.select("table", "column", "type", F.col("rows").alias("m_rows"))
    errors = m.filter(F.col("table").isNull() | F.col("column").isNull() | F.col("type").isNull()).select(
        F.lit("error").alias("severity"), F.lit("incomplete_entry").alias("issue"), "table", "column",
        F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("actual"))
    m = m.filter(F.col("table").isNotNull() & F.col("column").isNotNull() & F.col("type").isNotNull())
    a = actual.select("table", "column", "type", "rows")
    mt, at = m.select("table").distinct(), a.select("table").distinct()
    tables = mt.withColumn("in_m", F.lit(True)).join(at.withColumn("in_a", F.lit(True)), "table", "full")
    table_issues = tables.filter(F.col("in_m").isNull() | F.col("in_a").isNull()).select(
        F.lit("warning").alias("severity"),
        F.when(F.col("in_a").isNull(), "missing_table").otherwise("extra_table").alias("issue"),
        "table", F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("actual"))
    both = tables.filter(F.col("in_m") & F.col("in_a")).select("table")
    cols = (m.join(both, "table").alias("m")
            .join(a.join(both, "table").alias("a"), ["table", "column"], "full"))
    col_issues = cols.select(
        F.lit("warning").alias("severity"),
        F.when(F.col("a.type").isNull(), "missing_column").when(F.col("m.type").isNull(), "extra_column")
        .when(F.col("a.type") != F.col("m.type"), "type_change").alias("issue"),
        "table", "column", F.col("m.type").alias("expected"), F.col("a.type").alias("actual"),
    ).filter(F.col("issue").isNotNull())
    rows_m = m.groupBy("table").agg(F.max("m_rows").alias("m_rows"))
    rows_a = a.groupBy("table").agg(F.max("rows").alias("rows"))
    row_issues = rows_m.join(rows_a, "table").filter(
        F.col("m_rows").isNotNull() & (F.col("m_rows") != F.col("rows"))).select(
        F.lit("warning").alias("severity"), F.lit("row_count_change").alias("issue"), "table",
        F.lit(None).cast("string").alias("column"), F.col("m_rows").cast("string").alias("expected"),
        F.col("rows").cast("string").alias("actual"))
    return errors.unionByName(table_issues).unionByName(col_issues).unionByName(row_issues)


def duplicate_keys(df: DataFrame, keys: Sequence[str], check: str) -> DataFrame:
    """Primary-key check: one row per key value held by more than one row."""
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) \
        if len(keys) > 1 else F.col(keys[0]).cast("string")
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
            .select(F.lit(check).alias("check"), F.lit("duplicate").alias("violation"),
                    key_value.alias("key_value"), F.col("rows").cast("bigint")))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, check: str) -> DataFrame:
    """Foreign-key check: each distinct non-null child value missing from the parent, with its referring rows.

    The child is pre-aggregated per value before the anti join, so the join sees
    one row per distinct value however skewed the references are.
    """
    refs = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(pk).alias("_v")).distinct()
    return refs.join(keys, "_v", "left_anti").select(
        F.lit(check).alias("check"), F.lit("orphan").alias("violation"),
        F.col("_v").cast("string").alias("key_value"), F.col("rows").cast("bigint"))


def not_null_violations(df: DataFrame, columns: Sequence[str], check: str) -> DataFrame:
    """Not-null check: per column, the number of null rows (only columns that have any)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in columns])).alias("s"))
    return stacked.filter(F.col("s.n") > 0).select(
        F.lit(check).alias("check"), F.lit("null").alias("violation"), F.col("s.c").alias("key_value"),
        F.col("s.n").cast("bigint").alias("rows"))


def two_way_difference(a: DataFrame, b: DataFrame, left: str = "left_only", right: str = "right_only") -> DataFrame:
    """Distinct rows found on only one side, labelled by side."""
    return (a.exceptAll(b).distinct().withColumn("side", F.lit(left))
            .unionByName(b.exceptAll(a).distinct().withColumn("side", F.lit(right))))


def matching(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose keys appear in ``b`` (``IN (subquery)``)."""
    return a.join(b.select(*keys).distinct(), list(keys), "left_semi")


def missing(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose keys do not appear in ``b`` (``NOT IN``, null-safe as an anti join)."""
    return a.join(b.select(*keys).distinct(), list(keys), "left_anti")


def distinct_count(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct count of ``column``, overall or per ``by``."""
    agg = F.count_distinct(column).alias(f"distinct_{column}")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)
