"""Runnable data-quality jobs: table descriptions, key checks and manifest drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import quality as Q
from storelens.sources.tables import read_table

DESCRIBED_TABLES = ["store_master", "report_rows", "purchases", "purchase_lines", "touches", "shoppers"]

# The documented shape of the store list: (column, Spark SQL type), in order.
STORE_MASTER_MANIFEST = [
    ("store_id", "bigint"), ("store_code", "string"), ("store_name", "string"), ("store_type", "string"),
    ("tier", "string"), ("area_manager", "string"), ("opened_on", "date"), ("closed_on", "date"),
    ("updated_at", "timestamp_ntz"),
]


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and ordered columns with types for each data set table."""
    return Q.describe_tables({t: read_table(spark, data_dir, t) for t in DESCRIBED_TABLES})


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared primary, not-null and foreign keys of the order data."""
    p = read_table(spark, data_dir, "purchases", ["order_id", "shopper_id"])
    pl = read_table(spark, data_dir, "purchase_lines", ["order_id", "line_no", "product_id"])
    t = read_table(spark, data_dir, "touches", ["touch_id"])
    s = read_table(spark, data_dir, "shoppers", ["shopper_id"])
    c = read_table(spark, data_dir, "product_catalog", ["product_id"])
    parts = [
        Q.duplicate_keys(p, ["order_id"], "purchases(order_id)"),
        Q.duplicate_keys(pl, ["order_id", "line_no"], "purchase_lines(order_id, line_no)"),
        Q.duplicate_keys(t, ["touch_id"], "touches(touch_id)"),
        Q.not_null_violations(p, ["order_id"], "purchases not null"),
        Q.not_null_violations(pl, ["order_id", "line_no"], "purchase_lines not null"),
        Q.not_null_violations(t, ["touch_id"], "touches not null"),
        Q.orphan_keys(pl, "order_id", p, "order_id", "purchase_lines.order_id -> purchases"),
        Q.orphan_keys(pl, "product_id", c, "product_id", "purchase_lines.product_id -> product_catalog"),
        Q.orphan_keys(p, "shopper_id", s, "shopper_id", "purchases.shopper_id -> shoppers"),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store list compared with its documented manifest: missing or extra columns and type changes."""
    actual = Q.describe_tables({"store_master": read_table(spark, data_dir, "store_master")})
    manifest = spark.createDataFrame(
        [("store_master", c, t, None) for c, t in STORE_MASTER_MANIFEST],
        "table string, column string, type string, rows bigint")
    return Q.manifest_drift(actual, manifest)
