"""Generic table sources and sinks.

Thin, explicit wrappers over Spark readers and writers so every job states its
columns (pruned at the scan) and its write mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a stored Parquet table, keeping only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", schema=None) -> DataFrame:
    """CSV import. With no ``schema`` the types are inferred (one extra pass over the file)."""
    reader = spark.read.option("header", header).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, lines: bool = True, schema=None) -> DataFrame:
    """JSON-lines (``lines=True``) or whole-file JSON array import."""
    reader = spark.read.option("multiLine", not lines)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Copy a table from another database over JDBC.

    With ``partition_col`` and bounds the read is split into ``partitions``
    parallel range queries instead of one connection pulling the whole table.
    """
    props = dict(properties or {})
    if partition_col is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned JDBC read needs lower and upper bounds")
        return spark.read.jdbc(url, table, column=partition_col, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Iterable[str] = (),
                fmt: str = "parquet") -> str:
    """Write ``df`` as a table folder. ``mode``: errorifexists (create), overwrite, append, ignore.

    Overwrites of a partitioned table replace only the partitions present in ``df``
    when the session runs with ``partitionOverwriteMode=dynamic``.
    """
    writer = df.write.mode(mode).format(fmt)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    return path


def save_as_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: Iterable[str] = ()) -> None:
    """Create, replace or append to a catalog table."""
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def export(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Export a query result as CSV with a header, or as JSON lines."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return path


def concat_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns become null."""
    if not dfs:
        raise ValueError("nothing to concatenate")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Rows of ``df`` that do not satisfy ``cond``; a null condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_with_children(parent: DataFrame, child: DataFrame, cond, keys: Sequence[str]):
    """Delete parent rows matching ``cond`` and the child rows that reference them."""
    doomed = parent.filter(F.coalesce(cond, F.lit(False))).select(*keys)
    return delete_where(parent, cond), child.join(doomed, list(keys), "left_anti")


def update_where(df: DataFrame, cond, values: dict) -> DataFrame:
    """Set ``values`` (column -> Column or literal) on the rows satisfying ``cond``."""
    hit = F.coalesce(cond, F.lit(False))
    out = df
    for name, value in values.items():
        v = value if hasattr(value, "alias") else F.lit(value)
        out = out.withColumn(name, F.when(hit, v.cast(df.schema[name].dataType)).otherwise(F.col(name)))
    return out


def evolve(df: DataFrame, drop: Sequence[str] = (), rename: dict[str, str] | None = None,
           add: dict[str, str] | None = None, comments: dict[str, str] | None = None) -> DataFrame:
    """The next form of a table: columns dropped, renamed, added at the end (name -> type, null in every row) and described.

    ``comments`` go by the new names. A name that the table doesn't have, or has already, is an error.
    """
    rename, add, comments = rename or {}, add or {}, comments or {}
    kept = [c for c in df.columns if c not in drop]
    names = [rename.get(c, c) for c in kept] + list(add)
    unknown = ({*drop, *rename} - set(df.columns)) | (set(comments) - set(names))
    if unknown or len(set(names)) < len(names):
        raise ValueError(f"unknown columns {sorted(unknown)}" if unknown else f"a column name occurs twice in {names}")
    columns = [F.col(c) for c in kept] + [F.lit(None).cast(kind) for kind in add.values()]
    return df.select(*(c.alias(n, metadata={"comment": comments[n]}) if n in comments else c.alias(n)
                       for c, n in zip(columns, names)))
