"""Incremental load of landed store-report rows into the day-partitioned fact table.

Every micro-batch holds whole deliveries (a delivery lands as one file).
For each (account, day) in the batch the stored rows and the batch's rows
compete, and the delivery with the greatest (landed_at, delivery_id) wins -
the same rule as the full load - so a late delivery of an old day replaces it
only when it landed later, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.sources import feed
from storelens.streaming.sinks import finish_overwrite, overwrite_partitions, read_if_exists


def feed_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Landed feed files under ``landing_dir`` (searched recursively) as a stream.

    The schema is taken from the files once, when the stream is defined.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", True) \
        .parquet(landing_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob) \
        .option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def apply_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch of raw feed rows into the fact table under ``table_dir``."""
    spark = batch.sparkSession
    finish_overwrite(spark, f"{table_dir}/facts", f"{table_dir}_staging")
    parsed = feed.parse_feed(batch)
    feed.quarantined_rows(parsed).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .parquet(f"{table_dir}/quarantine/batch_id={batch_id}")
    rows = feed.applicable_rows(parsed).cache()
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if days:
        stored = read_if_exists(spark, f"{table_dir}/facts")
        candidates = rows.select(*feed.FACT_COLUMNS[:-1], "landed_at")
        if stored is not None:
            old = stored.filter(F.col("day").isin(days)).withColumn("landed_at", F.col("synced_at")) \
                .select(*candidates.columns)
            candidates = old.unionByName(candidates)
        new = feed.facts_from_rows(candidates)
        overwrite_partitions(new, f"{table_dir}/facts", f"{table_dir}_staging", "day")
    rows.unpersist()


def start_sync(source: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
               ) -> StreamingQuery:
    """Start the incremental load; progress is kept in ``checkpoint_dir``."""
    writer = source.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, table_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The synced fact table in its documented column order."""
    return spark.read.parquet(f"{table_dir}/facts").select(*feed.FACT_COLUMNS)
