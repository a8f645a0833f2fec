"""Which broker offsets arrived, arrived again or never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_PER_BUCKET = 1_000_000
_LOG = ("topic", "partition")


def offset_coverage(messages: DataFrame, per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """One row per topic, partition and longest run of consecutive offsets received.

    Runs are found inside buckets of ``per_bucket`` offsets and joined where
    they meet at a bucket's edge, so a partition that holds most of the feed is
    shared by many tasks.  ``missing_before`` counts the offsets lost between a
    run and the one before it.  An empty feed gives no rows.
    """
    offsets = messages.groupBy(*_LOG, "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    bucket = offsets.withColumn("bucket", F.floor(F.col("offset") / per_bucket))
    place = F.row_number().over(Window.partitionBy(*_LOG, "bucket").orderBy("offset"))
    pieces = bucket.withColumn("piece", F.col("offset") - place).groupBy(*_LOG, "bucket", "piece").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("copies").alias("deliveries"),
        F.count_if(F.col("copies") > 1).alias("repeated_offsets"), F.min("first").alias("first"), F.max("last").alias("last"))

    in_order = Window.partitionBy(*_LOG).orderBy("first_offset")
    missing = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    starts = pieces.withColumn("missing", missing).withColumn(
        "run", F.count_if(F.col("missing").isNull() | (F.col("missing") > 0)).over(in_order))
    return starts.groupBy(*_LOG, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries"), F.sum("repeated_offsets").alias("repeated_offsets"),
        F.nullif(F.max(F.coalesce("missing", F.lit(0))), F.lit(0)).alias("missing_before"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received")).drop("run")
