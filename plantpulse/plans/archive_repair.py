"""Repairing the hourly archive after interrupted writes, from the broker feed.

The repaired archive is written as a new version with its own manifest,
checked, and then published in one step.  Until then readers keep the damaged
version, so an interrupted repair loses no record and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.time import utc_parts
from plantpulse.operators.archive import with_archive_partition
from plantpulse.plans.compaction import write_checked_manifest
from plantpulse.schemas import ARCHIVE_PARTITIONS, ARCHIVE_RECORD_COLUMNS
from plantpulse.sinks.archive import read_archive_files, write_hourly
from plantpulse.sinks.store import current_version, new_version, publish_version

REPAIRED = "repaired"


def archived_records(spark: SparkSession, root: str) -> DataFrame | None:
    """The records of the published archive version under ``root``; None before the first."""
    version = current_version(spark, root)
    return version and read_archive_files(spark, f"{version}/raw")


def _with_digest(records: DataFrame) -> DataFrame:
    """``records`` with ``digest``, the SHA-256 of all archived columns.

    Records that agree in every column, null with null and NaN with NaN, have
    the same digest.  Each value carries its length, so no two records run
    together to the same text.
    """
    parts = []
    for field in records.select(*ARCHIVE_RECORD_COLUMNS).schema:
        value = F.col(field.name)
        if field.dataType == T.DoubleType():
            value = value + F.lit(0.0)  # minus zero equals zero
        elif field.dataType == T.TimestampType():
            value = F.unix_micros(value)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return records.withColumn("digest", F.unhex(F.sha2(F.concat(*parts), 256)))


def copies_by_record(received: DataFrame, archived: DataFrame) -> DataFrame:
    """Each distinct record's ``digest`` and ``hour`` with its number of copies ``expected`` (received) and ``found`` (archived).

    Only digests are shuffled, and copies are counted inside each task before.
    """
    hour = F.date_trunc("hour", "kafka_timestamp").alias("hour")
    both = _with_digest(received).select("digest", hour, F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        _with_digest(archived).select("digest", hour, F.lit(0).alias("_in"), F.lit(1).alias("_out")))
    return both.groupBy("digest", "hour").agg(F.sum("_in").alias("expected"), F.sum("_out").alias("found"))


def repair_archive(received: DataFrame, root: str, bucket: str) -> DataFrame:
    """Give the archive under ``root`` every record as often as the parsed feed ``received`` holds it.

    Missing copies are restored and surplus ones removed.  Records that the
    feed no longer holds stay as they are.  Returns, per UTC hour of broker
    time with a record in the feed, the records ``expected``, ``found``,
    ``restored`` and ``removed``; a second repair restores and removes nothing.
    ``received`` is read twice and must give the same records each time.
    """
    spark = received.sparkSession
    archived = archived_records(spark, root)
    version = f"{root}/{new_version(spark, root)}"
    copies_by_record(received, received.limit(0) if archived is None else archived).write.parquet(f"{version}/copies")
    copies = spark.read.parquet(f"{version}/copies")

    records = received.select(*ARCHIVE_RECORD_COLUMNS)
    # Stored on their own, so that Spark knows how few they are when it plans the join.
    copies.filter("expected = 0").select("digest").write.parquet(f"{version}/only_archived")
    only_archived = spark.read.parquet(f"{version}/only_archived")
    if not only_archived.isEmpty():
        records = records.unionByName(
            _with_digest(archived).join(only_archived, "digest", "left_semi").select(*ARCHIVE_RECORD_COLUMNS))
    # Busy hours are split over several tasks and files, quiet ones share a task.
    write_hourly(with_archive_partition(records).hint("rebalance", *ARCHIVE_PARTITIONS), f"{version}/raw", REPAIRED)
    write_checked_manifest(spark, f"{version}/raw", f"{version}/manifest", REPAIRED, bucket)
    publish_version(spark, root, version.rsplit("/", 1)[1])

    beyond = F.col("expected") - F.col("found")
    return copies.groupBy(*[c.alias(n) for n, c in utc_parts(F.col("hour")).items()]).agg(
        F.sum("expected").alias("expected"), F.sum("found").alias("found"),
        F.sum(F.greatest(beyond, F.lit(0))).alias("restored"),
        F.sum(F.when(F.col("expected") > 0, F.greatest(-beyond, F.lit(0))).otherwise(0)).alias("removed"),
    ).filter(F.col("expected") > 0)
