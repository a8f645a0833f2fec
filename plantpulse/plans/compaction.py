"""Rewriting the raw archive's many small objects as an hourly archive with a manifest that matches.

A run writes a new version of the archive beside the old ones, counts its
files into a manifest, checks one against the other and only then publishes
both in one step.  Readers see the version before or the new one, never a mix.
The old objects stay in place, so a run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.archive import STATUS_MATCHED, archive_lines, with_archive_partition, without_retried_copies
from plantpulse.schemas import ARCHIVE_PARTITIONS, READING_FIELDS
from plantpulse.session import use_utc, work_dir
from plantpulse.sinks.archive import batch_manifest, read_archive_files, write_hourly
from plantpulse.sinks.store import current_version, new_version, publish_version
from plantpulse.sources.tables import ARCHIVE_OBJECTS, read_table

COMPACTED = "compacted"
COMPACTED_COLUMNS = READING_FIELDS + ("kafka_timestamp", "event_time") + ARCHIVE_PARTITIONS
FILE_BYTES = 128 * 1024 * 1024


def hourly_records(lines: DataFrame) -> DataFrame:
    """Archived records foldered by the hour of their broker time, or by their old folder if they have none."""
    old = {p: F.lpad(F.col(p).cast("string"), 4 if p == "year" else 2, "0") for p in ARCHIVE_PARTITIONS}
    foldered = with_archive_partition(lines.withColumns({f"_{p}": c for p, c in old.items()}))
    return foldered.select(*READING_FIELDS, "kafka_timestamp", "event_time",
                           *[F.coalesce(p, f"_{p}").alias(p) for p in ARCHIVE_PARTITIONS])


def file_differences(spark: SparkSession, archive: str, manifest: DataFrame, batch: str) -> DataFrame:
    """Files of ``archive`` that the manifest misses, lists in vain or miscounts, with their ``status``."""
    found = batch_manifest(spark, archive, batch, 0, "").select("s3_key", F.col("record_count").alias("found"))
    status = (F.when(F.col("found").isNull(), "missing_object").when(F.col("record_count").isNull(), "unlisted")
              .when(F.col("found") != F.col("record_count"), "count_mismatch").otherwise(STATUS_MATCHED))
    return manifest.select("s3_key", "record_count").join(found, "s3_key", "full_outer").select(
        "s3_key", status.alias("status")).filter(F.col("status") != STATUS_MATCHED)


def write_checked_manifest(spark: SparkSession, archive: str, manifest_path: str, batch: str, bucket: str) -> None:
    """Write a manifest row per file of ``archive`` and compare it with the files; a difference is an error.

    An archive without records gets no manifest.
    """
    if read_archive_files(spark, archive).isEmpty():
        return
    batch_manifest(spark, archive, batch, 0, bucket).write.parquet(manifest_path)
    wrong = file_differences(spark, archive, spark.read.parquet(manifest_path), batch)
    if not wrong.isEmpty():
        raise RuntimeError(f"archive files and manifest differ: {wrong.first()}")


def compact_archive(objects: DataFrame, root: str, bucket: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the archive ``objects`` as a new version of the archive at ``root`` and publish it; returns its records.

    Copies of retried batches are left out, and lines that are no JSON object
    go to the version's quarantine.  The number of files follows the size of
    the input.  If files and manifest differ the run fails and publishes nothing.
    """
    spark = objects.sparkSession
    version = new_version(spark, root)
    archive, manifest_path = f"{root}/{version}/raw", f"{root}/{version}/manifest"
    kept = without_retried_copies(objects)
    lines = archive_lines(kept)
    tasks = 1 + (objects.agg(F.sum("content_length")).first()[0] or 0) // file_bytes
    records = hourly_records(lines.filter(~F.col("not_object")))
    # Ranges of broker time give few files an hour; the hash splits an hour, or one instant, that is large.
    records = records.repartitionByRange(tasks, "kafka_timestamp", _spread(records))
    write_hourly(records, archive, COMPACTED)
    lines.filter("not_object").select("object_key", "line_number", "line").write.parquet(f"{root}/{version}/quarantine")
    write_checked_manifest(spark, archive, manifest_path, COMPACTED, bucket)
    publish_version(spark, root, version)
    return read_compacted(spark, root)


def _spread(records: DataFrame) -> Column:
    return F.xxhash64("device_id", "event_time", "reading_id")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The records of the published archive at ``root``."""
    files = read_archive_files(spark, f"{current_version(spark, root)}/raw")
    if not set(ARCHIVE_PARTITIONS) <= set(files.columns):  # an archive without records has no folders
        files = files.withColumns({p: F.lit(None).cast("int") for p in ARCHIVE_PARTITIONS})
    return files.select(*COMPACTED_COLUMNS)


def archive_compaction(spark: SparkSession, root: str, bucket: str = "iot-telemetry-raw") -> DataFrame:
    """The previous run's archive objects rewritten as an hourly archive, read back."""
    use_utc(spark)
    return compact_archive(read_table(spark, root, ARCHIVE_OBJECTS), work_dir(spark, "archive-compaction"), bucket)
