"""The raw archive: hourly NDJSON objects of parsed readings, and their manifest.

An archive object is a key under ``raw/`` ending in ``.json`` whose folders
name the UTC hour (``year=YYYY/month=MM/day=DD/hour=HH``) and whose file name
carries the micro-batch (``batch-<id>-...``).  The operators here work on a
table of objects (key, bucket, body, length, write time), as an object-store
listing provides them; ``plantpulse.sinks.archive`` writes and reads the
archive as files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.payload import with_parsed_payload
from plantpulse.functions.text import batch_from_key, body_lines, count_nonempty_lines, is_archive_key, key_part
from plantpulse.functions.time import parse_iso_instant
from plantpulse.schemas import ARCHIVE_PARTITIONS, READING_FIELDS
from plantpulse.settings import FILE_FORMAT_JSON, MAX_DEVICE_ID_LENGTH

READ_ARCHIVE_COLUMNS = ("object_key", "line_number") + READING_FIELDS + (
    "kafka_timestamp", "event_time", "batch_id") + ARCHIVE_PARTITIONS + ("is_corrupt",)


def with_archive_partition(df: DataFrame, time_col: str = "kafka_timestamp") -> DataFrame:
    """Zero-padded UTC year, month, day and hour of ``time_col``, as folder text."""
    return df.withColumns({
        "year": F.date_format(time_col, "yyyy"),
        "month": F.date_format(time_col, "MM"),
        "day": F.date_format(time_col, "dd"),
        "hour": F.date_format(time_col, "HH"),
    })


def archive_objects(objects: DataFrame) -> DataFrame:
    """Only the archive objects, with their folder hour and batch from the key."""
    key = F.col("object_key")
    return objects.filter(is_archive_key(key)).withColumns({
        **{p: key_part(key, p) for p in ARCHIVE_PARTITIONS},
        "batch_id": batch_from_key(key),
    })


def _hour_start(df_year: Column, month: Column, day: Column, hour: Column) -> Column:
    return F.try_make_timestamp(df_year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))


def _as_instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def read_archive(objects: DataFrame, start=None, end=None) -> DataFrame:
    """One row per non-empty line of the archive objects in folder hours ``[start, end)``.

    Lines keep their 1-based position in the body; fields are typed as the
    feed parser types them, and the archived times (ISO text, UTC when no
    offset is written) become timestamps.  A line that is not a JSON object
    has null fields and ``is_corrupt`` true.
    """
    return archive_lines(objects, start, end).select(*READ_ARCHIVE_COLUMNS)


def archive_lines(objects: DataFrame, start=None, end=None) -> DataFrame:
    """``read_archive`` with each line's text in ``line`` and whether it is ``not_object``: no JSON object at all."""
    objs = archive_objects(objects)
    if start is not None or end is not None:
        hour = _hour_start(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
        if start is not None:
            objs = objs.filter(hour >= _as_instant(start))
        if end is not None:
            objs = objs.filter(hour < _as_instant(end))
    lines = objs.select("object_key", "batch_id", *ARCHIVE_PARTITIONS,
                        F.posexplode(body_lines(F.col("body"))).alias("pos", "line"))
    lines = lines.filter(F.col("line") != F.lit(""))
    parsed = with_parsed_payload(lines, "line", "_p", ("kafka_timestamp", "event_time"))
    return parsed.select(
        "object_key",
        (F.col("pos") + 1).cast("long").alias("line_number"),
        *[F.col(f"_p.{n}").alias(n) for n in READING_FIELDS],
        parse_iso_instant(F.col("_p.kafka_timestamp")).alias("kafka_timestamp"),
        parse_iso_instant(F.col("_p.event_time")).alias("event_time"),
        "batch_id", *ARCHIVE_PARTITIONS,
        F.col("_p.is_corrupt").alias("is_corrupt"),
        "line",
        F.col("_p.not_object").alias("not_object"),
    )


def without_retried_copies(objects: DataFrame) -> DataFrame:
    """The archive objects without copies that a retried batch left: equal bucket, batch number and body.

    The copy with the least key stays.  Equal batch numbers with different
    bodies are different batches.  Copies are grouped by a digest of the body,
    and the staying ones found again by their own key, so a batch retried very
    often fills no task.
    """
    objs = archive_objects(objects)
    first = objs.groupBy("bucket", "batch_id", F.sha2("body", 256).alias("digest")).agg(F.min("object_key").alias("object_key"))
    return objects.join(first.select("bucket", "object_key"), ["bucket", "object_key"], "left_semi").select(*objects.columns)


def accepted_records(records: DataFrame) -> DataFrame:
    """Archived records usable as readings: a non-empty device id of at most 64 characters."""
    device = F.col("device_id")
    return records.filter(device.isNotNull() & (device != F.lit(""))
                          & (F.char_length(device) <= F.lit(MAX_DEVICE_ID_LENGTH)))


def manifest_rebuild(objects: DataFrame) -> DataFrame:
    """A manifest row per archive object, with the true record count from its body."""
    return archive_objects(objects).select(
        F.col("bucket").alias("s3_bucket"),
        F.col("object_key").alias("s3_key"),
        "batch_id",
        count_nonempty_lines(F.col("body")).alias("record_count"),
        F.lit(FILE_FORMAT_JSON).alias("file_format"),
        F.col("last_modified").alias("written_at"),
    )


def archive_hour_counts(objects: DataFrame) -> DataFrame:
    """Objects, records and bytes per folder hour of the archive."""
    return (archive_objects(objects)
            .groupBy(*ARCHIVE_PARTITIONS)
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum(count_nonempty_lines(F.col("body"))).cast("long").alias("records"),
                 F.sum("content_length").cast("long").alias("bytes"))
            .orderBy(*ARCHIVE_PARTITIONS))


STATUS_MISSING = "missing_object"
STATUS_UNLISTED = "unlisted"
STATUS_MISMATCH = "count_mismatch"
STATUS_MATCHED = "matched"


def manifest_reconciliation(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Pair manifest rows and archive objects by bucket and key; report what disagrees.

    Each side is reduced to one row per bucket and key before the full outer
    join, so the join never multiplies rows.
    """
    m = manifest.groupBy("s3_bucket", "s3_key").agg(
        F.count(F.lit(1)).alias("manifest_rows"),
        F.sum("record_count").cast("long").alias("manifest_count"))
    o = archive_objects(objects).groupBy(F.col("bucket").alias("s3_bucket"), F.col("object_key").alias("s3_key")).agg(
        F.sum(count_nonempty_lines(F.col("body"))).cast("long").alias("actual_count"),
        F.lit(True).alias("_present"))
    j = m.withColumn("_listed", F.lit(True)).join(o, ["s3_bucket", "s3_key"], "full_outer")
    status = (F.when(F.col("_present").isNull(), F.lit(STATUS_MISSING))
              .when(F.col("_listed").isNull(), F.lit(STATUS_UNLISTED))
              .when(~F.col("manifest_count").eqNullSafe(F.col("actual_count")), F.lit(STATUS_MISMATCH))
              .otherwise(F.lit(STATUS_MATCHED)))
    return j.select("s3_bucket", "s3_key",
                    F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("long").alias("manifest_rows"),
                    "manifest_count", "actual_count", status.alias("status"))
