"""Jobs over the raw archive: reading it back, sizing it, repairing and checking its manifest,
and recomputing results for past periods from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import archive as ar
from plantpulse.operators.anomalies import detect_anomalies
from plantpulse.operators.ingest import parse_readings
from plantpulse.operators.limits import unusual_readings as unusual_readings_op
from plantpulse.operators.metrics import multi_window_metrics
from plantpulse.operators.publish import encode_messages, write_messages
from plantpulse.operators.quality import measure_drift
from plantpulse.plans import feed
from plantpulse.schemas import ANOMALY_COLUMNS, ARCHIVE_PARTITIONS, ARCHIVE_RECORD_COLUMNS, METRIC_COLUMNS
from plantpulse.session import use_utc, work_dir
from plantpulse.settings import BROKER_TOPIC
from plantpulse.sinks.archive import batch_manifest, manifest_by_hour, read_archive_files, write_archive as write_files
from plantpulse.sources.tables import ARCHIVE_OBJECTS, BATCH_MANIFEST, TELEMETRY_MESSAGES, read_table

DEFAULT_BUCKET = "iot-telemetry-raw"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, ARCHIVE_OBJECTS)


def read_archive(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Archived readings, one row per non-empty line, optionally for folder hours ``[start, end)``."""
    return ar.read_archive(_objects(spark, root), start, end).select(*ar.READ_ARCHIVE_COLUMNS)


def manifest_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows rebuilt from the archive objects, with true record counts."""
    return ar.manifest_rebuild(_objects(spark, root))


def archive_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Objects, records and bytes per folder hour."""
    return ar.archive_hour_counts(_objects(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Manifest against archive: matched, missing, unlisted and miscounted objects."""
    return ar.manifest_reconciliation(read_table(spark, root, BATCH_MANIFEST), _objects(spark, root))


def _records(spark, root):
    return ar.accepted_records(ar.read_archive(_objects(spark, root)))


def archive_backfill_metrics(spark: SparkSession, root: str) -> DataFrame:
    """30-second and one-minute metrics recomputed from the archive."""
    return multi_window_metrics(_records(spark, root)).select(*METRIC_COLUMNS)


def device_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each device's measures have moved from the archived readings to the feed's."""
    return measure_drift(_records(spark, root), feed.accepted(spark, root))


def unusual_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings in the feed that are far from what their device sent on the archived days."""
    return unusual_readings_op(_records(spark, root), feed.accepted(spark, root))


def archive_backfill_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Threshold breaches re-detected from the archive."""
    return detect_anomalies(_records(spark, root)).select(*ANOMALY_COLUMNS)


def archive_replay_publish(spark: SparkSession, root: str, topic: str = BROKER_TOPIC, start=None, end=None) -> DataFrame:
    """Archived readings as keyed broker messages, ready to publish for a replay."""
    records = ar.read_archive(_objects(spark, root), start, end).filter(F.col("device_id").isNotNull())
    return encode_messages(records, topic)


def publish_replay(spark: SparkSession, root: str, servers: str, topic: str = BROKER_TOPIC, start=None, end=None,
                   write=write_messages) -> None:
    """Publish the archived readings of the folder hours ``[start, end)`` to the broker, for the live jobs to take in again.

    ``write(messages, servers, topic)`` sends them.  A task that is repeated
    after a failure sends its messages again; ``duplicate_deliveries`` finds such
    copies by their reading id.
    """
    write(archive_replay_publish(spark, root, topic, start, end), servers, topic)


ARCHIVE_RESULT_COLUMNS = ARCHIVE_RECORD_COLUMNS + ARCHIVE_PARTITIONS


def _write_feed_archive(spark: SparkSession, root: str, out: str, batch: str = "full") -> list[str]:
    """Archive the whole feed: records are range-partitioned on broker time before parsing.

    Each task then parses and writes one contiguous stretch of time, so an
    hour folder gets few files, and the range sampling reads only the broker
    time column instead of parsing twice.
    """
    use_utc(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    records = read_table(spark, root, TELEMETRY_MESSAGES).repartitionByRange(n, "timestamp")
    return write_files(parse_readings(records), out, batch)


def archive_feed(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> tuple[str, str]:
    """Archive every record of the feed, then record one manifest row per file.

    The manifest is written only after the archive write succeeded, from the
    files themselves.  Returns the archive and manifest folders.
    """
    base = work_dir(spark, "archive")
    out = base + "/raw"
    folders = _write_feed_archive(spark, root, out)
    batch_manifest(spark, out, "full", 0, bucket, folders=folders).write.mode("overwrite").parquet(
        base + "/batch_manifest")
    return out, base + "/batch_manifest"


def write_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every record of the feed as hourly NDJSON (with its manifest) and read the archive back."""
    out, _ = archive_feed(spark, root)
    return read_archive_files(spark, out).select(*ARCHIVE_RESULT_COLUMNS)


def archive_manifest(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Archive the feed, record one manifest row per file, and sum the manifest per hour."""
    _, manifest = archive_feed(spark, root, bucket)
    return manifest_by_hour(spark.read.parquet(manifest))
