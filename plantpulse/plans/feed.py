"""Jobs over the broker feed (``telemetry_messages``) and the device catalog.

Every job parses the feed with the same operators, so a reading is accepted
or rejected the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import anomalies as an
from plantpulse.operators import ingest, metrics, quality, registry, reports
from plantpulse.operators.alarms import site_alarms as site_alarms_op
from plantpulse.operators.limits import limit_sweep as limit_sweep_op
from plantpulse.operators.offsets import offset_coverage as offset_coverage_op
from plantpulse.operators.ordering import late_readings as late_readings_op
from plantpulse.operators.publish import route_topics as route_topics_op
from plantpulse.schemas import ANOMALY_COLUMNS, METRIC_COLUMNS, PARSED_COLUMNS
from plantpulse.session import use_utc, work_dir
from plantpulse.settings import GATEWAY_TOPIC, WINDOW_1M, WINDOW_30S
from plantpulse.sinks.store import overwrite_table
from plantpulse.sources.tables import DEVICE_CATALOG, TELEMETRY_MESSAGES, read_table


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer splits than cores.

    Parsing is the costly step and runs in the scan's tasks; a small table
    stored in few row groups would otherwise leave most cores idle.  Large
    inputs already have many splits and are left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, TELEMETRY_MESSAGES))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DEVICE_CATALOG)


def parsed(spark: SparkSession, root: str, with_time_source: bool = False) -> DataFrame:
    return ingest.parse_readings(messages(spark, root), with_time_source=with_time_source)


def accepted(spark: SparkSession, root: str, with_time_source: bool = False) -> DataFrame:
    return ingest.accepted_readings(parsed(spark, root, with_time_source))


def detected(spark: SparkSession, root: str) -> DataFrame:
    return an.detect_anomalies(accepted(spark, root))


def decode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Payload text and broker time of every record."""
    use_utc(spark)
    return ingest.decode_envelope(read_table(spark, root, TELEMETRY_MESSAGES))


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every record parsed into a reading, corrupt ones marked."""
    return ingest.public_parsed(parsed(spark, root)).select(*PARSED_COLUMNS)


def event_time_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every record and whether it came from the payload or the broker."""
    p = parsed(spark, root, with_time_source=True)
    return p.select("partition", "offset", F.col("timestamp").alias("payload_time"),
                    "kafka_timestamp", "event_time", "time_source")


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become a valid reading, with the reason."""
    return ingest.rejected_readings(parsed(spark, root)).select(
        "partition", "offset", "kafka_timestamp", "raw_payload", "reason")


def breach_flags(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings with their two breach flags."""
    return an.flag_breaches(accepted(spark, root)).select(
        "device_id", "event_time", "reading_id", "temperature", "vibration", "temp_breach", "vibration_breach")


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """One anomaly row per breaching accepted reading."""
    return detected(spark, root).select(*ANOMALY_COLUMNS)


def device_breach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Devices ranked by anomalies detected in the feed."""
    return reports.device_breach_counts(detected(spark, root))


def window_metrics_30s(spark: SparkSession, root: str) -> DataFrame:
    """30-second tumbling metrics per device."""
    return metrics.window_metrics(accepted(spark, root), WINDOW_30S).select(*METRIC_COLUMNS)


def window_metrics_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute tumbling metrics per device, computed from readings."""
    return metrics.window_metrics(accepted(spark, root), WINDOW_1M).select(*METRIC_COLUMNS)


def window_metrics_sliding(spark: SparkSession, root: str) -> DataFrame:
    """One-minute windows sliding by 30 seconds, kept apart from tumbling rows."""
    return metrics.window_metrics(accepted(spark, root), WINDOW_1M, WINDOW_30S).select(
        *METRIC_COLUMNS, "window_slide")


def metrics_all_durations(spark: SparkSession, root: str) -> DataFrame:
    """30-second and one-minute metrics in one table, from one scan and one shuffle."""
    return metrics.multi_window_metrics(accepted(spark, root)).select(*METRIC_COLUMNS)


def feed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Messages, accepted readings and injected anomalies over the whole feed."""
    return quality.feed_totals(parsed(spark, root))


def detection_vs_injection(spark: SparkSession, root: str) -> DataFrame:
    """Per device, threshold detections against the sender's injected-spike flag."""
    return quality.detection_vs_injection(accepted(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids delivered more than once."""
    return quality.duplicate_deliveries(accepted(spark, root))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-device arrival-lag percentiles, to choose a watermark delay."""
    return quality.arrival_lag_quantiles(accepted(spark, root, with_time_source=True))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrive more than the watermark delay behind the newest event time."""
    return late_readings_op(accepted(spark, root))


def device_registry(spark: SparkSession, root: str) -> DataFrame:
    """One registry row per reporting device."""
    return registry.device_registry(accepted(spark, root))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Catalog devices without an accepted reading."""
    return registry.silent_devices(catalog(spark, root), accepted(spark, root))


def unregistered_devices(spark: SparkSession, root: str) -> DataFrame:
    """Reporting devices missing from the catalog."""
    return registry.unregistered_devices(accepted(spark, root), catalog(spark, root))


def enriched_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Detected anomalies with the catalog's device type and location."""
    return registry.enrich_with_catalog(detected(spark, root).select(*ANOMALY_COLUMNS), catalog(spark, root))


def enriched_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Window metrics with the catalog's device type and location."""
    return registry.enrich_with_catalog(metrics_all_durations(spark, root), catalog(spark, root))


def anomalies_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Detected anomalies per catalog location and severity."""
    return registry.anomalies_by_location(detected(spark, root), catalog(spark, root))


def route_topics(spark: SparkSession, root: str, base: str = GATEWAY_TOPIC) -> DataFrame:
    """Each accepted reading fanned out to its device topic and the shared topic."""
    return route_topics_op(accepted(spark, root), base)


def device_health(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting device: readings, anomalies, critical and injected counts, quality and registration."""
    return quality.device_health(accepted(spark, root, with_time_source=True), catalog(spark, root))


def feed_quality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour: messages, accepted readings, rejections by reason and quality faults."""
    return quality.feed_quality_by_hour(parsed(spark, root, with_time_source=True))


def anomaly_severity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Breaches detected in the feed per device and hour, with the share that is critical."""
    return reports.anomaly_severity_trend(detected(spark, root))


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each device's breaches joined into incidents, so that operators get one alert per incident."""
    return an.incidents(detected(spark, root))


def site_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Times at which several devices of one location have an incident together, to tell site-wide trouble from single sensors."""
    open_incidents = overwrite_table(anomaly_incidents(spark, root), work_dir(spark, "site-alarms") + "/incidents")
    return site_alarms_op(open_incidents, catalog(spark, root))


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field that senders put into their payloads, by JSON type."""
    checked = ingest.with_rejection(parsed(spark, root))
    objects = checked.filter(F.coalesce(F.col("reason") != ingest.REASON_UNPARSABLE, F.lit(True)))
    return quality.payload_fields(objects)


def device_silence_gaps(spark: SparkSession, root: str, min_gap_seconds: int = 300) -> DataFrame:
    """Per device, event-time stretches over five minutes with no accepted reading."""
    return quality.silence_gaps(accepted(spark, root), min_gap_seconds)


def limit_sweep(spark: SparkSession, root: str) -> DataFrame:
    """How well each pair of candidate limits tells injected spikes from other readings."""
    return limit_sweep_op(accepted(spark, root))


def offset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Runs of broker offsets received, with repeated ones and the gaps between runs."""
    use_utc(spark)
    return offset_coverage_op(read_table(spark, root, TELEMETRY_MESSAGES))
