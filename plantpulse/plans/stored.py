"""Jobs over the stored result tables of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import reports
from plantpulse.session import use_utc
from plantpulse.sources.tables import AGGREGATED_METRICS, ANOMALY_EVENTS, BATCH_MANIFEST, read_table


# Reference SQL over the stored tables, registered as views under their names.
RECENT_ANOMALIES_SQL = """
SELECT device_id, event_timestamp, temperature, vibration, anomaly_type, severity
FROM anomaly_events
WHERE event_timestamp >= now() - INTERVAL 24 HOUR
ORDER BY event_timestamp DESC, device_id
"""

ANOMALY_COUNTS_BY_DEVICE_SQL = """
SELECT device_id, count(*) AS anomaly_count, max(event_timestamp) AS last_anomaly_at
FROM anomaly_events GROUP BY device_id ORDER BY anomaly_count DESC, device_id
"""

ANOMALY_TOTAL_SQL = "SELECT count(*) AS total FROM anomaly_events"

LATEST_ANOMALIES_SQL = """
SELECT device_id, event_timestamp, temperature, vibration, anomaly_type, severity
FROM anomaly_events ORDER BY event_timestamp DESC, device_id, id LIMIT 20
"""

BATCH_COUNTS_SQL = "SELECT batch_id, count(*) AS rows FROM anomaly_events GROUP BY batch_id ORDER BY batch_id"

ANOMALIES_BY_HOUR_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour_start, severity,
       count(*) AS anomalies, count(DISTINCT device_id) AS devices
FROM anomaly_events GROUP BY 1, 2 ORDER BY 1, 2
"""

LATEST_WINDOWS_SQL = """
SELECT device_id, window_start, window_end, avg_temperature, max_vibration, reading_count
FROM aggregated_metrics ORDER BY window_end DESC, device_id, window_start LIMIT 20
"""

METRIC_SERIES_SQL = """
SELECT device_id, window_start, window_end, avg_temperature AS value
FROM aggregated_metrics WHERE window_duration = '30 seconds'
ORDER BY device_id, window_start, window_end
"""

LATEST_MANIFESTS_SQL = """
SELECT batch_id, s3_bucket, s3_key, record_count, written_at
FROM batch_manifest ORDER BY written_at DESC, s3_key, id LIMIT 20
"""


ANOMALY_REPLAY_DEDUP_SQL = """
SELECT * FROM anomaly_events
QUALIFY row_number() OVER (
  PARTITION BY device_id, event_timestamp, temperature, humidity, pressure, vibration,
               anomaly_type, temp_threshold, vibration_threshold, severity
  ORDER BY id) = 1
"""


def _anomalies(spark, root):
    use_utc(spark)
    return read_table(spark, root, ANOMALY_EVENTS)


def recent_anomalies(spark: SparkSession, root: str, as_of=None, horizon: str = "24 hours") -> DataFrame:
    """Stored anomalies of the last ``horizon`` before ``as_of`` (now by default), newest first."""
    return reports.recent_anomalies(_anomalies(spark, root), as_of, horizon)


def anomaly_counts_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Stored anomalies per device, most anomalous first."""
    return reports.anomaly_counts_by_device(_anomalies(spark, root))


def anomaly_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored anomaly rows."""
    return reports.anomaly_total(_anomalies(spark, root))


def latest_anomalies(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest stored anomalies."""
    return reports.latest_anomalies(_anomalies(spark, root), n)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per micro-batch of the anomaly store."""
    return reports.batch_counts(_anomalies(spark, root))


def anomalies_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stored anomalies per UTC hour and severity."""
    return reports.anomalies_by_hour(_anomalies(spark, root))


def latest_windows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest stored windows, both durations mixed."""
    use_utc(spark)
    return reports.latest_windows(read_table(spark, root, AGGREGATED_METRICS), n)


def metric_series(spark: SparkSession, root: str, metric: str = "avg_temperature",
                  duration: str = "30 seconds") -> DataFrame:
    """One stored metric of one duration per device over time."""
    use_utc(spark)
    return reports.metric_series(read_table(spark, root, AGGREGATED_METRICS), metric, duration)


def latest_manifests(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest manifest rows."""
    use_utc(spark)
    return reports.latest_manifests(read_table(spark, root, BATCH_MANIFEST), n)
