"""Dashboard and run-book queries over the stored result tables.

Sorted reports append tie-break columns so results repeat exactly; top-k
reports are planned by Spark as a distributed take-ordered (each task keeps
its own ``n`` best rows before one small merge).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.schemas import METRIC_VALUES
from plantpulse.settings import SEVERITY_CRITICAL, WINDOW_30S

RECENT_COLUMNS = ("device_id", "event_timestamp", "temperature", "vibration", "anomaly_type", "severity")


def _instant(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of)


def recent_anomalies(anomalies: DataFrame, as_of=None, horizon: str = "24 hours") -> DataFrame:
    """Anomalies at or after ``as_of`` minus ``horizon``, newest first; no upper bound."""
    since = _instant(as_of) - F.expr(f"INTERVAL {horizon}")
    return (anomalies.filter(F.col("event_timestamp") >= since)
            .select(*RECENT_COLUMNS)
            .orderBy(F.desc("event_timestamp"), F.asc("device_id")))


def anomaly_counts_by_device(anomalies: DataFrame) -> DataFrame:
    """Stored anomalies per device and the time of the latest, most anomalous first."""
    return (anomalies.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.max("event_timestamp").alias("last_anomaly_at"))
            .orderBy(F.desc("anomaly_count"), F.asc("device_id")))


def device_breach_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies, critical ones and the latest time per device, most anomalous first."""
    return (anomalies.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.count_if(F.col("severity") == F.lit(SEVERITY_CRITICAL)).alias("critical_count"),
                 F.max("event_timestamp").alias("last_anomaly_at"))
            .orderBy(F.desc("anomaly_count"), F.asc("device_id")))


def anomaly_total(anomalies: DataFrame) -> DataFrame:
    """One row: the number of anomaly rows (0 for an empty table)."""
    return anomalies.agg(F.count(F.lit(1)).alias("total"))


def batch_counts(df: DataFrame) -> DataFrame:
    """Rows per micro-batch; a null batch id is a group of its own."""
    return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).orderBy("batch_id")


def latest_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest anomalies; ties by device id, then id."""
    order = [F.desc("event_timestamp"), F.asc("device_id")]
    if "id" in anomalies.columns:
        order.append(F.asc("id"))
    return anomalies.orderBy(*order).limit(n).select(*RECENT_COLUMNS)


def latest_windows(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest windows of both durations; ties by device id, then window start."""
    return (metrics.orderBy(F.desc("window_end"), F.asc("device_id"), F.asc("window_start"))
            .limit(n)
            .select("device_id", "window_start", "window_end", "avg_temperature", "max_vibration", "reading_count"))


def latest_manifests(manifest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest manifest rows; ties by key, then id."""
    order = [F.desc("written_at"), F.asc("s3_key")]
    if "id" in manifest.columns:
        order.append(F.asc("id"))
    return (manifest.orderBy(*order).limit(n)
            .select("batch_id", "s3_bucket", "s3_key", "record_count", "written_at"))


def metric_series(metrics: DataFrame, metric: str = "avg_temperature", duration: str = WINDOW_30S) -> DataFrame:
    """One stored metric of one duration per device over time, as a dashboard plots it."""
    if metric not in METRIC_VALUES:
        raise ValueError(f"metric must be one of {METRIC_VALUES}")
    return (metrics.filter(F.col("window_duration") == F.lit(duration))
            .select("device_id", "window_start", "window_end", F.col(metric).alias("value"))
            .orderBy("device_id", "window_start", "window_end"))


def anomalies_by_hour(anomalies: DataFrame) -> DataFrame:
    """Anomalies and distinct devices per UTC hour and severity."""
    return (anomalies.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_start"), "severity")
            .agg(F.count(F.lit(1)).alias("anomalies"), F.countDistinct("device_id").alias("devices"))
            .orderBy("hour_start", "severity"))


def anomaly_severity_trend(anomalies: DataFrame) -> DataFrame:
    """Per device and UTC hour: anomalies, critical ones and their share, to spot devices that degrade."""
    return (anomalies.groupBy("device_id", F.date_trunc("hour", "event_timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("anomalies"),
                 F.count_if(F.col("severity") == F.lit(SEVERITY_CRITICAL)).alias("critical"))
            .withColumn("critical_share", F.col("critical") / F.col("anomalies"))
            .orderBy("device_id", "hour_start"))
