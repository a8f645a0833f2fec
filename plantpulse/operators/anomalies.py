"""Threshold-breach detection.

A reading breaches a limit when its measure is strictly greater than the
limit.  A null measure gives a null flag; NaN compares greater than every
number in Spark, so a NaN measure breaches.  A reading is an anomaly when
either flag is true; it is CRITICAL when both are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import epoch_bucket_start
from plantpulse.schemas import ANOMALY_COLUMNS
from plantpulse.settings import (
    ANOMALY_TYPE, SEVERITY_CRITICAL, SEVERITY_HIGH, TEMP_THRESHOLD_C, VIBRATION_THRESHOLD_HZ,
)


def flag_breaches(df: DataFrame, temperature: float = TEMP_THRESHOLD_C,
                  vibration: float = VIBRATION_THRESHOLD_HZ) -> DataFrame:
    """Add ``temp_breach`` and ``vibration_breach`` (strict ``>``; null measure gives null)."""
    return df.withColumns({
        "temp_breach": F.col("temperature") > F.lit(float(temperature)),
        "vibration_breach": F.col("vibration") > F.lit(float(vibration)),
    })


def is_anomaly():
    """True when either flag is true; null OR false is not an anomaly."""
    return F.coalesce(F.col("temp_breach") | F.col("vibration_breach"), F.lit(False))


def severity():
    both = F.coalesce(F.col("temp_breach") & F.col("vibration_breach"), F.lit(False))
    return F.when(both, F.lit(SEVERITY_CRITICAL)).otherwise(F.lit(SEVERITY_HIGH))


def detect_anomalies(readings: DataFrame, temperature: float = TEMP_THRESHOLD_C,
                     vibration: float = VIBRATION_THRESHOLD_HZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """One anomaly row per breaching reading, with the limits applied and its severity.

    Columns: device_id, event_timestamp (the event time), the four measures,
    anomaly_type, temp_threshold, vibration_threshold, severity, then ``keep``.
    Stateless, so it runs unchanged on a stream.
    """
    flagged = flag_breaches(readings, temperature, vibration).filter(is_anomaly())
    return flagged.select(
        "device_id",
        F.col("event_time").alias("event_timestamp"),
        "temperature", "humidity", "pressure", "vibration",
        F.lit(ANOMALY_TYPE).alias("anomaly_type"),
        F.lit(float(temperature)).alias("temp_threshold"),
        F.lit(float(vibration)).alias("vibration_threshold"),
        severity().alias("severity"),
        *keep,
    )


def anomaly_columns(df: DataFrame) -> DataFrame:
    return df.select(*ANOMALY_COLUMNS)


def incidents(anomalies: DataFrame, gap_seconds: int = 120, bucket_seconds: int = 3600) -> DataFrame:
    """Each device's successive anomalies joined while pauses last at most ``gap_seconds``.

    Sessions are first built per device and time bucket, so a busy device is
    spread over many tasks.  Sessions that continue across a bucket's edge are
    then joined; a device has at most one of them per gap of time.
    """
    parts = anomalies.groupBy(
        "device_id", epoch_bucket_start(F.col("event_timestamp"), bucket_seconds).alias("_bucket"),
        F.session_window("event_timestamp", f"{gap_seconds} seconds"),
    ).agg(
        F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("anomalies"), F.count_if(F.col("severity") == SEVERITY_CRITICAL).alias("critical"),
        F.max("temperature").alias("peak_temperature"), F.max("vibration").alias("peak_vibration"))
    in_time = Window.partitionBy("device_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    numbered = parts.withColumn("_new", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")).withColumn(
        "_incident", F.sum("_new").over(in_time))
    return numbered.groupBy("device_id", "_incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("anomalies").alias("anomalies"), F.sum("critical").alias("critical"),
        F.max("peak_temperature").alias("peak_temperature"), F.max("peak_vibration").alias("peak_vibration")).drop("_incident")
