"""Bringing the stored anomalies to new limits, with the breaches that the old limits had missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.anomalies import flag_breaches, is_anomaly, severity
from plantpulse.plans.archive import archive_backfill_anomalies
from plantpulse.schemas import ANOMALY_COLUMNS, ANOMALY_TABLE_COLUMNS, MEASURES
from plantpulse.session import use_utc, work_dir
from plantpulse.settings import TEMP_THRESHOLD_C, VIBRATION_THRESHOLD_HZ
from plantpulse.sinks.dated import DatedTable
from plantpulse.sinks.ids import with_dense_ids
from plantpulse.sources.tables import ANOMALY_EVENTS, read_table

DETECTION = ("device_id", "event_timestamp") + MEASURES


def outdated(temperature: float, vibration: float) -> Column:
    """True for stored rows judged by other limits than these, or by unknown ones."""
    return ~(F.col("temp_threshold").eqNullSafe(F.lit(float(temperature)))
             & F.col("vibration_threshold").eqNullSafe(F.lit(float(vibration))))


def judged_again(anomalies: DataFrame, temperature: float, vibration: float) -> DataFrame:
    """Outdated rows with the new limits and severity, without those that are no anomaly any more; other rows unchanged."""
    old = outdated(temperature, vibration)
    flagged = flag_breaches(anomalies, temperature, vibration).withColumn("_old", old).filter(~F.col("_old") | is_anomaly())
    now = {"temp_threshold": F.lit(float(temperature)), "vibration_threshold": F.lit(float(vibration)), "severity": severity()}
    return flagged.withColumns({c: F.when(F.col("_old"), v).otherwise(F.col(c)) for c, v in now.items()}).select(*anomalies.columns)


def missed_breaches(anomalies: DataFrame, detected: DataFrame, old: Column) -> DataFrame:
    """``detected`` rows, once each, from the hours that hold an ``old`` row, unless ``anomalies`` has the same detection.

    Null equals null and NaN equals NaN.  Both sides are reduced to distinct
    detections first, so one that was stored or archived very often fills no task.
    """
    hour = F.date_trunc("hour", "event_timestamp")
    hours = anomalies.filter(old).select(hour.alias("_hour")).distinct()
    found = detected.withColumn("_hour", hour).join(hours, "_hour", "left_semi").dropDuplicates(list(DETECTION))
    held = anomalies.select(*[F.col(c).alias(f"_{c}") for c in DETECTION]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DETECTION]
    return found.join(held, same, "left_anti").select(*ANOMALY_COLUMNS)


def change_limits(table: DatedTable, detected: DataFrame, temperature: float = TEMP_THRESHOLD_C,
                  vibration: float = VIBRATION_THRESHOLD_HZ) -> DataFrame:
    """Bring the anomaly ``table`` to the given limits; returns the table.

    ``detected`` are the breaches of these limits in the archived readings.
    Only days that hold rows of other limits are read in full and rewritten,
    and all of them are published in one step.  Added rows get ids after the
    greatest stored one and a batch number of their own.  Afterwards no row is
    outdated, so a second run changes nothing.
    """
    stored = table.read()
    old = outdated(temperature, vibration)
    days = table.days_of(stored.filter(old))
    if not days:
        return stored
    last_id, last_batch = stored.agg(F.max("id"), F.max("batch_id")).first()
    touched = table.read_days(days)
    added = missed_breaches(touched, detected, old).persist()
    try:
        numbered, _ = with_dense_ids(added, (last_id or 0) + 1)
        stamped = numbered.withColumns({"batch_id": F.lit((-1 if last_batch is None else last_batch) + 1).cast("long"),
                                        "ingested_at": F.current_timestamp()})
        table.replace_days(judged_again(touched, temperature, vibration).unionByName(stamped), days)
    finally:
        added.unpersist()
    return table.read()


def anomaly_limits_change(spark: SparkSession, root: str) -> DataFrame:
    """The stored anomalies brought to the limits now in force, with the breaches in the archive that older limits had missed."""
    use_utc(spark)
    path = work_dir(spark, "limits-change") + "/anomaly_events"
    table = DatedTable(spark, path, "event_timestamp", ANOMALY_TABLE_COLUMNS, base=read_table(spark, root, ANOMALY_EVENTS))
    return change_limits(table, archive_backfill_anomalies(spark, root))
