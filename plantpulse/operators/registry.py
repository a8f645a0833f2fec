"""Device registry from the feed, and joins with the device catalog.

Catalog joins are left joins on the exact device id.  Spark broadcasts the
catalog when its measured size is under the broadcast threshold and otherwise
sort-merges, splitting a hot device's partition under adaptive execution.
Where only counts are needed the feed is aggregated per device first, so
what reaches the join is one row per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.settings import DEFAULT_DEVICE_TYPE

ATTRIBUTES = ("device_type", "location")


def _latest_non_null(col: str):
    order = F.struct("event_time", "kafka_timestamp", "partition", "offset")
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def device_registry(readings: DataFrame) -> DataFrame:
    """One row per device: latest non-null type and location, first and last seen, count.

    "Latest" is the greatest event time, ties broken by broker time,
    partition and offset.  A device that never states a type is
    ``generic-sensor``.
    """
    return readings.groupBy("device_id").agg(
        F.coalesce(_latest_non_null("device_type"), F.lit(DEFAULT_DEVICE_TYPE)).alias("device_type"),
        _latest_non_null("location").alias("location"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )


def dated_registry(readings: DataFrame) -> DataFrame:
    """``device_registry`` with the event time of the reading that stated each attribute.

    An attribute no reading states is null, and so is its time.
    """
    order = F.struct("event_time", "kafka_timestamp", "partition", "offset")
    stated = [F.max_by(F.struct(F.col(a).alias("value"), F.col("event_time").alias("at")), F.when(F.col(a).isNotNull(), order)).alias(a)
              for a in ATTRIBUTES]
    found = readings.groupBy("device_id").agg(
        *stated, F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count(F.lit(1)).alias("readings"))
    attributes = [c for a in ATTRIBUTES for c in (F.col(f"{a}.value").alias(a), F.col(f"{a}.at").alias(f"{a}_at"))]
    return found.select("device_id", *attributes, "first_seen", "last_seen", "readings")


def merge_registry(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Combine two dated registries of separate readings; one row per device in either.

    Of two values of an attribute the later stated one wins, the current one
    on equal times.  A value without a time loses to any other.  Spans widen
    and counts add up, so the order in which readings arrive doesn't matter.
    """
    both = previous.withColumn("_run", F.lit(0)).unionByName(current.withColumn("_run", F.lit(1)))
    latest = [F.max_by(F.struct(F.col(a).alias("value"), F.col(f"{a}_at").alias("at")),
                       F.when(F.col(a).isNotNull(), F.struct(f"{a}_at", "_run"))).alias(a) for a in ATTRIBUTES]
    merged = both.groupBy("device_id").agg(
        *latest, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("readings").alias("readings"))
    return merged.select(
        "device_id",
        F.coalesce("device_type.value", F.lit(DEFAULT_DEVICE_TYPE)).alias("device_type"), F.col("device_type.at").alias("device_type_at"),
        F.col("location.value").alias("location"), F.col("location.at").alias("location_at"),
        "first_seen", "last_seen", "readings")


def enrich_with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``registered``, ``device_type`` and ``location`` from the catalog; rows are never lost or multiplied.

    The catalog holds each device id once, so the left join keeps one row per input row.
    """
    dim = catalog.select("device_id", F.lit(True).alias("registered"),
                         F.col("device_type").alias("_cat_type"), F.col("location").alias("_cat_location"))
    base = df.drop(*[c for c in ("registered", "device_type", "location") if c in df.columns])
    joined = base.join(dim, "device_id", "left")
    return joined.select(*base.columns,
                         F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
                         F.col("_cat_type").alias("device_type"),
                         F.col("_cat_location").alias("location"))


def anomalies_by_location(anomalies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Anomalies and distinct devices per catalog location and severity.

    Unregistered devices and null catalog locations share the null location.
    """
    per_device = anomalies.groupBy("device_id", "severity").agg(F.count(F.lit(1)).alias("n"))
    located = per_device.join(catalog.select("device_id", "location"), "device_id", "left")
    return located.groupBy("location", "severity").agg(
        F.sum("n").cast("long").alias("anomalies"),
        F.countDistinct("device_id").alias("devices"))


def silent_devices(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalog devices whose exact id sent no accepted reading."""
    reporting = readings.select("device_id").distinct()
    return catalog.join(reporting, "device_id", "left_anti").select(
        "device_id", "device_type", "location", "registered_at")


def unregistered_devices(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reporting devices whose exact id is not in the catalog, with volume and span."""
    per_device = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return per_device.join(catalog.select("device_id"), "device_id", "left_anti")
