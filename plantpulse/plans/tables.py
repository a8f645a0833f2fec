"""Jobs that maintain the result tables: appends, merges, de-duplication, exports and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.registry import dated_registry, merge_registry
from plantpulse.plans import feed
from plantpulse.schemas import (
    ANOMALY_COLUMNS, ANOMALY_TABLE_COLUMNS, METRIC_COLUMNS, METRIC_KEY, METRIC_VALUES,
)
from plantpulse.session import use_utc, work_dir
from plantpulse.sinks.dated import DatedTable
from plantpulse.sinks.ids import with_dense_ids
from plantpulse.sinks.store import BatchTable, batch_label, latest_by_key, overwrite_table
from plantpulse.sources.tables import AGGREGATED_METRICS, ANOMALY_EVENTS, STORED_REGISTRY, read_table

RELATIVE_TOLERANCE = 1e-9


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value or 0)


def append_anomalies(stored: DataFrame, detected: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append one batch of detections to the anomaly table at ``table_path``; return the table.

    Stored rows are untouched.  The batch gets ids after the largest stored
    id and is written under its own label, so appending the same batch again
    replaces it instead of adding rows.
    """
    table = BatchTable(stored.sparkSession, table_path, base=stored, id_column="id",
                       first_id=_max_id(stored) + 1, rules="anomaly_events")
    batch = detected.select(*ANOMALY_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
    table.write_batch(batch, batch_label(0, batch_id))
    return table.read(ANOMALY_TABLE_COLUMNS)


def anomaly_store_append(spark: SparkSession, root: str) -> DataFrame:
    """This run's detections appended to the stored anomaly table, each detection once."""
    use_utc(spark)
    stored = read_table(spark, root, ANOMALY_EVENTS)
    batch_id = int(stored.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]) + 1
    path = work_dir(spark, "anomaly-store") + "/anomaly_events"
    return append_anomalies(stored, feed.detected(spark, root), path, batch_id)


def drop_replayed_copies(anomalies: DataFrame) -> DataFrame:
    """Keep the lowest-id row of each set of copies (equal in the ten detection columns).

    Grouping compares null with null and NaN with NaN.  The kept row is taken
    whole with ``min_by``, so its values are unchanged, and the aggregation
    combines per task before the shuffle even for a very large set of copies.
    """
    cols = anomalies.columns
    picked = anomalies.groupBy(*ANOMALY_COLUMNS).agg(F.min_by(F.struct(*cols), F.col("id")).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def anomaly_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The stored anomaly table rewritten without rows a replayed batch stored twice."""
    use_utc(spark)
    stored = read_table(spark, root, ANOMALY_EVENTS)
    path = work_dir(spark, "anomaly-dedup") + "/anomaly_events"
    return overwrite_table(drop_replayed_copies(stored).select(*ANOMALY_TABLE_COLUMNS), path)


def one_stored_row_per_key(stored: DataFrame) -> DataFrame:
    """The stored metrics with one row per window key: the latest stored (then highest id) wins.

    The stored table promises unique ids, not unique keys; this keeps a merge
    or an audit from multiplying rows should a key be stored twice.
    """
    order = F.struct(F.col("ingested_at"), F.col("id"))
    return latest_by_key(stored.withColumn("_order", order), METRIC_KEY, order="_order").select(*stored.columns)


def merge_metrics(stored: DataFrame, computed: DataFrame, path: str) -> DataFrame:
    """Merge computed window metrics into the stored table by window key, with what changes kept under ``path``.

    Keys this run computed take the computed row (and keep the stored id);
    other stored rows stay as they are; new keys get new ids.  Only the days
    that the computed windows touch are written.
    """
    columns = ("id",) + METRIC_COLUMNS + ("ingested_at",)
    table = DatedTable(stored.sparkSession, path, "window_start", columns, base=one_stored_row_per_key(stored))
    known = table.read().select(*METRIC_KEY, "id")
    incoming = computed.select(*METRIC_COLUMNS).join(known, list(METRIC_KEY), "left").persist()
    try:
        numbered, _ = with_dense_ids(incoming.filter(F.col("id").isNull()).drop("id"), _max_id(known) + 1)
        rows = incoming.filter(F.col("id").isNotNull()).unionByName(numbered)
        table.merge(rows.withColumn("ingested_at", F.current_timestamp()), METRIC_KEY)
        return table.read()
    finally:
        incoming.unpersist()


def metrics_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored metrics table after merging this run's 30-second and one-minute metrics."""
    use_utc(spark)
    stored = read_table(spark, root, AGGREGATED_METRICS)
    path = work_dir(spark, "metrics-upsert") + "/aggregated_metrics"
    return merge_metrics(stored, feed.metrics_all_durations(spark, root), path).select(*METRIC_COLUMNS)


def export_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write window metrics as Parquet partitioned by window duration; a rerun replaces its durations.

    Returns the dataset read back, with ``window_duration`` as the folder's text.
    """
    (metrics.select(*METRIC_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_duration").parquet(path))
    back = metrics.sparkSession.read.option("basePath", path).parquet(path)
    return back.withColumn("window_duration", F.col("window_duration").cast("string")).select(*METRIC_COLUMNS)


def processed_metrics_export(spark: SparkSession, root: str) -> DataFrame:
    """Window metrics stored as Parquet partitioned by window duration, read back."""
    path = work_dir(spark, "processed") + "/processed/metrics"
    return export_metrics(feed.metrics_all_durations(spark, root), path)


def _agree(a: Column, b: Column) -> Column:
    both_null = a.isNull() & b.isNull()
    both_nan = F.coalesce(F.isnan(a) & F.isnan(b), F.lit(False))
    close = F.coalesce(
        ~F.isnan(a) & ~F.isnan(b)
        & (F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))),
        F.lit(False))
    return both_null | both_nan | close


def audit_metrics(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored against recomputed metrics for the keys both hold, with ``matches``."""
    if {"id", "ingested_at"} <= set(stored.columns):
        stored = one_stored_row_per_key(stored)
    s = stored.select(*METRIC_KEY, *[F.col(c).alias(f"s_{c}") for c in METRIC_VALUES + ("reading_count",)])
    r = recomputed.select(*METRIC_KEY, *[F.col(c).alias(f"r_{c}") for c in METRIC_VALUES + ("reading_count",)])
    j = s.join(r, list(METRIC_KEY), "inner")
    ok = F.col("s_reading_count") == F.col("r_reading_count")
    for c in METRIC_VALUES:
        ok = ok & _agree(F.col(f"s_{c}"), F.col(f"r_{c}"))
    return j.select(*METRIC_KEY,
                    F.col("s_reading_count").alias("stored_count"),
                    F.col("r_reading_count").alias("recomputed_count"),
                    F.col("s_avg_temperature").alias("stored_avg_temperature"),
                    F.col("r_avg_temperature").alias("recomputed_avg_temperature"),
                    F.coalesce(ok, F.lit(False)).alias("matches"))


def metrics_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored window metrics compared with metrics recomputed from the feed."""
    use_utc(spark)
    return audit_metrics(read_table(spark, root, AGGREGATED_METRICS), feed.metrics_all_durations(spark, root))


def write_registry(spark: SparkSession, root: str) -> DataFrame:
    """The device registry written as a table keyed by device id, read back."""
    path = work_dir(spark, "registry") + "/device_registry"
    return overwrite_table(feed.device_registry(spark, root), path)


def registry_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry merged with this run's readings, written for the next run to merge with."""
    use_utc(spark)
    merged = merge_registry(read_table(spark, root, STORED_REGISTRY), dated_registry(feed.accepted(spark, root)))
    return overwrite_table(merged, work_dir(spark, "registry-merge") + "/device_registry")


def quarantine_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records written to a quarantine table with their reason, read back."""
    path = work_dir(spark, "quarantine") + "/rejected_messages"
    return overwrite_table(feed.rejected_readings(spark, root), path)
