"""Loading stored result rows into the results database's tables, checked against its column rules.

The database would refuse a whole load for one text that is too long or one
window stored twice.  Here every row is judged first.  Rows fit to load are
written unchanged, and the others go to a quarantine table with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.operators.table_rules import violation
from plantpulse.schemas import METRIC_KEY
from plantpulse.session import use_utc, work_dir
from plantpulse.sinks.store import current_version, new_version, publish_version
from plantpulse.sources.tables import AGGREGATED_METRICS, ANOMALY_EVENTS, BATCH_MANIFEST, STORED_REGISTRY, read_table

ACCEPTED = "accepted"
REPEATED_WINDOW = "repeated_window"

# Each stored table's column rules, and the key that may occur once.
LOADED = {
    ANOMALY_EVENTS: ("anomaly_events", ()),
    AGGREGATED_METRICS: ("aggregated_metrics", METRIC_KEY),
    BATCH_MANIFEST: ("raw_batch_manifest", ()),
    STORED_REGISTRY: ("device_registry", ()),
}


def judged_rows(rows: DataFrame, rules: str, key: tuple[str, ...] = (), order: str = "id") -> DataFrame:
    """``rows`` with their ``outcome``: accepted, the column that breaks its rule first, or a repeated key.

    Of the rows with an equal ``key`` that break no rule, the one with the
    greatest ``order`` (unique) is accepted.  It is found by aggregation and
    marked by its own ``order``, so a key with very many rows fills no task.
    """
    broken = F.regexp_replace(violation(rows, rules), " too long$", "")
    judged = rows.withColumn("outcome", F.coalesce(broken, F.lit(ACCEPTED)))
    if not key:
        return judged
    newest = judged.filter(F.col("outcome") == ACCEPTED).groupBy(*key).agg(F.max(order).alias(order)).select(order, F.lit(True).alias("_newest"))
    repeated = (F.col("outcome") == ACCEPTED) & F.col("_newest").isNull()
    return judged.join(newest, order, "left").withColumn("outcome", F.when(repeated, REPEATED_WINDOW).otherwise(F.col("outcome"))).select(
        *rows.columns, "outcome")


def load_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the judged rows of all tables under ``root`` and publish them together; returns rows per table and outcome.

    Each table is written in one pass, with a folder per outcome.
    ``loaded_table`` and ``quarantined_rows`` read what the last finished load
    published.  A load that fails leaves the one before in place.
    """
    spark = next(iter(tables.values())).sparkSession
    version = new_version(spark, root)
    for name, rows in tables.items():
        judged_rows(rows, *LOADED[name]).write.partitionBy("outcome").parquet(f"{root}/{version}/{name}")
    publish_version(spark, root, version)
    counts = [_judged(spark, root, name, rows.schema).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "outcome", "rows") for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _judged(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    # The schema is given: a table without rows has no file to take it from.
    with_outcome = T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(with_outcome).parquet(f"{current_version(spark, root)}/{name}")


def loaded_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The accepted rows of one table; only their folder is read."""
    return _judged(spark, root, name, schema).filter(F.col("outcome") == ACCEPTED).drop("outcome")


def quarantined_rows(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of one table that were not loaded, with their reason in ``outcome``."""
    return _judged(spark, root, name, schema).filter(F.col("outcome") != ACCEPTED)


def result_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """All four stored result tables checked and loaded; rows per table and outcome."""
    use_utc(spark)
    return load_tables({name: read_table(spark, root, name) for name in LOADED}, work_dir(spark, "result-load"))


RESULT_TABLES_LOAD_SQL = """
WITH metrics AS (
  SELECT *, CASE WHEN length(device_id) > 64 THEN 'device_id' WHEN length(window_duration) > 16 THEN 'window_duration' END AS broken
  FROM aggregated_metrics),
judged AS (
  SELECT 'anomaly_events' AS table_name, CASE WHEN length(device_id) > 64 THEN 'device_id' WHEN length(anomaly_type) > 64 THEN 'anomaly_type'
         WHEN length(severity) > 16 THEN 'severity' ELSE 'accepted' END AS outcome FROM anomaly_events
  UNION ALL
  SELECT 'aggregated_metrics', coalesce(broken, CASE WHEN id < max(id) OVER (
         PARTITION BY device_id, window_start, window_end, window_duration, broken IS NULL) THEN 'repeated_window' END, 'accepted') FROM metrics
  UNION ALL
  SELECT 'batch_manifest', CASE WHEN length(s3_bucket) > 128 THEN 's3_bucket' WHEN length(s3_key) > 512 THEN 's3_key'
         WHEN length(file_format) > 16 THEN 'file_format' ELSE 'accepted' END FROM batch_manifest
  UNION ALL
  SELECT 'stored_registry', CASE WHEN length(device_id) > 64 THEN 'device_id' WHEN length(device_type) > 64 THEN 'device_type'
         WHEN length(location) > 128 THEN 'location' ELSE 'accepted' END FROM stored_registry)
SELECT table_name, outcome, count(*) AS rows FROM judged GROUP BY ALL
"""
