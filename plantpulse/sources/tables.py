"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, as ``<root>/<name>.parquet``.
TELEMETRY_MESSAGES = "telemetry_messages"
DEVICE_CATALOG = "device_catalog"
STORED_REGISTRY = "stored_registry"
ARCHIVE_OBJECTS = "archive_objects"
BATCH_MANIFEST = "batch_manifest"
ANOMALY_EVENTS = "anomaly_events"
AGGREGATED_METRICS = "aggregated_metrics"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 0) -> DataFrame:
    """Scan a result table kept in a database; filters and projections are pushed into the query.

    With ``partition_column`` (a numeric column such as ``id``) and its
    bounds, the scan is split into ``partitions`` parallel range queries
    instead of one connection reading the whole table.
    """
    if partition_column and partitions > 1:
        return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, name, properties=properties)
