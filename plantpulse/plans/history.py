"""One history of all readings across runs, from the raw archive and the broker feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.time import parse_iso_instant
from plantpulse.operators.archive import accepted_records, read_archive
from plantpulse.operators.ingest import parse_readings
from plantpulse.schemas import READING_FIELDS
from plantpulse.session import use_utc, work_dir
from plantpulse.sinks.store import current_version, new_version, publish_version
from plantpulse.sources.tables import ARCHIVE_OBJECTS, TELEMETRY_MESSAGES, read_table

HISTORY_COLUMNS = READING_FIELDS + ("kafka_timestamp", "event_time", "deliveries", "event_date")


def distinct_readings(*sources: DataFrame) -> DataFrame:
    """Each reading once, whichever ``sources`` hold it, with its earliest broker time and its number of ``deliveries``.

    Copies agree in all ten fields, null with null and NaN with NaN.  Copies
    are counted inside each task first, so one reading repeated very often
    reaches the shuffle as a few rows.
    """
    rows = None
    for source in sources:
        part = accepted_records(source).select(*READING_FIELDS, "kafka_timestamp")
        rows = part if rows is None else rows.unionByName(part)
    once = rows.groupBy(*READING_FIELDS).agg(F.min("kafka_timestamp").alias("kafka_timestamp"), F.count(F.lit(1)).alias("deliveries"))
    timed = once.withColumn("event_time", F.coalesce(parse_iso_instant(F.col("timestamp")), F.col("kafka_timestamp")))
    return timed.withColumn("event_date", F.to_date("event_time")).select(*HISTORY_COLUMNS)


def write_history(readings: DataFrame, root: str) -> DataFrame:
    """Write the history under ``root`` by day, publish it in place of the one before, and return it read back."""
    spark = readings.sparkSession
    version = new_version(spark, root)
    readings.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{root}/{version}")
    publish_version(spark, root, version)
    return spark.read.schema(readings.schema).parquet(current_version(spark, root)).select(*HISTORY_COLUMNS)


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """The archived readings and the broker feed as one history by day."""
    use_utc(spark)
    archived = read_archive(read_table(spark, root, ARCHIVE_OBJECTS))
    received = parse_readings(read_table(spark, root, TELEMETRY_MESSAGES))
    return write_history(distinct_readings(archived, received), work_dir(spark, "reading-history"))
