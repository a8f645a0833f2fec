"""A lasting log of parsed readings that several stream jobs follow.

One stream parses the feed and appends every record, rejected ones included,
to a Parquet log.  The other jobs read the log instead of parsing the feed
themselves, each with its own checkpoint and at its own pace.  Spark's file
sink lists a micro-batch's files in one commit, and its file source reads
only listed files, so neither a stop of the writer nor one of a follower
loses or doubles a reading.  A job that first starts later gets the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.ingest import RECORD_COLUMNS, parse_readings, stored_form
from plantpulse.sinks.store import make_folder

LOG_SCHEMA = (
    "topic string, partition int, offset long, device_id string, device_type string, location string, "
    "timestamp string, temperature double, humidity double, pressure double, vibration double, "
    "simulated_anomaly boolean, reading_id string, kafka_timestamp timestamp, event_time timestamp, "
    "raw_payload string, is_corrupt boolean, reason string")
LOG_COLUMNS = tuple(field.split()[0] for field in LOG_SCHEMA.split(", "))


def start_reading_log(source: DataFrame, path: str, trigger: dict | None = None,
                      name: str = "reading_log") -> StreamingQuery:
    """Append the parse of every broker record of ``source`` to the log at ``path``.

    The checkpoint lies inside the log.  Spark skips a micro-batch whose number
    the log already lists, so a log must never meet another checkpoint.
    """
    parsed = stored_form(parse_readings(source, keep=("topic", *RECORD_COLUMNS)))
    return (parsed.select(*LOG_COLUMNS).writeStream.queryName(name).format("parquet")
            .option("checkpointLocation", f"{path.rstrip('/')}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(path))


def follow_reading_log(spark: SparkSession, path: str) -> DataFrame:
    """The log as a stream, which any job of ``streaming.jobs`` takes as its source.

    A micro-batch holds everything logged since the one before.  The files of
    one commit are never split up: a part of them could move the watermark past
    readings in the rest.
    """
    make_folder(spark, path)  # a follower may start before the first commit
    return spark.readStream.schema(LOG_SCHEMA).parquet(path)


def read_reading_log(spark: SparkSession, path: str) -> DataFrame:
    """Everything logged so far, one row per broker record."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
