"""Schemas of the broker envelope, the reading payload and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker record as a streaming source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The ten fields of one reading, in payload order.
STRING_FIELDS = ("device_id", "device_type", "location", "timestamp")
MEASURES = ("temperature", "humidity", "pressure", "vibration")
READING_FIELDS = STRING_FIELDS + MEASURES + ("simulated_anomaly", "reading_id")

READING_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in STRING_FIELDS]
    + [T.StructField(n, T.DoubleType()) for n in MEASURES]
    + [T.StructField("simulated_anomaly", T.BooleanType()),
       T.StructField("reading_id", T.StringType())]
)

CORRUPT_FIELD = "_corrupt_record"

# Columns of parse_readings, in order.
PARSED_COLUMNS = READING_FIELDS + ("kafka_timestamp", "event_time", "raw_payload", "is_corrupt")

# Columns the anomaly job supplies to the anomaly table.
ANOMALY_COLUMNS = (
    "device_id", "event_timestamp", "temperature", "humidity", "pressure", "vibration",
    "anomaly_type", "temp_threshold", "vibration_threshold", "severity",
)

ANOMALY_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("event_timestamp", T.TimestampType())]
    + [T.StructField(n, T.DoubleType()) for n in MEASURES]
    + [T.StructField("anomaly_type", T.StringType()), T.StructField("temp_threshold", T.DoubleType()),
       T.StructField("vibration_threshold", T.DoubleType()), T.StructField("severity", T.StringType())]
)

# Stored anomaly table: the job's columns plus batch and the store's own.
ANOMALY_TABLE_COLUMNS = ("id",) + ANOMALY_COLUMNS + ("batch_id", "ingested_at")

METRIC_KEY = ("device_id", "window_start", "window_end", "window_duration")
METRIC_VALUES = (
    "avg_temperature", "max_temperature", "min_temperature", "avg_humidity",
    "avg_pressure", "avg_vibration", "max_vibration",
)
METRIC_COLUMNS = METRIC_KEY + METRIC_VALUES + ("reading_count",)
METRIC_TABLE_COLUMNS = ("id",) + METRIC_COLUMNS + ("batch_id", "ingested_at")

MANIFEST_COLUMNS = ("id", "batch_id", "s3_bucket", "s3_key", "record_count", "file_format", "written_at")

# Columns of an archived record, as written to NDJSON.
ARCHIVE_RECORD_COLUMNS = READING_FIELDS + ("raw_payload", "kafka_timestamp", "event_time")
ARCHIVE_PARTITIONS = ("year", "month", "day", "hour")

# An archived record read back from text: times are ISO text without offset.
ARCHIVE_LINE_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields)
    + [T.StructField("raw_payload", T.StringType()),
       T.StructField("kafka_timestamp", T.StringType()),
       T.StructField("event_time", T.StringType())]
)

CATALOG_COLUMNS = ("device_id", "device_type", "location", "registered_at")
