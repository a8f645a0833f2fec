"""Readings back to broker messages: keyed JSON, and the gateway's topic fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.schemas import MEASURES, READING_FIELDS
from plantpulse.settings import GATEWAY_TOPIC

# Payload time as the sender writes it: UTC, milliseconds, explicit offset.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
PAYLOAD_TIME_OFFSET = "+00:00"


def encode_messages(readings: DataFrame, topic: str, time_col: str = "event_time") -> DataFrame:
    """Readings as broker messages: key = device id bytes (null when empty), value = JSON of the ten fields.

    ``timestamp`` in the payload is ``time_col`` in UTC with milliseconds and
    ``+00:00``; nulls are written as JSON null and non-finite measures as the
    bare tokens ``NaN`` and ``Infinity``, as the parser accepts them.
    """
    ts = F.when(F.col(time_col).isNotNull(),
                F.concat(F.date_format(time_col, PAYLOAD_TIME_FORMAT), F.lit(PAYLOAD_TIME_OFFSET)))
    fields = [ts.alias(n) if n == "timestamp" else F.col(n) for n in READING_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    for m in MEASURES:
        value = F.regexp_replace(value, f'"{m}":"(NaN|-?Infinity)"', f'"{m}":$1')
    return readings.select(
        F.encode(F.nullif(F.col("device_id"), F.lit("")), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def route_topics(readings: DataFrame, base: str = GATEWAY_TOPIC) -> DataFrame:
    """Two rows per reading: topic ``base/<device_id>`` and topic ``base``."""
    topics = F.array(F.concat(F.lit(base + "/"), F.col("device_id")), F.lit(base))
    return readings.select(F.explode(topics).alias("topic"), "reading_id", "raw_payload")


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    """Producer settings: acknowledged by all replicas, 5 retries, 50 ms linger."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "50",
    }


def write_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed messages to Kafka (needs the Kafka connector on the classpath)."""
    writer = messages.select("key", "value").write.format("kafka")
    for k, v in kafka_write_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()
