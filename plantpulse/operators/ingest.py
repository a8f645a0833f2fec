"""From broker records to parsed, accepted readings.

``decode_envelope`` keeps the payload text and broker time, ``parse_readings``
turns the payload into the ten reading fields plus event time, and
``split_rejected`` sets aside rows that cannot become a valid reading, with a
reason, so that detection and windows never see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.payload import with_parsed_payload
from plantpulse.functions.time import parse_iso_instant
from plantpulse.schemas import READING_FIELDS
from plantpulse.settings import MAX_DEVICE_ID_LENGTH

# Columns of the envelope kept beside a reading to identify and order its record.
RECORD_COLUMNS = ("partition", "offset")

REASON_UNPARSABLE = "unparsable"
REASON_MISSING_DEVICE = "missing_device_id"
REASON_DEVICE_TOO_LONG = "device_id_too_long"


def decode_envelope(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload bytes as UTF-8 text (``json_value``) and the broker time (``kafka_timestamp``).

    The key, topic, partition and offset are dropped unless named in ``keep``.
    Text is passed on unchanged: a null value stays null and an empty one empty.
    """
    return messages.select(
        F.col("value").cast("string").alias("json_value"),
        F.col("timestamp").alias("kafka_timestamp"),
        *[F.col(c) for c in keep],
    )


def with_event_time(df: DataFrame, field: str = "timestamp", fallback: str = "kafka_timestamp") -> DataFrame:
    """Add ``event_time`` and ``time_source`` ('payload' or 'broker')."""
    parsed = parse_iso_instant(F.col(field))
    return df.withColumns({
        "event_time": F.coalesce(parsed, F.col(fallback)),
        "time_source": F.when(parsed.isNotNull(), F.lit("payload")).otherwise(F.lit("broker")),
    })


def parse_readings(messages: DataFrame, keep: tuple[str, ...] = RECORD_COLUMNS,
                   with_time_source: bool = False) -> DataFrame:
    """Parse every broker record into a reading; one row per record, corrupt ones marked.

    Output: the ten reading fields, ``kafka_timestamp``, ``event_time``,
    ``raw_payload`` (the payload text) and ``is_corrupt``, then the envelope
    columns in ``keep`` (partition and offset by default, which identify and
    order records).  With ``with_time_source`` a ``time_source`` column says
    whether ``event_time`` came from the payload or the broker.
    """
    decoded = messages.select(
        F.col("value").cast("string").alias("raw_payload"),
        F.col("timestamp").alias("kafka_timestamp"),
        *[F.col(c) for c in keep],
    )
    parsed = with_parsed_payload(decoded, "raw_payload")
    parsed = parsed.withColumn("_payload_time", parse_iso_instant(F.col("_p.timestamp")))
    payload_time = F.col("_payload_time")
    cols = [F.col(f"_p.{n}").alias(n) for n in READING_FIELDS] + [
        F.col("kafka_timestamp"),
        F.coalesce(payload_time, F.col("kafka_timestamp")).alias("event_time"),
        F.col("raw_payload"),
        F.col("_p.is_corrupt").alias("is_corrupt"),
        F.col("_p.not_object").alias("_not_object"),
    ]
    if with_time_source:
        cols.append(F.when(payload_time.isNotNull(), F.lit("payload")).otherwise(F.lit("broker")).alias("time_source"))
    cols += [F.col(c) for c in keep]
    return parsed.select(*cols)


def parsed_source(source: DataFrame) -> DataFrame:
    """``source`` parsed; a log of readings that are parsed already is left as it is."""
    return source if "raw_payload" in source.columns else parse_readings(source)


def rejection_reason(df: DataFrame) -> Column:
    """Why a parsed row cannot be a reading, or null when it can; the first match wins."""
    device = F.col("device_id")
    return (
        F.when(F.col("_not_object"), F.lit(REASON_UNPARSABLE))
        .when(device.isNull() | (device == F.lit("")), F.lit(REASON_MISSING_DEVICE))
        .when(F.char_length(device) > F.lit(MAX_DEVICE_ID_LENGTH), F.lit(REASON_DEVICE_TOO_LONG))
    )


def with_rejection(parsed: DataFrame) -> DataFrame:
    """``parse_readings`` output with ``reason``; a stored parse that already has it is left as it is."""
    if "reason" in parsed.columns:
        return parsed
    if "_not_object" not in parsed.columns:
        raise ValueError("needs the output of parse_readings, or a stored copy of with_rejection(...)")
    return parsed.withColumn("reason", rejection_reason(parsed))


def rejected_readings(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_readings`` that cannot become a valid reading, with their reason."""
    return with_rejection(parsed).filter(F.col("reason").isNotNull())


def accepted_readings(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_readings`` that are valid readings; the complement of ``rejected_readings``."""
    return with_rejection(parsed).filter(F.col("reason").isNull()).drop("reason", "_not_object")


def stored_form(parsed: DataFrame) -> DataFrame:
    """The parse with ``reason`` and without helper columns, ready to store once and reuse."""
    return with_rejection(parsed).drop("_not_object")


def split_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: two complementary filters over one parse."""
    return accepted_readings(parsed), rejected_readings(parsed)


def public_parsed(parsed: DataFrame) -> DataFrame:
    """``parse_readings`` output without the internal helper column."""
    return parsed.drop("_not_object")
