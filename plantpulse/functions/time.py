"""Time expressions: strict ISO 8601 parsing and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 instant: date, 'T', time of day, optional fraction, optional offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text to a timestamp, or null when it is not one.

    The offset is honoured and text without one is read as UTC, whatever the
    session time zone.  Impossible dates (30 February, hour 24) give null, as
    do bare numbers, day-first dates and words.  The fraction is kept to the
    microsecond.
    """
    with_zone = F.when(text.rlike(_HAS_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_zone.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def epoch_bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (half-open)."""
    width = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def utc_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day and hour of ``ts`` in UTC, as integers.

    The session time zone must be UTC (``plantpulse.session.use_utc``).
    """
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as '30 seconds', '1 minute' or '2 hours'."""
    amount, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale
