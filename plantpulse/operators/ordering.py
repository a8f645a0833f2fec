"""Arrival-order analysis: each reading against the newest event time before it.

The high-water mark of a reading is the greatest event time among readings
strictly before it in broker order (broker time, partition, offset).  A
global running maximum is a prefix scan; done with one unpartitioned window
it would put the whole feed in one task.  Here it is distributed:

1. Exact copies of a record (same broker time, partition and offset) are
   collapsed to one row with a copy count; copies count as before each
   other, so a record with copies includes its own event time.  Collapsing
   first also means no group of copies, however large, lands in one task.
2. Records are cut into fixed buckets of broker time, a second by default, so
   a task's size depends on the bucket and not on the length of the feed.
3. The buckets' maxima give every bucket the maximum of all buckets before
   it, first within spans of buckets, then over the spans.
4. Inside each bucket a running window gives the maximum before each row.
5. Late records are expanded back to one row per copy, in chunks, so a
   huge copy count never builds one large array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import seconds_between

ORDER_COLUMNS = ("kafka_timestamp", "partition", "offset")
LATE_COLUMNS = ("device_id", "reading_id", "event_time", "kafka_timestamp", "high_water", "behind_seconds")
COPY_CHUNK = 1 << 16
BUCKET_SECONDS = 1
BUCKETS_PER_SPAN = 3600


def _before_buckets(maxima: DataFrame) -> DataFrame:
    """``_bucket`` and ``_before``, the greatest ``_max`` of all earlier buckets."""
    earlier = (Window.unboundedPreceding, -1)
    spans = maxima.withColumn("_span", F.floor(F.col("_bucket") / BUCKETS_PER_SPAN))
    # One row per span (an hour of one-second buckets), so one task can order them all.
    ends = spans.groupBy("_span").agg(F.max("_max").alias("_span_max")).select(
        F.col("_span").alias("_of"), F.max("_span_max").over(Window.orderBy("_span").rowsBetween(*earlier)).alias("_before_span"))
    inside = F.max("_max").over(Window.partitionBy("_span").orderBy("_bucket").rowsBetween(*earlier))
    return spans.withColumn("_inside", inside).join(ends, F.col("_span") == F.col("_of"), "left").select(
        F.col("_bucket").alias("_key"), F.greatest("_before_span", "_inside").alias("_before"))


def with_high_water(records: DataFrame, value: str = "event_time",
                    order: tuple[str, ...] = ORDER_COLUMNS, copies: str = "copies",
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``high_water``: the greatest ``value`` among rows strictly before each row in ``order``.

    ``order`` starts with a time.  ``records`` holds one row per distinct
    ``order`` key; ``copies`` > 1 means the record was delivered several
    times, and then its own value counts as before it.
    """
    cut = records.withColumn("_bucket", F.floor(F.unix_micros(order[0]) / (bucket_seconds * 1_000_000)))
    before = _before_buckets(cut.groupBy("_bucket").agg(F.max(value).alias("_max")))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = cut.withColumn("_before_row", F.max(value).over(inside))
    # Records without a time come first; nothing is before their bucket, which the join leaves null.
    joined = scanned.join(before, F.col("_bucket") == F.col("_key"), "left")
    own = F.when(F.col(copies) > 1, F.col(value))
    return joined.withColumn("high_water", F.greatest("_before", "_before_row", own)).drop(
        "_bucket", "_key", "_before", "_before_row")


def collapse_copies(readings: DataFrame, order: tuple[str, ...] = ORDER_COLUMNS,
                    cols: tuple[str, ...] = ("device_id", "reading_id", "event_time")) -> DataFrame:
    """One row per record with its copy count; copies share their payload, so any copy's values serve."""
    return readings.groupBy(*order).agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def expand_copies(df: DataFrame, copies: str = "copies", chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy.

    Records with at most ``chunk`` copies expand where they are.  Larger ones
    are cut into chunks first and the chunks spread over tasks, so no single
    generated array or task holds a huge copy count; only those rare records
    are shuffled.
    """
    n = F.col(copies)
    small = df.filter(n <= chunk).withColumn("_one", F.explode(F.array_repeat(F.lit(1), n.cast("int"))))
    big = df.filter(n > chunk)
    chunks = big.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
    sized = chunks.withColumn("_n", F.least(F.lit(chunk), n - F.col("_chunk") * F.lit(chunk)).cast("int"))
    spread = (sized.repartition("_chunk", *ORDER_COLUMNS)
              .withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_n"))))
              .drop("_chunk", "_n"))
    return small.unionByName(spread).drop("_one")


def late_readings(readings: DataFrame, delay: str = "2 minutes",
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Readings whose event time is at least ``delay`` behind the high-water mark before them.

    One row per late reading, copies included, with ``high_water`` and
    ``behind_seconds`` (high water minus event time).  The first reading is
    never late; a reading dated in the future raises the mark for all after it.
    """
    records = collapse_copies(readings)
    marked = with_high_water(records, bucket_seconds=bucket_seconds)
    late = marked.filter(F.col("event_time") <= F.col("high_water") - F.expr(f"INTERVAL {delay}"))
    out = expand_copies(late)
    return out.select("device_id", "reading_id", "event_time", "kafka_timestamp", "high_water",
                      seconds_between(F.col("high_water"), F.col("event_time")).alias("behind_seconds"))
