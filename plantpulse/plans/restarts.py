"""A recovery drill: do stream jobs that stop, resume and get a micro-batch twice still count every reading once?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.operators.anomalies import detect_anomalies
from plantpulse.operators.ingest import accepted_readings
from plantpulse.session import use_utc, work_dir
from plantpulse.settings import WATERMARK_DELAY, WINDOW_1M, WINDOW_30S
from plantpulse.sinks.store import BatchTable
from plantpulse.sources.tables import TELEMETRY_MESSAGES, read_table
from plantpulse.streaming import jobs
from plantpulse.streaming.hourly import AT_ONCE, HourlyFeed, run_hourly

ANOMALIES = "anomalies"
WINDOW_SECONDS = {WINDOW_30S: 30, WINDOW_1M: 60}
ACCOUNT_KEY = ("stream", "device_id", "start")


def _window_start(seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_micros("event_time") / (seconds * 1_000_000)) * seconds)


def expected_counts(parsed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """What each stream must store: ``expected`` in all, of which ``guaranteed`` arrive before their window closes.

    A window closes for good once the readings of earlier hours have passed
    its end by the watermark ``delay``.  Anomalies are never late.
    """
    readings = accepted_readings(parsed).withColumn("hour", F.date_trunc("hour", "kafka_timestamp"))
    # One row per hour, so the running maximum over all of them is small.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = readings.groupBy("hour").agg(F.max("event_time").alias("newest")).select(
        "hour", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("mark"))
    windows = F.explode(F.array(*[F.struct(F.lit(name).alias("stream"), _window_start(s).alias("start"), F.lit(s).alias("seconds"))
                                  for name, s in WINDOW_SECONDS.items()]))
    timed = readings.join(marks, "hour").select("device_id", "mark", windows.alias("w")).select("device_id", "mark", "w.*")
    on_time = F.col("mark").isNull() | (F.col("mark") < F.col("start") + F.make_dt_interval(secs=F.col("seconds")))
    counted = timed.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("expected"), F.count_if(on_time).alias("guaranteed"))
    found = detect_anomalies(readings).groupBy("device_id", F.col("event_timestamp").alias("start")).agg(
        F.count(F.lit(1)).alias("expected"))
    return counted.unionByName(found.select(F.lit(ANOMALIES).alias("stream"), "device_id", "start", "expected", F.col("expected").alias("guaranteed")))


def stored_counts(spark: SparkSession, base: str) -> DataFrame:
    """What the streams' tables under ``base`` hold, by the same key."""
    counts = spark.createDataFrame([], "stream string, device_id string, start timestamp, stored long")
    for name in WINDOW_SECONDS:
        if BatchTable(spark, f"{base}/{name}").written() is not None:
            counts = counts.unionByName(jobs.read_metrics_table(spark, f"{base}/{name}").select(
                F.lit(name).alias("stream"), "device_id", F.col("window_start").alias("start"), F.col("reading_count").alias("stored")))
    anomalies = BatchTable(spark, f"{base}/{ANOMALIES}").written()
    if anomalies is not None:
        counts = counts.unionByName(anomalies.select(
            F.lit(ANOMALIES).alias("stream"), "device_id", F.col("event_timestamp").alias("start"), F.lit(1).cast("long").alias("stored")))
    return counts


def account(parsed: DataFrame, base: str) -> DataFrame:
    """Per stream, device and start: the ``expected``, ``guaranteed`` and ``stored`` readings."""
    expected = expected_counts(parsed).withColumn("stored", F.lit(0).cast("long"))
    stored = stored_counts(parsed.sparkSession, base).withColumns({c: F.lit(0).cast("long") for c in ("expected", "guaranteed")})
    return expected.unionByName(stored).groupBy(*ACCOUNT_KEY).agg(*[F.sum(c).alias(c) for c in ("expected", "guaranteed", "stored")])


def drill(messages: DataFrame, base: str, redeliver: bool = True) -> DataFrame:
    """Run the anomaly and window streams hour by hour with two stops, and account for every reading."""
    starts = {ANOMALIES: lambda feed, checkpoint: jobs.start_anomaly_stream(
        feed, f"{base}/{ANOMALIES}", checkpoint, f"{base}/rejected_messages", AT_ONCE)}
    for duration in WINDOW_SECONDS:
        starts[duration] = lambda feed, checkpoint, duration=duration: jobs.start_metrics_stream(
            feed, duration, f"{base}/{duration}", checkpoint, AT_ONCE, name=f"drill_{WINDOW_SECONDS[duration]}")
    feed = HourlyFeed(messages, f"{base}/feed")
    run_hourly(feed, starts, f"{base}/checkpoints", stop_after={0, len(feed.hours) // 2}, redeliver=redeliver)
    return account(feed.landed(), base)


def stream_restart_replay(spark: SparkSession, root: str) -> DataFrame:
    """The drill over the whole broker feed."""
    use_utc(spark)
    return drill(read_table(spark, root, TELEMETRY_MESSAGES), work_dir(spark, "restart-drill"))
