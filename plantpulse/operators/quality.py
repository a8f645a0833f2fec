"""Feed-quality checks: totals, duplicates, arrival lag and detection agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import seconds_between
from plantpulse.operators.anomalies import flag_breaches, is_anomaly
from plantpulse.operators.ingest import with_rejection
from plantpulse.schemas import MEASURES, READING_FIELDS

# Relative rank error of the percentile sketch is 1 / LAG_ACCURACY (0.1%, well inside a 1%
# tolerance), which keeps each per-device sketch small for fleets of many devices.
LAG_ACCURACY = 1_000


def feed_totals(parsed: DataFrame) -> DataFrame:
    """One row: all messages, accepted readings and accepted readings flagged as injected."""
    ok = with_rejection(parsed).select(
        F.col("reason").isNull().alias("ok"),
        F.coalesce(F.col("simulated_anomaly"), F.lit(False)).alias("inj"))
    return ok.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ok")).alias("readings"),
        F.count_if(F.col("ok") & F.col("inj")).alias("injected"),
    )


def detection_vs_injection(readings: DataFrame) -> DataFrame:
    """Per device: readings, detected and injected, detected only, injected only."""
    f = flag_breaches(readings).select(
        "device_id", is_anomaly().alias("det"),
        F.coalesce(F.col("simulated_anomaly"), F.lit(False)).alias("inj"))
    return f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("det") & F.col("inj")).alias("both"),
        F.count_if(F.col("det") & ~F.col("inj")).alias("detected_only"),
        F.count_if(~F.col("det") & F.col("inj")).alias("injected_only"),
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Reading ids seen more than once, with copies, distinct records and arrival span.

    Spark plans the distinct count as an aggregation on (reading id, record)
    first, so even one reading id with a huge number of copies is combined
    before any task has to hold it.
    """
    return (readings.filter(F.col("reading_id").isNotNull())
            .groupBy("reading_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("partition", "offset").alias("distinct_offsets"),
                 F.min("kafka_timestamp").alias("first_received"),
                 F.max("kafka_timestamp").alias("last_received"))
            .filter(F.col("copies") > 1))


def arrival_lag_quantiles(readings: DataFrame, percentiles=(0.5, 0.9, 0.99),
                          accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Per device: count, approximate lag percentiles and the exact maximum lag (seconds).

    Only readings timed by their payload count; lag is broker time minus
    event time, negative for readings dated ahead.  The percentile sketch is
    merged across tasks, so a device that sends most of the feed is never
    gathered into one task.
    """
    lag = (readings.filter(F.col("time_source") == F.lit("payload"))
           .select("device_id", seconds_between(F.col("kafka_timestamp"), F.col("event_time")).alias("lag")))
    q = F.percentile_approx("lag", list(percentiles), accuracy)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    agg = lag.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"),
                                       F.max("lag").alias("max_lag_seconds"))
    return agg.select("device_id", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                      "max_lag_seconds")


def device_health(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per reporting device: volume, breaches, data quality and registration.

    One aggregation over the readings (combined per task before the shuffle)
    gives a row per device; only that row meets the catalog.
    """
    f = flag_breaches(readings)
    per_device = f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_anomaly()).alias("anomalies"),
        F.count_if(F.coalesce(F.col("temp_breach") & F.col("vibration_breach"), F.lit(False))).alias("critical"),
        F.count_if(F.coalesce(F.col("simulated_anomaly"), F.lit(False))).alias("injected"),
        F.count_if(F.col("is_corrupt")).alias("corrupt_readings"),
        F.count_if(F.col("time_source") == F.lit("broker")).alias("broker_timed"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    registered = catalog.select("device_id", F.lit(True).alias("_registered"))
    return per_device.join(registered, "device_id", "left").select(
        "device_id", "readings", "anomalies", "critical", "injected", "corrupt_readings", "broker_timed",
        (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"),
        "first_seen", "last_seen", F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"))


def feed_quality_by_hour(parsed: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Per UTC hour of broker time: messages, accepted readings and each kind of fault.

    ``delayed`` counts accepted readings timed by their payload that reached
    the broker more than ``delay_seconds`` after their event time.
    """
    r = with_rejection(parsed)
    ok = F.col("reason").isNull()
    lag = seconds_between(F.col("kafka_timestamp"), F.col("event_time"))
    return (r.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(ok).alias("readings"),
                 F.count_if(F.col("reason") == F.lit("unparsable")).alias("unparsable"),
                 F.count_if(F.col("reason") == F.lit("missing_device_id")).alias("missing_device_id"),
                 F.count_if(F.col("reason") == F.lit("device_id_too_long")).alias("device_id_too_long"),
                 F.count_if(ok & F.col("is_corrupt")).alias("corrupt_readings"),
                 F.count_if(ok & (F.col("time_source") == F.lit("broker"))).alias("broker_timed"),
                 F.count_if(ok & (F.col("time_source") == F.lit("payload"))
                            & (lag > F.lit(float(delay_seconds)))).alias("delayed"))
            .orderBy("hour_start"))


def silence_gaps(readings: DataFrame, min_gap_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Per device, stretches longer than ``min_gap_seconds`` between consecutive event times.

    Each device's readings are cut into event-time buckets (an hour by
    default).  Gaps inside a bucket come from a window over that bucket
    alone; gaps across buckets come from a second window over the buckets'
    first and last times, one row per device and bucket.  A device sending
    most of the feed is therefore spread over many tasks, never one.
    """
    from pyspark.sql import Window

    from plantpulse.functions.time import epoch_bucket_start

    times = (readings.filter(F.col("event_time").isNotNull())
             .select("device_id", "event_time").distinct()
             .withColumn("_bucket", epoch_bucket_start(F.col("event_time"), bucket_seconds)))
    inside = Window.partitionBy("device_id", "_bucket").orderBy("event_time")
    within = (times.withColumn("gap_start", F.lag("event_time").over(inside))
              .filter(F.col("gap_start").isNotNull())
              .select("device_id", "gap_start", F.col("event_time").alias("gap_end")))
    bounds = times.groupBy("device_id", "_bucket").agg(F.min("event_time").alias("first"),
                                                       F.max("event_time").alias("last"))
    across = (bounds.withColumn("gap_start", F.lag("last").over(Window.partitionBy("device_id").orderBy("_bucket")))
              .filter(F.col("gap_start").isNotNull())
              .select("device_id", "gap_start", F.col("first").alias("gap_end")))
    gaps = within.unionByName(across).withColumn("gap_seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.filter(F.col("gap_seconds") > F.lit(float(min_gap_seconds))).orderBy("device_id", "gap_start")


def payload_fields(parsed: DataFrame) -> DataFrame:
    """Every field that payloads hold, by JSON type, with its messages and when they were received.

    Takes parsed records whose payload is a JSON object.  Only the object's
    own fields count.  Of a name given twice one value counts.  An object that
    repeats a name inside a nested one has no variant form; there a value's
    type is told by its first character.
    """
    once = F.spark_partition_id() >= 0  # keeps each parse in a projection of its own
    read = lambda kind: F.from_json("raw_payload", f"map<string,{kind}>", {"allowSingleQuotes": "false"})
    rows = parsed.select("raw_payload", "kafka_timestamp", F.when(once, read("variant")).alias("values"))
    rows = rows.withColumn("texts", F.when(once & F.col("values").isNull(), read("string")))

    def typed(name):
        kind = F.coalesce(F.schema_of_variant(F.col("values")[name]), F.lit("VOID"))
        return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))

    def guessed(name):
        text = F.col("texts")[name]
        return (F.when(text.isNull(), "null").when(text.startswith("{"), "object").when(text.startswith("["), "array")
                .when(text.isin("true", "false"), "boolean").when(text.rlike(r"^-?[0-9.]+([eE][+-]?[0-9]+)?\z"), "number").otherwise("string"))

    def fields(values, kind):
        return F.transform(F.array_distinct(F.map_keys(values)), lambda k: F.struct(k.alias("field"), kind(k).alias("json_type")))

    found = rows.select("kafka_timestamp", F.explode(F.coalesce(fields("values", typed), fields("texts", guessed))).alias("f"))
    return found.groupBy("f.field", "f.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_timestamp").alias("first_received"), F.max("kafka_timestamp").alias("last_received"),
    ).select("field", "json_type", F.col("field").isin(*READING_FIELDS).alias("in_schema"), "messages", "first_received", "last_received")


def measure_drift(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per device and measure, how many standard deviations the mean has moved between two sets of readings.

    Null and NaN are no values.  ``shift`` is null without a mean on both
    sides or without spread before.
    """
    side = lambda readings, is_now: readings.select(
        "device_id", F.lit(is_now).alias("is_now"), *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MEASURES])
    both = side(before, False).unionByName(side(now, True))

    def summary(measure):
        old, new = F.when(~F.col("is_now"), F.col(measure)), F.when(F.col("is_now"), F.col(measure))
        spread = F.when(F.min(old) == F.max(old), F.lit(0.0)).otherwise(F.stddev_samp(old))
        return F.struct(
            F.lit(measure).alias("measure"), F.count(old).alias("before_count"), F.count(new).alias("now_count"),
            F.avg(old).alias("before_mean"), F.avg(new).alias("now_mean"), F.when(F.count(old) > 1, spread).alias("before_stddev"))

    rows = both.groupBy("device_id").agg(F.array(*[summary(m) for m in MEASURES]).alias("m")).select("device_id", F.explode("m").alias("m"))
    moved = F.when(F.col("before_stddev") > 0, (F.col("now_mean") - F.col("before_mean")) / F.col("before_stddev"))
    return rows.select("device_id", "m.*").filter("before_count + now_count > 0").withColumn("shift", moved)
