"""Choosing limits, and finding readings that fixed limits miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.anomalies import flag_breaches, is_anomaly
from plantpulse.schemas import MEASURES

TEMPERATURE_CANDIDATES = tuple(float(t) for t in range(70, 101))
VIBRATION_CANDIDATES = tuple(float(v) for v in range(75, 106))


def _breached(measure: str, candidates: tuple[float, ...]):
    """How many of the rising candidate limits the measure exceeds: none if null, all if NaN."""
    over = F.size(F.filter(F.array(*map(F.lit, candidates)), lambda limit: F.col(measure) > limit))
    return F.when(F.col(measure).isNull(), 0).otherwise(over)


def limit_sweep(readings: DataFrame, temperatures: tuple[float, ...] = TEMPERATURE_CANDIDATES,
                vibrations: tuple[float, ...] = VIBRATION_CANDIDATES) -> DataFrame:
    """Injected spikes caught and missed, and false alarms, for every pair of candidate limits.

    A reading counts once, in the cell that says how many limits of each kind
    it exceeds.  What a pair of limits leaves unreported is the sum of the
    cells up to that pair, so the feed is aggregated once however many pairs
    there are, and only the small grid of cells is summed up.  An empty feed
    gives zeros, and null ``precision`` and ``recall``.
    """
    temperatures, vibrations = tuple(sorted(temperatures)), tuple(sorted(vibrations))
    injected = F.coalesce("simulated_anomaly", F.lit(False))
    cells = readings.groupBy(_breached("temperature", temperatures).alias("t"), _breached("vibration", vibrations).alias("v")).agg(
        F.count_if(injected).alias("injected"), F.count_if(~injected).alias("plain"))
    grid = readings.sparkSession.range(len(temperatures) + 1).select(
        F.col("id").cast("int").alias("t"), F.explode(F.sequence(F.lit(0), F.lit(len(vibrations)))).alias("v"))
    full = grid.join(cells, ["t", "v"], "left").fillna(0, ["injected", "plain"])
    by_t, by_v = Window.partitionBy("v").orderBy("t"), Window.partitionBy("t").orderBy("v")
    counts = ("injected", "plain")
    summed = full.select("t", "v", *[F.sum(c).over(by_t).alias(c) for c in counts]).select(
        "t", "v", *[F.sum(c).over(by_v).alias(c) for c in counts])
    everything = Window.partitionBy()
    rest = summed.select("t", "v", F.col("injected").alias("missed"), *[
        (F.max(c).over(everything) - F.col(c)).alias(name) for c, name in (("injected", "caught"), ("plain", "false_alarms"))])
    limit = lambda candidates, at: F.get(F.array(*map(F.lit, candidates)), F.col(at))
    share = lambda other: F.col("caught") / F.nullif(F.col("caught") + F.col(other), F.lit(0))
    return rest.filter((F.col("t") < len(temperatures)) & (F.col("v") < len(vibrations))).select(
        limit(temperatures, "t").alias("temp_threshold"), limit(vibrations, "v").alias("vibration_threshold"),
        "caught", "missed", "false_alarms", share("false_alarms").alias("precision"), share("missed").alias("recall"))


def device_baselines(readings: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each device's measures over its readings within limits.

    One row per device, with a struct per measure.  Null, NaN and infinity
    are no values.  A measure with fewer than two values, or with equal ones
    only, has a null struct.
    """
    def baseline(measure):
        value = F.when(F.abs(measure) < float("inf"), F.col(measure))
        return F.when(F.min(value) < F.max(value), F.struct(F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev")))

    return flag_breaches(readings).filter(~is_anomaly()).groupBy("device_id").agg(
        *[baseline(m).alias(f"{m}_baseline") for m in MEASURES])


def unusual_readings(before: DataFrame, now: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Measures in ``now`` more than ``deviations`` standard deviations from their device's mean in ``before``.

    One row per reading and measure; ``score`` is negative below the mean.  A
    NaN or infinite measure is no value here.  Devices without a baseline give no rows.
    """
    compared = now.join(device_baselines(before), "device_id")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_baseline").alias("b"))
                         for m in MEASURES])
    off = lambda m: F.abs(m["value"] - m["b"]["mean"])
    far = F.filter(measures, lambda m: (F.abs(m["value"]) < float("inf")) & (off(m) > m["b"]["stddev"] * deviations))
    return compared.select("device_id", "reading_id", "event_time", F.explode(far).alias("m")).select(
        "device_id", "reading_id", "event_time", "m.measure", "m.value", "m.b.mean", "m.b.stddev",
        ((F.col("m.value") - F.col("m.b.mean")) / F.col("m.b.stddev")).alias("score"))
