"""Alarms of a whole site: times at which several devices of one location breach their limits together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import MICROS_PER_SECOND


def _sweep(pieces: DataFrame, min_devices: int) -> DataFrame:
    """``pieces`` with the stretches of their bucket that they take part in, one row each.

    One pass over a bucket's starts and ends in order of time counts the open
    pieces.  A stretch begins when the count reaches ``min_devices`` and ends
    when it falls below.  A piece belongs to the stretches numbered from the
    one open or next at its start to the last begun at its end, so pieces and
    stretches need no join.
    """
    edges = pieces.select("*", F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(0).alias("closes")), F.struct(F.col("to").alias("at"), F.lit(1).alias("closes")))).alias("edge"))
    # Starts come first: pieces that share only one instant are open together.
    in_time = Window.partitionBy("location", "bucket").orderBy("edge.at", "edge.closes").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("edge.closes") == 0
    counted = edges.withColumn("open", F.sum(F.when(opens, 1).otherwise(-1)).over(in_time))
    marked = counted.withColumns({"begins": opens & (F.col("open") == min_devices), "stops": ~opens & (F.col("open") == min_devices - 1)})
    numbered = marked.withColumns({"begun": F.count_if("begins").over(in_time), "stopped": F.count_if("stops").over(in_time)})
    joined = numbered.groupBy("location", "bucket", "device_id", "from", "to").agg(
        F.max(F.when(opens, F.col("stopped") + 1)).alias("first"), F.max(F.when(~opens, F.col("begun"))).alias("last"),
        F.max("begins").alias("begins"), F.max("stops").alias("stops"), F.max(F.when(opens, F.col("open"))).alias("open"))
    return joined.filter(F.col("first") <= F.col("last")).select("*", F.explode(F.sequence("first", "last")).alias("stretch"))


def site_alarms(incidents: DataFrame, catalog: DataFrame, min_devices: int = 2, bucket_seconds: int = 3600) -> DataFrame:
    """The longest stretches during which at least ``min_devices`` devices of a location have an open incident.

    ``incidents`` holds ``device_id``, ``started_at`` and ``ended_at``, both
    instants included; a device's incidents don't overlap.  Devices without a
    location in the catalog are left out.  ``devices`` counts all that take
    part at any time, ``peak_devices`` the most at one instant.

    Incidents are cut at the bounds of time buckets, so a large location is
    spread over many tasks.  Stretches that touch a bound are then joined;
    a location has at most two of them per bucket.  ``incidents`` is read
    twice, so pass a stored table.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    placed = catalog.filter("location is not null").select("device_id", "location").distinct()
    spans = incidents.select("device_id", F.unix_micros("started_at").alias("start_us"), F.unix_micros("ended_at").alias("end_us")).join(placed, "device_id")
    first, last = (F.expr(f"({c} - pmod({c}, {width})) div {width}") for c in ("start_us", "end_us"))
    cut = spans.select("*", F.explode(F.sequence(first, last)).alias("bucket"))
    pieces = cut.select("location", "device_id", "bucket", F.greatest("start_us", F.col("bucket") * width).alias("from"),
                        F.least("end_us", (F.col("bucket") + 1) * width).alias("to"))
    members = _sweep(pieces, min_devices)

    at_first, at_last = F.col("stretch") == F.col("first"), F.col("stretch") == F.col("last")
    stretches = members.groupBy("location", "bucket", "stretch").agg(
        F.min(F.when(F.col("begins") & at_first, F.col("from"))).alias("from"), F.max(F.when(F.col("stops") & at_last, F.col("to"))).alias("to"),
        F.max(F.when(at_first, F.col("open"))).alias("peak"))
    touches = (F.col("from") == F.col("bucket") * width) | (F.col("to") == (F.col("bucket") + 1) * width)
    in_time = Window.partitionBy("location", F.when(~touches, F.col("from"))).orderBy("from")
    new = F.coalesce(F.col("from") > F.lag("to").over(in_time), F.lit(True))
    alarms = stretches.withColumn("new", new).withColumn("alarm", F.last(F.when(F.col("new"), F.col("from")), ignorenulls=True).over(in_time))

    devices = members.select("location", "bucket", "stretch", "device_id").join(
        alarms.select("location", "bucket", "stretch", "alarm"), ["location", "bucket", "stretch"])
    sizes = devices.select("location", "alarm", "device_id").distinct().groupBy("location", "alarm").agg(F.count("device_id").alias("devices"))
    lengths = alarms.groupBy("location", "alarm").agg(F.max("to").alias("to"), F.max("peak").alias("peak_devices"))
    return lengths.join(sizes, ["location", "alarm"]).select(
        "location", F.timestamp_micros("alarm").alias("started_at"), F.timestamp_micros("to").alias("ended_at"), "devices", "peak_devices")
