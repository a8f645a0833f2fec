"""Shape of the physical plans: one parse per row, one shuffle for all window durations."""

import re

from plantpulse.plans import feed
from tests.conftest import data_path


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once_per_row(spark):
    for job in (feed.detect_anomalies, feed.metrics_all_durations, feed.device_registry):
        plan = physical(job(spark, data_path("odd")))
        steps = re.findall(r"from_json\([^\n]*? AS (_\w+)", plan)
        # One parse for every row, and three that only odd rows take; none is copied into a later step.
        assert steps and len(steps) == len(set(steps)), (job.__name__, steps)


def test_all_durations_share_one_shuffle(spark):
    plan = physical(feed.metrics_all_durations(spark, data_path("odd")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_avg" in plan


def test_catalog_join_is_broadcast_when_small(spark):
    plan = physical(feed.enriched_anomalies(spark, data_path("odd")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical(feed.silent_devices(spark, data_path("odd")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<value:binary>" in schemas


def test_spread_only_shuffles_small_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert feed.spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert feed.spread(narrow).rdd.getNumPartitions() == cores
