"""The reading history and the table that merges by day."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantpulse.operators.archive import read_archive
from plantpulse.operators.ingest import parse_readings
from plantpulse.plans import history
from plantpulse.schemas import READING_FIELDS
from plantpulse.sinks import dated
from plantpulse.sources.tables import read_table


def test_history_holds_every_reading_once(spark, odd_dir, tmp_dir):
    archived, messages = read_archive(read_table(spark, odd_dir, "archive_objects")), read_table(spark, odd_dir, "telemetry_messages")
    third = messages.filter("value is not null").limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(900)))).drop("copy")
    received = parse_readings(messages.unionByName(third))
    expected = collections.defaultdict(list)
    for source in (archived, received):
        for r in source.select(*READING_FIELDS, "kafka_timestamp").collect():
            if r.device_id and len(r.device_id) <= 64:
                expected[repr(tuple(r)[:-1])].append(r.kafka_timestamp)
    for _ in range(2):
        rows = history.write_history(history.distinct_readings(archived, received), tmp_dir).collect()
        assert {repr(tuple(r)[:10]): (r.deliveries, r.kafka_timestamp) for r in rows} == {
            k: (len(v), min((t for t in v if t), default=None)) for k, v in expected.items()}
        assert len(rows) == len(expected) and all(r.event_date == r.event_time.date() for r in rows if r.event_time)
    assert max(r.deliveries for r in rows) >= 900


def test_a_merge_rewrites_only_the_days_it_touches(spark, tmp_dir, monkeypatch):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    schema = "k string, at timestamp, v long"
    base = spark.createDataFrame([("a", at(1), 1), ("b", at(2), 1), ("c", at(3), 1), ("d", None, 1)], schema)
    table = dated.DatedTable(spark, f"{tmp_dir}/t", "at", ("k", "at", "v"), base)
    rows = lambda: sorted((r.k, r.v) for r in table.read().collect())
    assert table.merge(spark.createDataFrame([("b", at(2), 2), ("e", at(2, 23), 2)], schema), ("k", "at")) == ["2024-03-02"]
    assert rows() == [("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", 2)]
    assert table.merge(spark.createDataFrame([("c", at(3), 3), ("f", at(4), 3)], schema), ("k", "at")) == ["2024-03-03", "2024-03-04"]
    second = table.folders()["2024-03-02"]
    files = {n: os.stat(f"{tmp_dir}/t/{second}/{n}").st_mtime_ns for n in os.listdir(f"{tmp_dir}/t/{second}")}
    before = rows()
    with monkeypatch.context() as m:  # a merge that stops before it publishes changes nothing
        m.setattr(dated, "write_text", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame([("c", at(3), 4)], schema), ("k", "at"))
    assert rows() == before == [("a", 1), ("b", 2), ("c", 3), ("d", 1), ("e", 2), ("f", 3)]
    table.merge(spark.createDataFrame([("c", at(3), 5)], schema), ("k", "at"))
    assert table.folders()["2024-03-02"] == second and rows()[2] == ("c", 5)
    assert files == {n: os.stat(f"{tmp_dir}/t/{second}/{n}").st_mtime_ns for n in os.listdir(f"{tmp_dir}/t/{second}")}
    assert table.merge(base.limit(0), ("k", "at")) == []
