"""Streams run hour by hour with stops and a repeated micro-batch, on readings made up for the test."""

import datetime as dt
import json
import os

from plantpulse.operators.ingest import parsed_source
from plantpulse.plans import restarts
from plantpulse.schemas import MESSAGE_SCHEMA
from plantpulse.streaming.hourly import HourlyFeed
from tests.feedfiles import reading

HOUR = 3600


def message(offset, arrived, payload):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=arrived)
    return None, json.dumps(payload).encode(), "t", 0, offset, at, 1


def test_every_reading_is_counted_once_across_stops(spark, tmp_dir):
    rows = [
        (10, reading("a", 5)), (20, reading("a", 15, temperature=99.0)), (3500, reading("a", 3490)),
        (HOUR + 10, reading("a", HOUR + 5, vibration=95.0)), (HOUR + 20, reading("a", 25)),  # an hour late
        (HOUR + 30, reading("a", 3495)),  # late, but its window is still open
        (2 * HOUR + 10, reading("b", 2 * HOUR, temperature=99.0)), (2 * HOUR + 20, {"temperature": 99.0}),
        (3 * HOUR + 10, reading("b", 3 * HOUR, temperature=99.0)), (3 * HOUR + 11, reading("b", 3 * HOUR, temperature=99.0))]
    feed = spark.createDataFrame([message(i, *r) for i, r in enumerate(rows)], MESSAGE_SCHEMA)
    found = {(r.stream, r.device_id, (r.start - dt.datetime(2024, 1, 1)).total_seconds()): (r.expected, r.guaranteed, r.stored)
             for r in restarts.drill(feed, tmp_dir).collect()}
    assert {k[1:]: v for k, v in found.items() if k[0] == "anomalies"} == {
        ("a", 15): (1, 1, 1), ("a", HOUR + 5): (1, 1, 1), ("b", 2 * HOUR): (1, 1, 1), ("b", 3 * HOUR): (2, 2, 2)}
    assert found["30 seconds", "a", 0][:2] == (3, 2) and found["1 minute", "a", 0][:2] == (3, 2)
    assert found["30 seconds", "a", 3480] == (2, 2, 2)
    assert all(guaranteed <= stored <= expected for expected, guaranteed, stored in found.values())
    # The first micro-batch came twice: its second write took the place of the first.
    assert {n for n in os.listdir(f"{tmp_dir}/anomalies/_batch=000000-000000000000") if n.startswith("attempt")} == {"attempt=0", "attempt=1"}


def test_hourly_feed_holds_parsed_readings(spark, tmp_dir):
    feed = HourlyFeed(spark.createDataFrame([message(0, 10, reading("a", 5)), message(1, HOUR, {"temperature": 1.0})], MESSAGE_SCHEMA), tmp_dir)
    assert feed.landed().count() == 0
    for hour in feed.hours:
        feed.land(hour)
    assert sorted((r.offset, r.device_id, r.reason) for r in feed.landed().collect()) == [(0, "a", None), (1, None, "missing_device_id")]
    assert parsed_source(feed.stream()).columns == feed.landed().columns  # the jobs don't parse it again
