"""Jobs that follow the shared log of readings, with stops in between; the readings are made up for the tests."""

import datetime as dt
import json
import os
from plantpulse.operators.anomalies import detect_anomalies
from plantpulse.plans import archive
from tests.conftest import data_path

NOW = {"availableNow": True}
START = dt.datetime(2024, 1, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def finish(*queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_replay_publishes_every_archived_reading_once(spark):
    sent = []

    def record(messages, servers, topic):
        sent.extend((servers, topic, r.key, json.loads(r.value)["reading_id"]) for r in messages.collect())

    root = data_path("sf0.001")
    archive.publish_replay(spark, root, "broker:9092", "again", write=record)
    archived = archive.read_archive(spark, root).filter("device_id is not null").collect()
    expected = [("broker:9092", "again", r.device_id.encode() or None, r.reading_id) for r in archived]
    assert sorted(map(repr, sent)) == sorted(map(repr, expected))

    every, first = len(sent), min(r.event_time for r in archived).replace(minute=0, second=0, microsecond=0)
    sent.clear()
    archive.publish_replay(spark, root, "broker:9092", "again", first, first + dt.timedelta(hours=6), write=record)
    assert 0 < len(sent) < every
