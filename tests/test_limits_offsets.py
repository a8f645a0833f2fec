"""Candidate limits, unusual readings and offset gaps, on readings made up for the tests."""

import datetime as dt
import statistics

from plantpulse.operators.limits import limit_sweep, unusual_readings
from plantpulse.operators.offsets import offset_coverage
from plantpulse.schemas import MEASURES, MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1)
READINGS = ("device_id string, reading_id string, event_time timestamp, temperature double, humidity double, "
            "pressure double, vibration double, simulated_anomaly boolean")
NAN, INF = float("nan"), float("inf")


def readings(spark, rows):
    return spark.createDataFrame([(d, f"r{i}", T0, *measures) for i, (d, *measures) in enumerate(rows)], READINGS)


def test_sweep_counts_every_pair(spark):
    rows = [("a", t, 1.0, 1.0, v, s) for t in (None, NAN, 10.0, 20.0, 20.5, 99.0)
            for v in (None, 5.0, 7.0, NAN) for s in (None, False, True, True)]
    temperatures, vibrations = (10.0, 20.0, 30.0), (5.0, 6.0)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in limit_sweep(readings(spark, rows), temperatures, vibrations).collect()}
    over = lambda value, limit: value is not None and (value != value or value > limit)
    assert len(found) == 6
    for (t, v), (caught, missed, false_alarms, precision, recall) in found.items():
        reported = [(over(r[1], t) or over(r[4], v), bool(r[5])) for r in rows]
        assert (caught, missed, false_alarms) == tuple(reported.count(x) for x in ((True, True), (False, True), (True, False)))
        assert precision == caught / (caught + false_alarms) and recall == caught / (caught + missed)
    empty = limit_sweep(readings(spark, rows).limit(0)).collect()
    assert len(empty) == 961 and all(tuple(r)[2:] == (0, 0, 0, None, None) for r in empty)


def test_unusual_readings_match_each_devices_own_past(spark):
    past = [("a", 20.0 + i % 5, 50.0, None, 30.0 + i % 3, None) for i in range(30)]
    past += [("a", 99.0, 50.0, 1.0, 30.0, None), ("a", INF, 50.0, NAN, NAN, None), ("b", 20.0, 1.0, 1.0, 1.0, None)]
    now = [("a", 45.0, 80.0, 7.0, 31.0, None), ("a", 22.0, None, 7.0, 10.0, None), ("a", NAN, 50.0, 7.0, INF, None),
           ("a", None, 50.0, 7.0, 31.0, None), ("b", 80.0, 80.0, 80.0, 80.0, None), ("c", 80.0, 80.0, 80.0, 80.0, None)]
    found = {(r.reading_id, r.measure): r for r in unusual_readings(readings(spark, past), readings(spark, now)).collect()}
    assert set(found) == {("r0", "temperature"), ("r1", "vibration")}
    for (_, measure), r in found.items():
        values = [row[1 + MEASURES.index(measure)] for row in past[:30]]
        mean, spread = statistics.mean(values), statistics.stdev(values)
        assert abs(r["mean"] - mean) < 1e-9 and abs(r.stddev - spread) < 1e-9
        assert abs(r.score - (r.value - mean) / spread) < 1e-9


def test_runs_of_offsets_meet_at_bucket_edges(spark):
    offsets = {0: [3, 4, 5, 6, 7, 8, 8, 8, 9, 12, 13, 40, 41], 1: [100], 2: [0, 2, 4, 2]}
    rows = [(None, None, "t", p, o, T0 + dt.timedelta(seconds=o), 1) for p, all_offsets in offsets.items() for o in all_offsets]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    expected = {(0, 3, 9, 9, 1, None), (0, 12, 13, 2, 0, 2), (0, 40, 41, 2, 0, 26), (1, 100, 100, 1, 0, None),
                (2, 0, 0, 1, 0, None), (2, 2, 2, 2, 1, 1), (2, 4, 4, 1, 0, 1)}
    for per_bucket in (1, 4, 5, 1000):
        found = offset_coverage(messages, per_bucket).collect()
        assert {tuple(r)[1:7] for r in found} == expected and len(found) == len(expected)
        assert all(r.first_received == T0 + dt.timedelta(seconds=r.first_offset) for r in found)
        assert all(r.last_received == T0 + dt.timedelta(seconds=r.last_offset) for r in found)
