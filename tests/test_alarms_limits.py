"""Alarms of a whole site, and stored anomalies brought to new limits."""

import datetime as dt
import random

import pytest

from plantpulse.operators.alarms import site_alarms
from plantpulse.plans import archive, feed, limit_changes
from plantpulse.plans.limit_changes import DETECTION
from plantpulse.schemas import ANOMALY_TABLE_COLUMNS
from plantpulse.sinks.dated import DatedTable
from plantpulse.sources.tables import read_table

START = dt.datetime(2024, 3, 1)


def brute_alarms(incidents, catalog, least):
    """Checks every start and end, and looks for the longest stretches between them."""
    alarms = []
    for place in {p for p in catalog.values() if p is not None}:
        own = [(d, s, e) for d, s, e in incidents if catalog.get(d) == place]
        open_at = lambda t: {d for d, s, e in own if s <= t <= e}
        begin = None
        for t in sorted({t for _, s, e in own for t in (s, e)}):
            if len(open_at(t)) < least:
                continue
            begin = t if begin is None else begin
            if len({(d, s) for d, s, e in own if s <= t < e}) < least:  # too few stay open after this instant
                inside = {d for d, s, e in own if s <= t and e >= begin}
                peak = max(len(open_at(x)) for _, s, e in own for x in (s, e) if begin <= x <= t)
                alarms.append((place, begin, t, len(inside), peak))
                begin = None
    return sorted(alarms)


@pytest.mark.parametrize("least", [2, 3])
def test_site_alarms_match_brute_force(spark, least):
    rng = random.Random(least)
    catalog = {f"d{i}": rng.choice(["Hall A", "hall a", "Hall B ", None]) for i in range(24)}
    incidents = []
    for d in [*catalog, "unknown"]:
        at = START
        for _ in range(12):  # whole steps give many shared instants and bucket bounds
            at += dt.timedelta(minutes=10 * rng.randint(1, 14))
            end = at + dt.timedelta(minutes=10 * rng.choice([0, 0, 1, 2, 3, 6, 30]))
            incidents.append((d, at, end))
            at = end
    rows = spark.createDataFrame(incidents, "device_id string, started_at timestamp, ended_at timestamp")
    places = spark.createDataFrame([*catalog.items(), ("d0", catalog["d0"])], "device_id string, location string")
    expected = brute_alarms(incidents, catalog, least)
    assert len(expected) > 10
    for seconds in (600, 3600, 86400):
        assert sorted(map(tuple, site_alarms(rows, places, least, seconds).collect())) == expected, seconds
    assert site_alarms(rows.limit(0), places).count() == 0


def test_site_alarms_of_the_feed(spark, small_dir):
    incidents = [(r.device_id, r.started_at, r.ended_at) for r in feed.anomaly_incidents(spark, small_dir).collect()]
    catalog = {r.device_id: r.location for r in feed.catalog(spark, small_dir).collect()}
    assert sorted(map(tuple, feed.site_alarms(spark, small_dir).collect())) == brute_alarms(incidents, catalog, 2)


def key(row, columns):
    return repr(tuple(row[c] for c in columns))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_stored_anomalies_follow_the_limits_in_force(spark, odd_dir, small_dir, tmp_dir, folder):
    root = odd_dir if folder == "odd" else small_dir
    before = read_table(spark, root, "anomaly_events").select(*ANOMALY_TABLE_COLUMNS)
    detected = archive.archive_backfill_anomalies(spark, root)
    table = DatedTable(spark, f"{tmp_dir}/{folder}", "event_timestamp", ANOMALY_TABLE_COLUMNS, base=before)
    after = limit_changes.change_limits(table, detected).collect()

    above = lambda v, limit: v is not None and (v != v or v > limit)
    stored, kept, hours = before.collect(), [], set()
    for r in map(lambda r: r.asDict(), stored):
        if (r["temp_threshold"], r["vibration_threshold"]) != (85.0, 90.0):
            hours.add(r["event_timestamp"] and r["event_timestamp"].replace(minute=0, second=0, microsecond=0))
            hot, shaky = above(r["temperature"], 85), above(r["vibration"], 90)
            if not hot and not shaky:
                continue
            r |= {"temp_threshold": 85.0, "vibration_threshold": 90.0, "severity": "CRITICAL" if hot and shaky else "HIGH"}
        kept.append(key(r, ANOMALY_TABLE_COLUMNS))
    held = {key(r, DETECTION) for r in stored}
    missed = {key(r, DETECTION) for r in detected.collect()
              if r.event_timestamp.replace(minute=0, second=0, microsecond=0) in hours} - held
    last = max(r.id for r in stored)
    assert sorted(key(r, ANOMALY_TABLE_COLUMNS) for r in after if r.id <= last) == sorted(kept)
    added = [r for r in after if r.id > last]
    assert sorted(key(r, DETECTION) for r in added) == sorted(missed)
    assert len({r.id for r in added}) == len(added) and len(hours) > 0
    folders = table.folders()
    assert sorted(map(repr, limit_changes.change_limits(table, detected).collect())) == sorted(map(repr, after))
    assert table.folders() == folders


def test_a_day_can_be_left_without_anomalies(spark, small_dir, tmp_dir):
    one = read_table(spark, small_dir, "anomaly_events").limit(1).selectExpr(
        "* except(temperature, vibration, temp_threshold)", "1D as temperature", "1D as vibration", "0D as temp_threshold")
    table = DatedTable(spark, f"{tmp_dir}/t", "event_timestamp", ANOMALY_TABLE_COLUMNS, base=one)
    nothing = archive.archive_backfill_anomalies(spark, small_dir).limit(0)
    assert limit_changes.change_limits(table, nothing).count() == 0 and list(table.folders().values()) == [None]
    assert limit_changes.change_limits(table, nothing).count() == 0
