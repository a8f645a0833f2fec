import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from plantpulse.operators import anomalies as an
from plantpulse.operators import ingest, quality, registry
from plantpulse.operators.publish import encode_messages, route_topics
from plantpulse.schemas import ANOMALY_COLUMNS
from tests import brute
from tests.conftest import data_path


def feed(spark):
    return spark.read.parquet(data_path("odd") + "/telemetry_messages.parquet")


def catalog(spark):
    return spark.read.parquet(data_path("odd") + "/device_catalog.parquet")


def accepted_rows(spark):
    acc = ingest.accepted_readings(ingest.parse_readings(feed(spark), with_time_source=True))
    return acc, [r.asDict() for r in acc.collect()]


def test_feed_totals_and_detection_agreement(spark):
    msgs = feed(spark)
    acc, rows = accepted_rows(spark)
    t = quality.feed_totals(ingest.parse_readings(msgs)).first()
    assert t["messages"] == msgs.count() and t["readings"] == len(rows)
    assert t["injected"] == sum(1 for r in rows if r["simulated_anomaly"])

    def breach(v, limit):
        return v is not None and (v != v or v > limit)

    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        det = breach(r["temperature"], 85.0) or breach(r["vibration"], 90.0)
        inj = bool(r["simulated_anomaly"])
        e = expected[r["device_id"]]
        e[0] += 1
        e[1] += det and inj
        e[2] += det and not inj
        e[3] += inj and not det
    got = {r["device_id"]: list(r[1:]) for r in quality.detection_vs_injection(acc).collect()}
    assert got == dict(expected)


def test_duplicates_and_lag(spark):
    acc, rows = accepted_rows(spark)
    groups = defaultdict(list)
    for r in rows:
        if r["reading_id"] is not None:
            groups[r["reading_id"]].append(r)
    expected = {k: (len(v), len({(x["partition"], x["offset"]) for x in v}),
                    min(x["kafka_timestamp"] for x in v), max(x["kafka_timestamp"] for x in v))
                for k, v in groups.items() if len(v) > 1}
    got = {r["reading_id"]: tuple(r[1:]) for r in quality.duplicate_deliveries(acc).collect()}
    assert got == expected

    lags = defaultdict(list)
    for r in rows:
        if r["time_source"] == "payload":
            lags[r["device_id"]].append((r["kafka_timestamp"] - r["event_time"]) / dt.timedelta(seconds=1))
    for r in quality.arrival_lag_quantiles(acc).collect():
        values = sorted(lags[r["device_id"]])
        n = len(values)
        assert r["readings"] == n and abs(r["max_lag_seconds"] - values[-1]) < 1e-9
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = max(0, min(n - 1, int(-(-p * n // 1)) - 1))
            ranks = [i for i, v in enumerate(values) if abs(v - r[name]) < 1e-9]
            assert ranks and min(abs(i - exact) for i in ranks) <= max(1, 0.01 * n), (r, name)


def test_device_registry_rules(spark):
    acc, rows = accepted_rows(spark)
    by_dev = defaultdict(list)
    for r in rows:
        by_dev[r["device_id"]].append(r)

    def latest(rs, field):
        cands = [x for x in rs if x[field] is not None]
        if not cands:
            return None
        return max(cands, key=lambda x: (x["event_time"], x["kafka_timestamp"], x["partition"], x["offset"]))[field]

    got = {r["device_id"]: r for r in registry.device_registry(acc).collect()}
    assert set(got) == set(by_dev)
    for dev, rs in by_dev.items():
        g = got[dev]
        assert g["device_type"] == (latest(rs, "device_type") or "generic-sensor")
        assert g["location"] == latest(rs, "location")
        assert g["first_seen"] == min(x["event_time"] for x in rs)
        assert g["last_seen"] == max(x["event_time"] for x in rs)
        assert g["readings"] == len(rs)


def test_catalog_joins(spark):
    acc, rows = accepted_rows(spark)
    cat = catalog(spark)
    cat_rows = {r["device_id"]: r for r in cat.collect()}
    found = an.detect_anomalies(acc)
    enriched = registry.enrich_with_catalog(found.select(*ANOMALY_COLUMNS), cat)
    assert enriched.count() == found.count()
    for r in enriched.collect():
        c = cat_rows.get(r["device_id"])
        assert r["registered"] == (c is not None)
        assert r["device_type"] == (c["device_type"] if c else None)
        assert r["location"] == (c["location"] if c else None)
    reporting = {r["device_id"] for r in rows}
    silent = {r["device_id"] for r in registry.silent_devices(cat, acc).collect()}
    assert silent == set(cat_rows) - reporting
    unreg = {r["device_id"]: r["readings"] for r in registry.unregistered_devices(acc, cat).collect()}
    assert unreg == {d: sum(1 for r in rows if r["device_id"] == d) for d in reporting - set(cat_rows)}
    by_loc = defaultdict(lambda: [0, set()])
    for r in found.collect():
        c = cat_rows.get(r["device_id"])
        key = (c["location"] if c else None, r["severity"])
        by_loc[key][0] += 1
        by_loc[key][1].add(r["device_id"])
    got = {(r["location"], r["severity"]): (r["anomalies"], r["devices"])
           for r in registry.anomalies_by_location(found, cat).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in by_loc.items()}


def test_encode_messages_round_trip(spark):
    acc, rows = accepted_rows(spark)
    msgs = encode_messages(acc, "topic-x").collect()
    assert len(msgs) == len(rows)
    by_value = defaultdict(int)
    for m in msgs:
        obj = json.loads(m["value"].decode())
        assert set(obj) == set(brute.FIELDS)
        by_value[(obj["reading_id"], obj["device_id"])] += 1
        assert m["topic"] == "topic-x"
        assert m["key"] == (obj["device_id"].encode() if obj["device_id"] else None)
        assert obj["timestamp"].endswith("+00:00") and len(obj["timestamp"]) == 29
    back = ingest.parse_readings(spark.createDataFrame(
        [(m["key"], m["value"], "t", 0, i, dt.datetime(2024, 1, 1), 1) for i, m in enumerate(msgs)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"))
    assert back.filter(F.col("is_corrupt")).count() == 0
    for m in ("temperature", "vibration"):
        assert sorted(map(repr, back.select(m).collect())) == sorted(map(repr, acc.select(m).collect()))


def test_route_topics(spark):
    acc, rows = accepted_rows(spark)
    out = route_topics(acc, "base").collect()
    assert len(out) == 2 * len(rows)
    topics = defaultdict(list)
    for r in out:
        topics[(r["reading_id"], r["raw_payload"])].append(r["topic"])
    for r in rows:
        t = topics[(r["reading_id"], r["raw_payload"])]
        assert "base" in t and "base/" + r["device_id"] in t


def test_merged_registry_equals_one_over_all_readings(spark):
    """However the readings are dealt over two runs, late attributes included."""
    acc, _ = accepted_rows(spark)
    whole = registry.merge_registry(registry.dated_registry(acc).limit(0), registry.dated_registry(acc))
    for first in (F.col("offset") % 2 == 0, F.col("event_time") > F.lit("2024-03-01").cast("timestamp"), F.lit(True)):
        merged = registry.merge_registry(registry.dated_registry(acc.filter(first)), registry.dated_registry(acc.filter(~first)))
        assert merged.columns == ["device_id", "device_type", "device_type_at", "location", "location_at", "first_seen", "last_seen", "readings"]
        latest = merged.select("device_id", "device_type_at", "location_at", "first_seen", "last_seen", "readings")
        assert sorted(map(str, latest.collect())) == sorted(map(str, whole.select(*latest.columns).collect()))


def test_merged_attributes_are_the_latest_stated(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(12)]
    cols = ("device_id string, device_type string, device_type_at timestamp, location string, location_at timestamp, "
            "first_seen timestamp, last_seen timestamp, readings long")
    before = spark.createDataFrame([
        ("a", "probe", t[3], "hall-1", t[10], t[0], t[10], 5), ("b", "generic-sensor", None, None, None, t[0], t[1], 1),
        ("c", "gauge", None, "x", t[2], t[0], t[2], 1)], cols)
    now = spark.createDataFrame([
        ("a", "generic-sensor", t[4], "hall-2", t[9], t[4], t[11], 2), ("b", None, None, None, None, t[2], t[2], 1),
        ("c", "probe", t[1], "y", t[2], t[1], t[2], 1), ("d", None, None, "z", t[1], t[1], t[1], 1)], cols)
    got = {r["device_id"]: tuple(r)[1:] for r in registry.merge_registry(before, now).collect()}
    assert got == {
        "a": ("generic-sensor", t[4], "hall-1", t[10], t[0], t[11], 7), "b": ("generic-sensor", None, None, None, t[0], t[2], 2),
        "c": ("probe", t[1], "y", t[2], t[0], t[2], 2), "d": ("generic-sensor", None, "z", t[1], t[1], t[1], 1)}


def test_incidents(spark):
    start = dt.datetime(2024, 1, 1, 0, 57)
    at = lambda seconds, micros=0: start + dt.timedelta(seconds=seconds, microseconds=micros)
    rows = [("a", at(0), 90.0, None, "HIGH"), ("a", at(120), 86.0, 95.0, "CRITICAL"), ("a", at(240), float("nan"), None, "HIGH"),
            ("a", at(360, 1), 99.0, None, "HIGH"), ("b", at(100), None, 91.0, "HIGH"), ("b", at(100), None, 91.0, "HIGH")]
    df = spark.createDataFrame(rows, "device_id string, event_timestamp timestamp, temperature double, vibration double, severity string")
    expected = ["('a', %r, %r, 3, 1, nan, 95.0)" % (at(0), at(240)), "('a', %r, %r, 1, 0, 99.0, None)" % (at(360, 1), at(360, 1)),
                "('b', %r, %r, 2, 0, None, 91.0)" % (at(100), at(100))]
    for bucket in (60, 3600, 86400):
        assert sorted(str(tuple(r)) for r in an.incidents(df, bucket_seconds=bucket).collect()) == expected


def test_payload_fields(spark):
    t = dt.datetime(2024, 1, 1)
    payloads = ['{"device_id":"d","temperature":NaN,"extra":{"device_id":1}}', '{"device_id":7,"temperature":"1","Extra":null}',
                '{"device_id":"d","ok":true,"tags":["x"],"extra":{"a":1,"a":2}}']
    df = spark.createDataFrame([(p, t) for p in payloads], "raw_payload string, kafka_timestamp timestamp")
    got = {tuple(r)[:4] for r in quality.payload_fields(df).collect()}
    assert got == {
        ("device_id", "string", True, 2), ("device_id", "number", True, 1), ("temperature", "number", True, 1),
        ("temperature", "string", True, 1), ("extra", "object", False, 2), ("Extra", "null", False, 1),
        ("ok", "boolean", False, 1), ("tags", "array", False, 1)}


def test_measure_drift(spark):
    cols = "device_id string, temperature double, humidity double, pressure double, vibration double"
    before = spark.createDataFrame([("a", 1.0, 0.1, None, 4.0), ("a", 3.0, 0.1, float("nan"), None), ("a", None, 0.1, None, None)], cols)
    now = spark.createDataFrame([("a", 4.0, 0.3, None, 5.0), ("b", None, 2.0, None, None)], cols)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in quality.measure_drift(before, now).collect()}
    assert set(got) == {("a", "temperature"), ("a", "humidity"), ("a", "vibration"), ("b", "humidity")}
    assert got["a", "temperature"] == (2, 1, 2.0, 4.0, 2**0.5, 2 / 2**0.5)
    assert got["a", "humidity"][4:] == (0.0, None) and got["a", "vibration"] == (1, 1, 4.0, 5.0, None, None)
    assert got["b", "humidity"] == (0, 1, None, 2.0, None, None)


def test_enriched_metrics_keep_every_window_once(spark):
    from plantpulse.plans import feed as feed_jobs
    root = data_path("odd")
    enriched = feed_jobs.enriched_metrics(spark, root).collect()
    base = feed_jobs.metrics_all_durations(spark, root).collect()
    keys = [tuple(r[:4]) for r in enriched]
    assert len(keys) == len(set(keys)) == len(base)
    cat_rows = {r["device_id"]: r for r in catalog(spark).collect()}
    for r in enriched:
        c = cat_rows.get(r["device_id"])
        assert r["registered"] == (c is not None)
        assert (r["device_type"], r["location"]) == ((c["device_type"], c["location"]) if c else (None, None))


def test_silence_gaps_do_not_depend_on_buckets(spark):
    acc, rows = accepted_rows(spark)
    results = [sorted(map(tuple, quality.silence_gaps(acc, 120, bucket_seconds=b).collect())) for b in (60, 3600, 86400)]
    assert results[0] == results[1] == results[2]
    assert results[0]
