import datetime as dt
import pathlib
import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from plantpulse.operators import archive as ar
from plantpulse.operators import ingest
from plantpulse.plans import archive as archive_plans
from plantpulse.sinks.archive import batch_manifest, manifest_by_hour, read_archive_files, write_archive
from tests import brute
from tests.conftest import data_path

KEY = re.compile(r"(?:^|/)year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/")


def objects(spark):
    return spark.read.parquet(data_path("odd") + "/archive_objects.parquet")


def archive_rows(spark):
    return [r for r in objects(spark).collect() if r["object_key"].startswith("raw/") and r["object_key"].endswith(".json")]


def test_read_archive_matches_line_by_line_parse(spark):
    expected = {}
    for o in archive_rows(spark):
        for i, line in enumerate((o["body"] or "").split("\n"), start=1):
            if line == "":
                continue
            fields, corrupt, is_object = brute.parse_payload(line)
            expected[(o["object_key"], i)] = (fields, corrupt)
    got = {(r["object_key"], r["line_number"]): r for r in ar.read_archive(objects(spark)).collect()}
    assert set(got) == set(expected)
    for k, (fields, corrupt) in expected.items():
        r = got[k]
        assert all(brute.same(fields[f], r[f]) for f in brute.FIELDS), (k, fields, r)
        assert r["is_corrupt"] == corrupt
        m = KEY.search(k[0])
        assert (r["year"], r["month"], r["day"], r["hour"]) == tuple(int(x) for x in m.groups())


def test_read_archive_hour_range(spark):
    start, end = dt.datetime(2024, 2, 28, 14), dt.datetime(2024, 2, 28, 18)
    got = ar.read_archive(objects(spark), start, end)
    hours = {dt.datetime(r[0], r[1], r[2], r[3]) for r in got.select("year", "month", "day", "hour").distinct().collect()}
    assert hours and all(start <= h < end for h in hours)
    full = ar.read_archive(objects(spark))
    assert got.count() == full.filter(
        F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).between(start, end - dt.timedelta(seconds=1))).count()


def test_manifest_rebuild_and_hour_counts(spark):
    objs = archive_rows(spark)
    rebuilt = {r["s3_key"]: r for r in ar.manifest_rebuild(objects(spark)).collect()}
    assert set(rebuilt) == {o["object_key"] for o in objs}
    hours = defaultdict(lambda: [0, 0, 0])
    for o in objs:
        n = sum(1 for line in (o["body"] or "").split("\n") if line != "")
        r = rebuilt[o["object_key"]]
        assert r["record_count"] == n and r["s3_bucket"] == o["bucket"] and r["file_format"] == "json"
        assert r["batch_id"] == int(re.search(r"batch-(\d+)", o["object_key"]).group(1))
        h = tuple(int(x) for x in KEY.search(o["object_key"]).groups())
        hours[h][0] += 1
        hours[h][1] += n
        hours[h][2] += o["content_length"]
    got = {tuple(r[:4]): list(r[4:]) for r in ar.archive_hour_counts(objects(spark)).collect()}
    assert got == dict(hours)


def test_manifest_reconciliation_statuses(spark):
    manifest = spark.createDataFrame(
        [(1, 0, "b", "raw/year=2024/month=01/day=01/hour=00/batch-0-x.json", 2, "json", dt.datetime(2024, 1, 1)),
         (2, 1, "b", "raw/year=2024/month=01/day=01/hour=00/batch-1-x.json", 5, "json", dt.datetime(2024, 1, 1)),
         (3, 2, "b", "raw/year=2024/month=01/day=01/hour=00/batch-2-x.json", 1, "json", dt.datetime(2024, 1, 1)),
         (4, 2, "b", "raw/year=2024/month=01/day=01/hour=00/batch-2-x.json", 1, "json", dt.datetime(2024, 1, 1))],
        "id long, batch_id long, s3_bucket string, s3_key string, record_count long, file_format string, written_at timestamp")
    objs = spark.createDataFrame(
        [("raw/year=2024/month=01/day=01/hour=00/batch-0-x.json", "b", '{"a":1}\n{"a":2}\n', 16, dt.datetime(2024, 1, 1)),
         ("raw/year=2024/month=01/day=01/hour=00/batch-2-x.json", "b", '{"a":1}\n\n{"a":2}', 15, dt.datetime(2024, 1, 1)),
         ("raw/year=2024/month=01/day=01/hour=00/batch-3-x.json", "b", "", 0, dt.datetime(2024, 1, 1)),
         ("raw/.keep", "b", "", 0, dt.datetime(2024, 1, 1))],
        "object_key string, bucket string, body string, content_length long, last_modified timestamp")
    got = {r["s3_key"].split("/")[-1]: tuple(r[2:]) for r in ar.manifest_reconciliation(manifest, objs).collect()}
    assert got == {
        "batch-0-x.json": (1, 2, 2, "matched"),
        "batch-1-x.json": (1, 5, None, "missing_object"),
        "batch-2-x.json": (2, 2, 2, "matched"),
        "batch-3-x.json": (0, None, 0, "unlisted"),
    }


def test_backfill_from_archive(spark):
    records = ar.accepted_records(ar.read_archive(objects(spark)))
    rows = records.collect()
    from plantpulse.operators.anomalies import detect_anomalies
    found = detect_anomalies(records).collect()

    def breach(v, limit):
        return v is not None and (v != v or v > limit)

    assert len(found) == sum(1 for r in rows if breach(r["temperature"], 85.0) or breach(r["vibration"], 90.0))
    assert all(r["device_id"] and len(r["device_id"]) <= 64 for r in rows)


def test_write_archive_round_trip(spark, tmp_dir):
    msgs = spark.read.parquet(data_path("odd") + "/telemetry_messages.parquet")
    parsed = ingest.public_parsed(ingest.parse_readings(msgs))
    out = f"{tmp_dir}/raw"
    write_archive(parsed, out, "run-a", num_files=4)
    write_archive(parsed, out, "run-a", num_files=3)
    back = read_archive_files(spark, out)
    cols = archive_plans.ARCHIVE_RESULT_COLUMNS[:13]
    assert sorted(map(repr, back.select(*cols).collect())) == sorted(map(repr, parsed.select(*cols).collect()))
    manifest = batch_manifest(spark, out, "run-a", 0, "bucket")
    per_hour = {tuple(r[:4]): r["record_count"] for r in manifest_by_hour(manifest).collect()}
    expected = {tuple(r[:4]): r[4] for r in msgs.groupBy(F.year("timestamp"), F.month("timestamp"),
                                                         F.dayofmonth("timestamp"), F.hour("timestamp")).count().collect()}
    assert per_hour == expected


def test_hour_range_skips_keys_with_impossible_dates(spark):
    objs = spark.createDataFrame(
        [("raw/year=2024/month=13/day=01/hour=00/batch-1-x.json", "b", '{"device_id":"a"}', 17, dt.datetime(2024, 1, 1)),
         ("raw/year=2024/month=01/day=01/hour=05/batch-2-x.json", "b", '{"device_id":"b"}', 17, dt.datetime(2024, 1, 1))],
        "object_key string, bucket string, body string, content_length long, last_modified timestamp")
    got = ar.read_archive(objs, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)).collect()
    assert [r["device_id"] for r in got] == ["b"]
    assert ar.read_archive(objs).count() == 2


def test_replay_publish_round_trip(spark):
    import json
    records = ar.read_archive(objects(spark)).filter(F.col("device_id").isNotNull()).collect()
    msgs = archive_plans.archive_replay_publish(spark, data_path("odd"), topic="replay").collect()
    assert len(msgs) == len(records)

    def as_key(obj):
        return tuple(repr(obj[f]) if not isinstance(obj[f], float) or obj[f] == obj[f] else "nan"
                     for f in brute.FIELDS if f != "timestamp")

    published = []
    for m in msgs:
        obj = json.loads(m["value"].decode("utf-8"))
        assert m["topic"] == "replay"
        assert m["key"] == (obj["device_id"].encode("utf-8") if obj["device_id"] else None)
        published.append((as_key(obj), obj["timestamp"]))
    expected = []
    for r in records:
        ts = r["event_time"].strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "+00:00" if r["event_time"] else None
        expected.append((as_key(r.asDict()), ts))
    assert sorted(published, key=repr) == sorted(expected, key=repr)


def test_archive_takes_less_room_than_its_payloads(spark, tmp_dir):
    payload = F.format_string('{"device_id": "d-%s", "temperature": 41.5, "reading_id": "r-%s"}', F.col("id") % 7, F.col("id"))
    messages = spark.range(3000).select(
        payload.cast("binary").alias("value"), F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    parsed = ingest.parse_readings(messages)
    write_archive(parsed, tmp_dir, "b")
    files = [p for p in pathlib.Path(tmp_dir).rglob("part-*") if p.is_file()]
    assert sum(p.stat().st_size for p in files) < parsed.agg(F.sum(F.length("raw_payload"))).first()[0]
    assert read_archive_files(spark, tmp_dir).select("raw_payload").distinct().count() == 3000
    assert [r.record_count for r in manifest_by_hour(batch_manifest(spark, tmp_dir, "b", 0, "x")).collect()] == [3000]


def test_records_are_archived_as_they_come(spark, tmp_dir):
    raw, seen = pathlib.Path(tmp_dir, "raw"), pathlib.Path(tmp_dir, "seen")

    def rows(batches):
        for i, batch in enumerate(batches):
            if i == 2:  # the first rows can be in their files by now, unless all are sorted first
                end = time.monotonic() + 20
                while not any(raw.rglob("part-*")) and time.monotonic() < end:
                    time.sleep(0.1)
                with seen.open("a") as f:
                    f.write(f"{any(raw.rglob('part-*'))}\n")
            yield batch

    messages = spark.range(0, 30_000, 1, 1).mapInArrow(rows, "id long").select(
        F.lit(b"{}").alias("value"), F.timestamp_seconds(F.col("id") % 3 * 3600).alias("timestamp"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    folders = write_archive(ingest.parse_readings(messages), str(raw), "b")
    assert seen.read_text() == "True\n"  # and the records were computed once
    assert sorted(folders) == [f"{raw}/year=1970/month=01/day=01/hour=0{h}/batch=b" for h in range(3)]
    assert read_archive_files(spark, str(raw)).count() == 30_000


def test_more_hours_than_open_files_are_archived_whole(spark, tmp_dir):
    messages = spark.range(0, 400, 1, 1).select(
        F.lit(b"{}").alias("value"), F.timestamp_seconds(F.col("id") % 100 * 3600).alias("timestamp"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    parsed = ingest.parse_readings(messages)
    folders = write_archive(parsed, tmp_dir, "b")
    assert len(set(folders)) == 100
    counts = manifest_by_hour(batch_manifest(spark, tmp_dir, "b", 0, "x", folders=folders)).collect()
    assert [r.record_count for r in counts] == [4] * 100
    assert write_archive(parsed.limit(0), tmp_dir, "none") == []
