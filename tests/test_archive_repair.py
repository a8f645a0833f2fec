"""The archive brought back to what the broker feed holds."""

import collections

import pytest

from plantpulse.operators.ingest import parse_readings
from plantpulse.plans import archive_repair
from plantpulse.schemas import ARCHIVE_RECORD_COLUMNS
from plantpulse.sinks.archive import ARCHIVE_FILE_SCHEMA, archive_records, write_hourly
from plantpulse.sinks.store import current_version, publish_version
from plantpulse.sources.tables import read_table


def counted(df):
    return collections.Counter(map(repr, df.select(*ARCHIVE_RECORD_COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_repair_restores_and_removes_copies(spark, odd_dir, small_dir, tmp_dir, monkeypatch, folder):
    messages = read_table(spark, odd_dir if folder == "odd" else small_dir, "telemetry_messages")
    feed, root = parse_readings(messages), f"{tmp_dir}/{folder}"
    # Made up for the test: a record that the broker has since deleted, written twice.
    gone = feed.limit(1).withColumn("raw_payload", feed["raw_payload"].substr(1, 0)).withColumn("device_id", feed["reading_id"])
    damaged = parse_readings(messages.filter("offset % 3 != 1").unionByName(messages.filter("offset % 3 = 2")))
    write_hourly(archive_records(damaged.unionByName(gone).unionByName(gone)), f"{root}/v000001/raw", "b")
    publish_version(spark, root, "v000001")

    received, found = counted(feed), counted(archive_repair.archived_records(spark, root))
    with monkeypatch.context() as m:  # a repair that stops before it publishes leaves the archive as it was
        m.setattr(archive_repair, "publish_version", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive_repair.repair_archive(feed, root, "b")
    assert counted(archive_repair.archived_records(spark, root)) == found

    hours = archive_repair.repair_archive(feed, root, "b").collect()
    assert sum(h.restored for h in hours) == (received - found).total()
    assert sum(h.removed for h in hours) == sum(n - received[r] for r, n in found.items() if 0 < received[r] < n)
    assert sum(h.expected for h in hours) == received.total() and sum(h.found for h in hours) == found.total()
    after = counted(archive_repair.archived_records(spark, root))
    assert after == received + counted(gone) + counted(gone)
    manifest = spark.read.parquet(f"{current_version(spark, root)}/manifest")
    assert sum(r.record_count for r in manifest.collect()) == after.total()
    assert all(h.restored == h.removed == 0 for h in archive_repair.repair_archive(feed, root, "b").collect())


def test_many_copies_and_empty_archives(spark, small_dir, tmp_dir):
    one = read_table(spark, small_dir, "telemetry_messages").orderBy("partition", "offset").limit(1)
    many = parse_readings(one.crossJoin(spark.range(2500)).drop("id"))
    hours = archive_repair.repair_archive(many, f"{tmp_dir}/many", "b").collect()
    assert [(h.expected, h.found, h.restored, h.removed) for h in hours] == [(2500, 0, 2500, 0)]
    assert archive_repair.archived_records(spark, f"{tmp_dir}/many").count() == 2500
    for _ in range(2):
        assert archive_repair.repair_archive(many.limit(0), f"{tmp_dir}/none", "b").count() == 0


def test_copies_are_counted_by_digest(spark):
    empty = {c: None for c in ARCHIVE_RECORD_COLUMNS}
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_FILE_SCHEMA)
    table = lambda *rows: spark.createDataFrame([{**empty, **r} for r in rows], types)
    # Made up for the test: text at the border of two columns, empty text beside null, NaN and both zeros.
    received = table({"device_id": "ab", "device_type": "c"}, {"device_id": "a", "device_type": "bc"}, {"location": ""}, {},
                     {"humidity": float("nan")}, {"humidity": 0.0})
    archived = table({"device_id": "ab", "device_type": "c"}, {"humidity": float("nan")}, {"humidity": -0.0}, {"pressure": 0.0})
    copies = archive_repair.copies_by_record(received, archived)
    assert copies.columns == ["digest", "hour", "expected", "found"]  # no text of a record is moved to count it
    assert collections.Counter((r.expected, r.found) for r in copies.collect()) == {(1, 1): 3, (1, 0): 3, (0, 1): 1}
