"""The checked load of result tables and the rewritten archive."""

import collections
import json

import duckdb
import pytest

from plantpulse.plans import compaction, loading
from plantpulse.sinks.store import current_version
from plantpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_load_matches_sql(spark, odd_dir, small_dir, folder):
    root = odd_dir if folder == "odd" else small_dir
    con = duckdb.connect()
    for t in loading.LOADED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    assert sorted(map(tuple, loading.result_tables_load(spark, root).collect())) == sorted(con.execute(loading.RESULT_TABLES_LOAD_SQL).fetchall())


def test_load_keeps_rows_unchanged_and_publishes_all_tables_at_once(spark, odd_dir, tmp_dir, monkeypatch):
    tables = {name: read_table(spark, odd_dir, name) for name in loading.LOADED}
    metrics = tables["aggregated_metrics"]
    again = metrics.limit(5).withColumn("id", metrics["id"] + 10_000_000)
    long = metrics.limit(1).selectExpr("* except(id, device_id)", "20000000L as id", "repeat('é', 65) as device_id")
    tables["aggregated_metrics"] = metrics.unionByName(again).unionByName(long)
    counts = {(r.table_name, r.outcome): r.rows for r in loading.load_tables(tables, tmp_dir).collect()}
    base = {(r.table_name, r.outcome): r.rows for r in loading.result_tables_load(spark, odd_dir).collect()}
    name = "aggregated_metrics"
    assert counts[name, "repeated_window"] == base.get((name, "repeated_window"), 0) + 5
    assert counts[name, "device_id"] == base.get((name, "device_id"), 0) + 1 and counts[name, "accepted"] == base[name, "accepted"]
    loaded = loading.loaded_table(spark, tmp_dir, name, metrics.schema)
    aside = loading.quarantined_rows(spark, tmp_dir, name, metrics.schema)
    assert sorted(map(repr, loaded.unionByName(aside.drop("outcome")).collect())) == sorted(map(repr, tables[name].collect()))

    monkeypatch.setattr(loading, "publish_version", lambda *args: 1 / 0)
    before = current_version(spark, tmp_dir)
    with pytest.raises(ZeroDivisionError):
        loading.load_tables({n: t.limit(0) for n, t in tables.items()}, tmp_dir)
    assert current_version(spark, tmp_dir) == before and loaded.count() == counts[name, "accepted"]
    monkeypatch.undo()
    assert loading.load_tables({n: t.limit(0) for n, t in tables.items()}, tmp_dir).count() == 0


def test_compacted_archive_holds_each_batch_once(spark, odd_dir, tmp_dir):
    objects = read_table(spark, odd_dir, "archive_objects")
    kept = {}
    for o in sorted(objects.collect(), key=lambda o: o.object_key):
        if o.object_key.startswith("raw/") and o.object_key.endswith(".json"):
            kept.setdefault((o.bucket, o.object_key.rsplit("batch-")[1].split("-")[0], o.body), o)
    lines = [line for o in kept.values() for line in o.body.split("\n") if line]
    expected = collections.Counter((r["reading_id"], (r["kafka_timestamp"] or "")[:13]) for r in map(json.loads, lines))
    for run in range(2):
        rows = compaction.compact_archive(objects, tmp_dir, "b", file_bytes=100_000)
        assert collections.Counter((r.reading_id, r.kafka_timestamp.strftime("%Y-%m-%dT%H")) for r in rows.collect()) == expected, run
        assert all((r.year, r.month, r.day, r.hour) == r.kafka_timestamp.timetuple()[:4] for r in rows.collect())
    manifest = spark.read.parquet(f"{current_version(spark, tmp_dir)}/manifest")
    assert sum(r.record_count for r in manifest.collect()) == len(lines)
    assert objects.count() > len(kept)


def test_compaction_keeps_untimed_records_and_sets_other_lines_aside(spark, tmp_dir):
    """Archive objects made up for the test."""
    folder = "raw/year=2024/month=02/day=28/hour=09"
    good, untimed = '{"device_id": "a", "kafka_timestamp": "2024-02-28T08:00:00"}', '{"device_id": "b", "kafka_timestamp": null}'
    bodies = {f"{folder}/batch-7-2.json": f"{good}\n{untimed}\n[1]\nnope\n{good}", f"{folder}/batch-7-1.json": f"{good}\n{untimed}\n[1]\nnope\n{good}",
              f"{folder}/batch-7-3.json": good, f"{folder}/batch-8-1.json": good, "raw/.keep": ""}
    rows = [(k, "b", b, len(b), None) for k, b in bodies.items()]
    objects = spark.createDataFrame(rows, "object_key string, bucket string, body string, content_length long, last_modified timestamp")
    found = compaction.compact_archive(objects, tmp_dir, "b").collect()
    assert sorted((r.device_id, r.hour) for r in found) == [("a", 8)] * 4 + [("b", 9)]
    aside = spark.read.parquet(f"{current_version(spark, tmp_dir)}/quarantine").collect()
    assert sorted((r.object_key[-8:], r.line_number, r.line) for r in aside) == [("7-1.json", 3, "[1]"), ("7-1.json", 4, "nope")]
    assert compaction.compact_archive(objects.limit(0), tmp_dir, "b").count() == 0
