"""The feed and archive jobs against their reference SQL, run by DuckDB on the dirty tables."""

import datetime as dt
import math

import duckdb
import pytest

from plantpulse.plans import archive, archive_sql, feed, feed_sql, stored, tables
from tests.conftest import data_path

TABLES = ("telemetry_messages", "device_catalog", "archive_objects", "batch_manifest", "anomaly_events")

JOBS = {
    "decode_envelope": feed.decode_envelope,
    "parse_readings": feed.parse_readings,
    "event_time_fallback": feed.event_time_fallback,
    "rejected_readings": feed.rejected_readings,
    "breach_flags": feed.breach_flags,
    "detect_anomalies": feed.detect_anomalies,
    "device_breach_counts": feed.device_breach_counts,
    "feed_totals": feed.feed_totals,
    "detection_vs_injection": feed.detection_vs_injection,
    "duplicate_deliveries": feed.duplicate_deliveries,
    "device_registry": feed.device_registry,
    "silent_devices": feed.silent_devices,
    "unregistered_devices": feed.unregistered_devices,
    "enriched_anomalies": feed.enriched_anomalies,
    "anomalies_by_location": feed.anomalies_by_location,
    "route_topics": feed.route_topics,
    "late_readings": feed.late_readings,
    "device_health": feed.device_health,
    "feed_quality_by_hour": feed.feed_quality_by_hour,
    "anomaly_severity_trend": feed.anomaly_severity_trend,
    "device_silence_gaps": feed.device_silence_gaps,
    "limit_sweep": feed.limit_sweep,
    "offset_coverage": feed.offset_coverage,
    "manifest_rebuild": archive.manifest_rebuild,
    "read_archive": archive.read_archive,
    "archive_backfill_anomalies": archive.archive_backfill_anomalies,
    "archive_hour_counts": archive.archive_hour_counts,
    "manifest_reconciliation": archive.manifest_reconciliation,
    "write_archive": archive.write_archive,
    "anomaly_replay_dedup": tables.anomaly_replay_dedup,
}
SQL = {**feed_sql.FEED_SQL, **archive_sql.ARCHIVE_SQL,
       "write_archive": feed_sql.ARCHIVED_FEED_SQL, "anomaly_replay_dedup": stored.ANOMALY_REPLAY_DEDUP_SQL}


@pytest.fixture(scope="module")
def con():
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    root = data_path("odd")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return c


def canon(row, digits=None):
    out = []
    for v in row:
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        elif isinstance(v, float):
            v = "nan" if math.isnan(v) else (round(v, digits) if digits else v)
        elif isinstance(v, (bytes, bytearray)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, con, name):
    expected = sorted((canon(r) for r in con.execute(SQL[name]).fetchall()), key=repr)
    got = sorted((canon(r) for r in JOBS[name](spark, data_path("odd")).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("sql,job", [(feed_sql.WINDOW_METRICS_30S_SQL, feed.window_metrics_30s),
                                     (feed_sql.WINDOW_METRICS_1M_SQL, feed.window_metrics_1m),
                                     (feed_sql.WINDOW_METRICS_SLIDING_SQL, feed.window_metrics_sliding)])
def test_windows_equal_reference_sql_within_rounding(spark, con, sql, job):
    expected = {canon(r, 6)[:4]: canon(r, 6) for r in con.execute(sql).fetchall()}
    got = {canon(r, 6)[:4]: canon(r, 6) for r in job(spark, data_path("odd")).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        for a, b in zip(got[k], expected[k]):
            assert a == b or (isinstance(a, float) and abs(a - b) <= 1e-6 * max(1, abs(a)))
