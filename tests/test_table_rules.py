import datetime as dt

from plantpulse.operators.table_rules import apply_defaults, validate
from plantpulse.sinks.jdbc import merge_statement, staging_name
from plantpulse.sources.object_store import bucket_path, object_store_options


def test_validate_splits_by_first_broken_rule(spark):
    schema = "device_id string, event_timestamp timestamp, anomaly_type string, severity string"
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("d1", t, "ANOMALY_DETECTED", "HIGH"), (None, t, "A", "HIGH"),
                                ("x" * 65, None, "A", "HIGH"), ("d2", t, "A", "S" * 17)], schema)
    valid, rejected = validate(df, "anomaly_events")
    assert [r["device_id"] for r in valid.collect()] == ["d1"]
    assert sorted(r["violation"] for r in rejected.collect()) == [
        "device_id is null", "event_timestamp is null", "severity too long"]
    assert valid.count() + rejected.count() == df.count()


def test_apply_defaults(spark):
    df = spark.createDataFrame([("d1", None)], "device_id string, location string")
    r = apply_defaults(df, "device_registry").first()
    assert r["device_type"] == "generic-sensor" and r["location"] is None and r["first_seen"] is not None
    m = apply_defaults(spark.createDataFrame([(1, "b", "k")], "batch_id long, s3_bucket string, s3_key string"),
                       "raw_batch_manifest").first()
    assert m["file_format"] == "json" and m["record_count"] == 0 and m["written_at"] is not None


def test_merge_statement_and_options():
    sql = merge_statement("iot.aggregated_metrics", "stage", ("device_id", "window_start"),
                          ("device_id", "window_start", "reading_count"))
    assert sql == ("MERGE INTO iot.aggregated_metrics AS t USING stage AS s ON t.device_id = s.device_id AND "
                   "t.window_start = s.window_start WHEN MATCHED THEN UPDATE SET reading_count = s.reading_count "
                   "WHEN NOT MATCHED THEN INSERT (device_id, window_start, reading_count) "
                   "VALUES (s.device_id, s.window_start, s.reading_count)")
    assert staging_name("metrics", "000001-000000000002") == "metrics_stage_000001_000000000002"
    opts = object_store_options("http://store:9000")
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "spark.hadoop.fs.s3a.access.key" not in opts
    assert bucket_path("raw-bucket", "raw/", "year=2024") == "s3a://raw-bucket/raw/year=2024"
