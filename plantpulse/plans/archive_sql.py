"""Reference SQL (DuckDB dialect) for the archive jobs over ``archive_objects`` and ``batch_manifest``."""

from plantpulse.plans.feed_sql import iso_instant_sql, parse_ctes

ARCHIVE_OBJECTS_CTE = """
WITH objs AS (
  SELECT *,
         len(list_filter(string_split(body, chr(10)), lambda x: x <> '')) AS lines,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)batch-([0-9]+)[^/]*$', 1) AS BIGINT) AS batch_id,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)year=([0-9]+)(?:/|$)', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)month=([0-9]+)(?:/|$)', 1) AS INTEGER) AS month,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)day=([0-9]+)(?:/|$)', 1) AS INTEGER) AS day,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)hour=([0-9]+)(?:/|$)', 1) AS INTEGER) AS hour
  FROM archive_objects
  WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.json')
)
"""

MANIFEST_REBUILD_SQL = ARCHIVE_OBJECTS_CTE + """
SELECT bucket AS s3_bucket, object_key AS s3_key, batch_id, lines::BIGINT AS record_count,
       'json' AS file_format, last_modified AS written_at
FROM objs
"""

ARCHIVE_HOUR_COUNTS_SQL = ARCHIVE_OBJECTS_CTE + """
SELECT year, month, day, hour, count(*) AS objects, sum(lines)::BIGINT AS records,
       sum(content_length)::BIGINT AS bytes
FROM objs GROUP BY year, month, day, hour ORDER BY year, month, day, hour
"""

MANIFEST_RECONCILIATION_SQL = ARCHIVE_OBJECTS_CTE + """
, m AS (
  SELECT s3_bucket, s3_key, count(*) AS manifest_rows, sum(record_count)::BIGINT AS manifest_count
  FROM batch_manifest GROUP BY s3_bucket, s3_key
), o AS (
  SELECT bucket AS s3_bucket, object_key AS s3_key, sum(lines)::BIGINT AS actual_count FROM objs GROUP BY 1, 2
)
SELECT coalesce(m.s3_bucket, o.s3_bucket) AS s3_bucket, coalesce(m.s3_key, o.s3_key) AS s3_key,
       coalesce(m.manifest_rows, 0)::BIGINT AS manifest_rows, m.manifest_count, o.actual_count,
       CASE WHEN o.s3_key IS NULL THEN 'missing_object'
            WHEN m.s3_key IS NULL THEN 'unlisted'
            WHEN m.manifest_count IS DISTINCT FROM o.actual_count THEN 'count_mismatch'
            ELSE 'matched' END AS status
FROM m FULL OUTER JOIN o ON m.s3_bucket = o.s3_bucket AND m.s3_key = o.s3_key
"""

ARCHIVE_LINES_CTE = ARCHIVE_OBJECTS_CTE + f"""
, split AS (
  SELECT object_key, batch_id, year, month, day, hour,
         unnest(string_split(body, chr(10))) AS raw_payload,
         unnest(generate_series(1, len(string_split(body, chr(10))))) AS line_number
  FROM objs
), src AS (
  SELECT * FROM split WHERE raw_payload <> ''
), {parse_ctes("src", "object_key, line_number, batch_id, year, month, day, hour",
               ("kafka_timestamp", "event_time"))}, records AS (
  SELECT object_key, line_number::BIGINT AS line_number, device_id, device_type, location, "timestamp",
         temperature, humidity, pressure, vibration, simulated_anomaly, reading_id,
         {iso_instant_sql("kafka_timestamp")} AS kafka_timestamp, {iso_instant_sql("event_time")} AS event_time,
         batch_id, year, month, day, hour, is_corrupt
  FROM fields
), accepted_records AS (
  SELECT * FROM records WHERE device_id IS NOT NULL AND device_id <> '' AND length(device_id) <= 64
)
"""

READ_ARCHIVE_SQL = ARCHIVE_LINES_CTE + "SELECT * FROM records"

ARCHIVE_BACKFILL_ANOMALIES_SQL = ARCHIVE_LINES_CTE + """
SELECT device_id, event_time AS event_timestamp, temperature, humidity, pressure, vibration,
       'ANOMALY_DETECTED' AS anomaly_type, 85.0::DOUBLE AS temp_threshold, 90.0::DOUBLE AS vibration_threshold,
       CASE WHEN coalesce(temperature > 85.0 AND vibration > 90.0, false) THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM accepted_records WHERE coalesce(temperature > 85.0 OR vibration > 90.0, false)
"""

ARCHIVE_SQL = {
    "read_archive": READ_ARCHIVE_SQL,
    "archive_backfill_anomalies": ARCHIVE_BACKFILL_ANOMALIES_SQL,
    "manifest_rebuild": MANIFEST_REBUILD_SQL,
    "archive_hour_counts": ARCHIVE_HOUR_COUNTS_SQL,
    "manifest_reconciliation": MANIFEST_RECONCILIATION_SQL,
}
