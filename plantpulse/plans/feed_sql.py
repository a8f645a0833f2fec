"""Reference SQL (DuckDB dialect) for the feed jobs, over the tables registered as views.

``ACCEPTED_CTE`` states the parsing and acceptance rules in plain SQL: the
payload must be one JSON object; a field of the wrong JSON type is null and
marks the row corrupt; a JSON number in a text field keeps its text; event
time is the payload's ISO 8601 time (offset honoured, none meaning UTC) or
else the broker time.  Each query below appends its own SELECT.
"""

from __future__ import annotations

_TEXT_FIELDS = ("device_id", "device_type", "location", "timestamp", "reading_id")
_DOUBLE_FIELDS = ("temperature", "humidity", "pressure", "vibration")


def _types(extra_text: tuple[str, ...] = ()) -> str:
    names = _TEXT_FIELDS + extra_text + _DOUBLE_FIELDS + ("simulated_anomaly",)
    return ",\n    ".join(
        f"CASE WHEN is_object THEN json_type(raw_payload, '$.{n}') END AS t_{n}" for n in names)


def _values(extra_text: tuple[str, ...] = ()) -> str:
    parts = []
    for n in _TEXT_FIELDS + extra_text:
        parts.append(
            f"CASE WHEN t_{n} = 'VARCHAR' THEN json_extract_string(raw_payload, '$.{n}') "
            f"WHEN t_{n} IS NULL OR t_{n} = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(raw_payload, '$.{n}') AS VARCHAR) END AS {n}")
    for n in _DOUBLE_FIELDS:
        parts.append(
            f"CASE WHEN t_{n} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(CAST(json_extract(raw_payload, '$.{n}') AS VARCHAR) AS DOUBLE) END AS {n}")
    parts.append("CASE WHEN t_simulated_anomaly = 'BOOLEAN' "
                 "THEN json_extract_string(raw_payload, '$.simulated_anomaly') = 'true' END AS simulated_anomaly")
    mistyped = " OR ".join(
        [f"coalesce(t_{n} NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)" for n in _DOUBLE_FIELDS]
        + ["coalesce(t_simulated_anomaly NOT IN ('BOOLEAN', 'NULL'), false)"])
    parts.append(f"(NOT is_object) OR {mistyped} AS is_corrupt")
    return ",\n    ".join(parts)


ISO_PATTERN = ("[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?"
               "(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?")


def iso_instant_sql(col: str) -> str:
    """ISO 8601 text to TIMESTAMPTZ: offset honoured, none meaning UTC, anything else null."""
    return (f"CASE WHEN regexp_full_match({col}, '{ISO_PATTERN}') "
            f"THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
            f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) END")


def parse_ctes(source: str, keep: str, extra_text: tuple[str, ...] = ()) -> str:
    """CTEs ``obj``, ``typed`` and ``fields`` parsing ``raw_payload`` of CTE ``source``.

    ``keep`` lists the source columns carried through.
    """
    return f"""obj AS (
  SELECT *, CASE WHEN raw_payload IS NOT NULL AND json_valid(raw_payload)
                 THEN json_type(raw_payload) = 'OBJECT' ELSE false END AS is_object
  FROM {source}
), typed AS (
  SELECT *,
    {_types(extra_text)}
  FROM obj
), fields AS (
  SELECT raw_payload, {keep}, is_object,
    {_values(extra_text)}
  FROM typed
)"""


ACCEPTED_CTE = f"""
WITH src AS (
  SELECT decode(value) AS raw_payload, "timestamp" AS kafka_timestamp, "partition", "offset"
  FROM telemetry_messages
), {parse_ctes("src", 'kafka_timestamp, "partition", "offset"')}, timed AS (
  SELECT *, {iso_instant_sql('"timestamp"')} AS payload_instant
  FROM fields
), parsed AS (
  SELECT device_id, device_type, location, "timestamp", temperature, humidity, pressure, vibration,
         simulated_anomaly, reading_id, kafka_timestamp,
         coalesce(payload_instant, kafka_timestamp) AS event_time, raw_payload, is_corrupt,
         CASE WHEN payload_instant IS NOT NULL THEN 'payload' ELSE 'broker' END AS time_source,
         "partition", "offset",
         CASE WHEN NOT is_object THEN 'unparsable'
              WHEN device_id IS NULL OR device_id = '' THEN 'missing_device_id'
              WHEN length(device_id) > 64 THEN 'device_id_too_long' END AS reason
  FROM timed
), accepted AS (
  SELECT * FROM parsed WHERE reason IS NULL
), flagged AS (
  SELECT *, temperature > 85.0 AS temp_breach, vibration > 90.0 AS vibration_breach FROM accepted
), anomalies AS (
  SELECT device_id, event_time AS event_timestamp, temperature, humidity, pressure, vibration,
         'ANOMALY_DETECTED' AS anomaly_type, 85.0::DOUBLE AS temp_threshold, 90.0::DOUBLE AS vibration_threshold,
         CASE WHEN coalesce(temp_breach AND vibration_breach, false) THEN 'CRITICAL' ELSE 'HIGH' END AS severity
  FROM flagged WHERE coalesce(temp_breach OR vibration_breach, false)
)
"""

DECODE_ENVELOPE_SQL = """
SELECT decode(value) AS json_value, "timestamp" AS kafka_timestamp FROM telemetry_messages
"""

PARSE_READINGS_SQL = ACCEPTED_CTE + """
SELECT device_id, device_type, location, "timestamp", temperature, humidity, pressure, vibration,
       simulated_anomaly, reading_id, kafka_timestamp, event_time, raw_payload, is_corrupt
FROM parsed
"""

EVENT_TIME_FALLBACK_SQL = ACCEPTED_CTE + """
SELECT "partition", "offset", "timestamp" AS payload_time, kafka_timestamp, event_time, time_source FROM parsed
"""

REJECTED_READINGS_SQL = ACCEPTED_CTE + """
SELECT "partition", "offset", kafka_timestamp, raw_payload, reason FROM parsed WHERE reason IS NOT NULL
"""

BREACH_FLAGS_SQL = ACCEPTED_CTE + """
SELECT device_id, event_time, reading_id, temperature, vibration, temp_breach, vibration_breach FROM flagged
"""

DETECT_ANOMALIES_SQL = ACCEPTED_CTE + "SELECT * FROM anomalies"

DEVICE_BREACH_COUNTS_SQL = ACCEPTED_CTE + """
SELECT device_id, count(*) AS anomaly_count, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count,
       max(event_timestamp) AS last_anomaly_at
FROM anomalies GROUP BY device_id ORDER BY anomaly_count DESC, device_id
"""

FEED_TOTALS_SQL = ACCEPTED_CTE + """
SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS readings,
       count(*) FILTER (WHERE reason IS NULL AND coalesce(simulated_anomaly, false)) AS injected
FROM parsed
"""

DETECTION_VS_INJECTION_SQL = ACCEPTED_CTE + """
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE d AND i) AS "both",
       count(*) FILTER (WHERE d AND NOT i) AS detected_only,
       count(*) FILTER (WHERE i AND NOT d) AS injected_only
FROM (SELECT device_id, coalesce(temp_breach OR vibration_breach, false) AS d,
             coalesce(simulated_anomaly, false) AS i FROM flagged)
GROUP BY device_id
"""

DUPLICATE_DELIVERIES_SQL = ACCEPTED_CTE + """
SELECT reading_id, count(*) AS copies, count(DISTINCT ("partition", "offset")) AS distinct_offsets,
       min(kafka_timestamp) AS first_received, max(kafka_timestamp) AS last_received
FROM accepted WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
"""

DEVICE_REGISTRY_SQL = ACCEPTED_CTE + """
SELECT device_id,
       coalesce(arg_max(device_type, (event_time, kafka_timestamp, "partition", "offset"))
                  FILTER (WHERE device_type IS NOT NULL), 'generic-sensor') AS device_type,
       arg_max(location, (event_time, kafka_timestamp, "partition", "offset"))
                  FILTER (WHERE location IS NOT NULL) AS location,
       min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS readings
FROM accepted GROUP BY device_id
"""

SILENT_DEVICES_SQL = ACCEPTED_CTE + """
SELECT device_id, device_type, location, registered_at FROM device_catalog
WHERE device_id NOT IN (SELECT device_id FROM accepted)
"""

UNREGISTERED_DEVICES_SQL = ACCEPTED_CTE + """
SELECT device_id, count(*) AS readings, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM accepted WHERE device_id NOT IN (SELECT device_id FROM device_catalog) GROUP BY device_id
"""

ENRICHED_ANOMALIES_SQL = ACCEPTED_CTE + """
SELECT a.*, c.device_id IS NOT NULL AS registered, c.device_type, c.location
FROM anomalies a LEFT JOIN device_catalog c ON a.device_id = c.device_id
"""

ANOMALIES_BY_LOCATION_SQL = ACCEPTED_CTE + """
SELECT c.location, a.severity, count(*) AS anomalies, count(DISTINCT a.device_id) AS devices
FROM anomalies a LEFT JOIN device_catalog c ON a.device_id = c.device_id
GROUP BY c.location, a.severity
"""

ROUTE_TOPICS_SQL = ACCEPTED_CTE + """
SELECT 'iot/sensors/telemetry/' || device_id AS topic, reading_id, raw_payload FROM accepted
UNION ALL
SELECT 'iot/sensors/telemetry' AS topic, reading_id, raw_payload FROM accepted
"""

LATE_READINGS_SQL = ACCEPTED_CTE + """
, records AS (
  SELECT kafka_timestamp, "partition", "offset", any_value(device_id) AS device_id,
         any_value(reading_id) AS reading_id, any_value(event_time) AS event_time, count(*) AS copies
  FROM accepted GROUP BY kafka_timestamp, "partition", "offset"
), marked AS (
  SELECT *, greatest(max(event_time) OVER (ORDER BY kafka_timestamp, "partition", "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     CASE WHEN copies > 1 THEN event_time END) AS high_water
  FROM records
)
SELECT a.device_id, a.reading_id, a.event_time, a.kafka_timestamp, m.high_water,
       (epoch_us(m.high_water) - epoch_us(a.event_time)) / 1e6 AS behind_seconds
FROM accepted a JOIN marked m USING (kafka_timestamp, "partition", "offset")
WHERE a.event_time <= m.high_water - INTERVAL 2 MINUTE
"""

DEVICE_HEALTH_SQL = ACCEPTED_CTE + """
SELECT f.device_id, count(*) AS readings,
       count(*) FILTER (WHERE coalesce(temp_breach OR vibration_breach, false)) AS anomalies,
       count(*) FILTER (WHERE coalesce(temp_breach AND vibration_breach, false)) AS critical,
       count(*) FILTER (WHERE coalesce(simulated_anomaly, false)) AS injected,
       count(*) FILTER (WHERE is_corrupt) AS corrupt_readings,
       count(*) FILTER (WHERE time_source = 'broker') AS broker_timed,
       count(*) FILTER (WHERE coalesce(temp_breach OR vibration_breach, false)) / count(*) AS anomaly_rate,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       bool_or(c.device_id IS NOT NULL) AS registered
FROM flagged f LEFT JOIN device_catalog c ON f.device_id = c.device_id
GROUP BY f.device_id
"""

FEED_QUALITY_BY_HOUR_SQL = ACCEPTED_CTE + """
SELECT date_trunc('hour', kafka_timestamp) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS readings,
       count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE reason = 'missing_device_id') AS missing_device_id,
       count(*) FILTER (WHERE reason = 'device_id_too_long') AS device_id_too_long,
       count(*) FILTER (WHERE reason IS NULL AND is_corrupt) AS corrupt_readings,
       count(*) FILTER (WHERE reason IS NULL AND time_source = 'broker') AS broker_timed,
       count(*) FILTER (WHERE reason IS NULL AND time_source = 'payload'
                        AND (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 > 120) AS delayed
FROM parsed GROUP BY 1 ORDER BY 1
"""

ARCHIVED_FEED_SQL = ACCEPTED_CTE + """
SELECT device_id, device_type, location, "timestamp", temperature, humidity, pressure, vibration,
       simulated_anomaly, reading_id, raw_payload, kafka_timestamp, event_time,
       year(kafka_timestamp)::INTEGER AS year, month(kafka_timestamp)::INTEGER AS month,
       day(kafka_timestamp)::INTEGER AS day, hour(kafka_timestamp)::INTEGER AS hour
FROM parsed
"""

ANOMALY_SEVERITY_TREND_SQL = ACCEPTED_CTE + """
SELECT device_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS anomalies,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity = 'CRITICAL') / count(*) AS critical_share
FROM anomalies GROUP BY 1, 2 ORDER BY 1, 2
"""

DEVICE_SILENCE_GAPS_SQL = ACCEPTED_CTE + """
, t AS (SELECT DISTINCT device_id, event_time FROM accepted WHERE event_time IS NOT NULL)
, g AS (SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
               event_time AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300
ORDER BY device_id, gap_start
"""

LIMIT_SWEEP_SQL = ACCEPTED_CTE + """,
pairs AS (SELECT t.i::DOUBLE AS temp_threshold, v.i::DOUBLE AS vibration_threshold
          FROM range(70, 101) t(i), range(75, 106) v(i)),
counts AS (
  SELECT temp_threshold, vibration_threshold,
         count(*) FILTER (WHERE reported AND injected) AS caught,
         count(*) FILTER (WHERE injected AND NOT reported) AS missed,
         count(*) FILTER (WHERE reported AND NOT injected) AS false_alarms
  FROM (SELECT p.*, coalesce(simulated_anomaly, false) AS injected, reading_id,
               coalesce(temperature > temp_threshold, false) OR coalesce(vibration > vibration_threshold, false) AS reported
        FROM pairs p, accepted)
  GROUP BY ALL)
SELECT *, caught / nullif(caught + false_alarms, 0) AS "precision", caught / nullif(caught + missed, 0) AS recall
FROM counts
"""

OFFSET_COVERAGE_SQL = """
WITH offsets AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run
  FROM (SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS f, max("timestamp") AS l
        FROM telemetry_messages GROUP BY ALL)),
runs AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, sum(copies)::BIGINT AS deliveries,
         count(*) FILTER (WHERE copies > 1) AS repeated_offsets, min(f) AS first_received, max(l) AS last_received
  FROM offsets GROUP BY topic, "partition", run)
SELECT topic, "partition", first_offset, last_offset, deliveries, repeated_offsets,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before,
       first_received, last_received
FROM runs
"""

FEED_SQL = {
    "limit_sweep": LIMIT_SWEEP_SQL,
    "offset_coverage": OFFSET_COVERAGE_SQL,
    "decode_envelope": DECODE_ENVELOPE_SQL,
    "parse_readings": PARSE_READINGS_SQL,
    "event_time_fallback": EVENT_TIME_FALLBACK_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "breach_flags": BREACH_FLAGS_SQL,
    "detect_anomalies": DETECT_ANOMALIES_SQL,
    "device_breach_counts": DEVICE_BREACH_COUNTS_SQL,
    "feed_totals": FEED_TOTALS_SQL,
    "detection_vs_injection": DETECTION_VS_INJECTION_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "device_registry": DEVICE_REGISTRY_SQL,
    "silent_devices": SILENT_DEVICES_SQL,
    "unregistered_devices": UNREGISTERED_DEVICES_SQL,
    "enriched_anomalies": ENRICHED_ANOMALIES_SQL,
    "anomalies_by_location": ANOMALIES_BY_LOCATION_SQL,
    "route_topics": ROUTE_TOPICS_SQL,
    "late_readings": LATE_READINGS_SQL,
    "device_health": DEVICE_HEALTH_SQL,
    "feed_quality_by_hour": FEED_QUALITY_BY_HOUR_SQL,
    "anomaly_severity_trend": ANOMALY_SEVERITY_TREND_SQL,
    "device_silence_gaps": DEVICE_SILENCE_GAPS_SQL,
}


def _window_sql(seconds: int, label: str, slide: int | None = None) -> str:
    width = seconds * 1_000_000
    step = (slide or seconds) * 1_000_000
    starts = (f"SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % {step}) + {step}) % {step} AS s0 "
              "FROM accepted")
    slide_col = f", '{slide} seconds' AS window_slide" if slide else ""
    expand = f"SELECT *, s0 - unnest(range(0, {seconds // (slide or seconds)})) * {step} AS s FROM ({starts})"
    return f"""
SELECT device_id, make_timestamp(s)::TIMESTAMPTZ AS window_start, make_timestamp(s + {width})::TIMESTAMPTZ AS window_end,
       '{label}' AS window_duration,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration,
       max(vibration) AS max_vibration, count(*) AS reading_count{slide_col}
FROM ({expand}) GROUP BY device_id, s"""


WINDOW_METRICS_30S_SQL = ACCEPTED_CTE + _window_sql(30, "30 seconds")
WINDOW_METRICS_1M_SQL = ACCEPTED_CTE + _window_sql(60, "1 minute")
WINDOW_METRICS_SLIDING_SQL = ACCEPTED_CTE + _window_sql(60, "1 minute", 30)
