"""The telemetry service: five stream jobs from one feed, ending when any stops.

``run_service`` starts the archive, anomaly, 30-second metrics, one-minute
metrics and console jobs with their own checkpoints, so each resumes
independently, waits until any job stops, then stops the others and re-raises
the first failure.  Each job parses the feed itself, or, with the setting
``reading_log``, a sixth job parses it once into a log that the five follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantpulse.settings import WINDOW_1M, WINDOW_30S, TelemetrySettings
from plantpulse.sources.messages import read_messages
from plantpulse.streaming import jobs
from plantpulse.streaming.reading_log import follow_reading_log, start_reading_log


def kafka_source(settings: TelemetrySettings) -> Callable[[SparkSession], DataFrame]:
    def make(spark: SparkSession) -> DataFrame:
        return read_messages(spark, settings.kafka_bootstrap_servers, settings.kafka_topic,
                             settings.starting_offsets, settings.max_offsets_per_trigger)
    return make


def _trigger(interval: str, override: dict | None) -> dict:
    return override if override is not None else {"processingTime": interval}


def start_service(spark: SparkSession, settings: TelemetrySettings,
                  source: Callable[[SparkSession], DataFrame] | None = None,
                  trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the five jobs; ``trigger`` overrides every job's interval (e.g. ``availableNow``).

    With ``availableNow`` and a reading log, the log is brought up to date first.
    """
    if not (settings.archive_root and settings.store_root and settings.checkpoint_root):
        raise ValueError("archive_root, store_root and checkpoint_root must be set")
    make = source or kafka_source(settings)
    # Forget queries that ended earlier in this session, so waiting sees only these jobs.
    spark.streams.resetTerminated()
    store = settings.store_root.rstrip("/")
    ckpt = settings.checkpoint_root.rstrip("/")
    queries = {}
    if settings.reading_log:
        queries["reading_log"] = log = start_reading_log(
            make(spark), settings.reading_log, _trigger(settings.log_trigger, trigger))
        if trigger and trigger.get("availableNow"):
            log.awaitTermination()
        make = lambda spark: follow_reading_log(spark, settings.reading_log)
    return queries | {
        "raw_archive": jobs.start_archive_stream(
            make(spark), settings.archive_root, f"{store}/raw_batch_manifest", f"{ckpt}/raw_archive",
            settings.archive_bucket, _trigger(settings.archive_trigger, trigger)),
        "anomalies": jobs.start_anomaly_stream(
            make(spark), f"{store}/anomaly_events", f"{ckpt}/anomalies", f"{store}/rejected_messages",
            _trigger(settings.anomaly_trigger, trigger), settings.temp_threshold, settings.vibration_threshold),
        "agg_30s": jobs.start_metrics_stream(
            make(spark), WINDOW_30S, f"{store}/aggregated_metrics_30s", f"{ckpt}/agg_30s",
            _trigger(settings.metrics_30s_trigger, trigger), settings.watermark_delay, name="agg_30s",
            changelog_path=f"{store}/metrics_changelog"),
        "agg_1m": jobs.start_metrics_stream(
            make(spark), WINDOW_1M, f"{store}/aggregated_metrics_1m", f"{ckpt}/agg_1m",
            _trigger(settings.metrics_1m_trigger, trigger), settings.watermark_delay, name="agg_1m",
            changelog_path=f"{store}/metrics_changelog"),
        "console": jobs.start_console_stream(
            make(spark), settings.console_rows, _trigger(settings.anomaly_trigger, trigger),
            checkpoint=f"{ckpt}/console"),
    }


def await_any(spark: SparkSession, queries: dict[str, StreamingQuery]) -> None:
    """Wait until any job stops, stop the rest, and re-raise a failure."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()
    for q in queries.values():
        err = q.exception()
        if err is not None:
            raise err


def run_service(spark: SparkSession, settings: TelemetrySettings | None = None,
                source: Callable[[SparkSession], DataFrame] | None = None) -> None:
    """Run the service with settings from the environment until any job stops."""
    settings = settings or TelemetrySettings.from_env()
    await_any(spark, start_service(spark, settings, source))


def main() -> None:
    """Run the service: ``python -m plantpulse.streaming.service`` with ``PLANTPULSE_*`` settings."""
    from plantpulse.session import build_session
    run_service(build_session("plantpulse-service"))


if __name__ == "__main__":
    main()
