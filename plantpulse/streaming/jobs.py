"""Stream jobs over the broker feed.

Each job reads the feed, parses it with the fixed reading schema (or follows
a log of parsed readings, see ``streaming.reading_log``) and hands every
micro-batch to a writer through ``foreachBatch``.  Writers label their
output with the run (kept beside the checkpoint) and the micro-batch id and
replace what an earlier attempt of the same batch wrote, so a restart or a
replayed batch neither loses nor doubles rows.  A failed write raises, so
the batch is retried rather than skipped.  Empty micro-batches write nothing.

The window jobs keep per-device window state with a watermark on event time
and emit changed windows in update mode; their table resolves the newest row
per window key when read.  ``LateRowCounter`` follows what each windowed job
read, and ``input_and_late`` tells how many readings came too late for their
window.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from plantpulse.operators.anomalies import detect_anomalies
from plantpulse.operators.ingest import accepted_readings, parsed_source, rejected_readings, stored_form
from plantpulse.operators.metrics import window_metrics
from plantpulse.operators.quality import feed_totals
from plantpulse.schemas import ANOMALY_TABLE_COLUMNS, METRIC_COLUMNS, METRIC_KEY
from plantpulse.settings import TEMP_THRESHOLD_C, VIBRATION_THRESHOLD_HZ, WATERMARK_DELAY
from plantpulse.sinks.archive import batch_manifest, write_archive
from plantpulse.sinks.store import BATCH_COLUMN, BatchTable, batch_label, latest_by_key, run_number

MEASURES = ("temperature", "humidity", "pressure", "vibration")
READINGS_METRIC = "accepted_readings"
QUARANTINE_COLUMNS = ("partition", "offset", "kafka_timestamp", "raw_payload", "reason")

log = logging.getLogger("plantpulse.streaming")


def _start(df: DataFrame, name: str, writer, checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return w.start()


def start_anomaly_stream(source: DataFrame, table_path: str, checkpoint: str,
                         quarantine_path: str | None = None, trigger: dict | None = None,
                         temperature: float = TEMP_THRESHOLD_C, vibration: float = VIBRATION_THRESHOLD_HZ,
                         name: str = "anomalies") -> StreamingQuery:
    """Detect breaches per micro-batch and append them once to the anomaly table.

    Rejected messages go to ``quarantine_path`` with their reason.  The store
    fills ``id``, ``ingested_at`` and other defaults, and sets aside rows that
    break a column rule; ``batch_id`` is the micro-batch id.
    """
    spark = source.sparkSession
    table = BatchTable(spark, table_path, id_column="id", rules="anomaly_events")
    quarantine = BatchTable(spark, quarantine_path) if quarantine_path else None
    # Each micro-batch is kept while both tables are written: only what they store of it.
    payload = F.when(F.col("reason").isNotNull(), F.col("raw_payload")).alias("raw_payload")
    parsed = stored_form(parsed_source(source)).select(
        "partition", "offset", "kafka_timestamp", payload, "reason", "device_id", "event_time", *MEASURES)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            label = batch_label(run_number(spark, table_path, checkpoint), batch_id)
            if quarantine is not None:
                quarantine.write_batch(rejected_readings(batch).select(*QUARANTINE_COLUMNS), label)
            found = detect_anomalies(accepted_readings(batch), temperature, vibration)
            table.write_batch(found.withColumn("batch_id", F.lit(batch_id).cast("long")), label)
        finally:
            batch.unpersist()

    return _start(parsed, name, write, checkpoint, trigger or {"processingTime": "10 seconds"})


def read_anomaly_table(spark: SparkSession, table_path: str, base: DataFrame | None = None) -> DataFrame:
    return BatchTable(spark, table_path, base=base).read(ANOMALY_TABLE_COLUMNS)


def start_metrics_stream(source: DataFrame, duration: str, table_path: str, checkpoint: str,
                         trigger: dict | None = None, watermark: str = WATERMARK_DELAY,
                         slide: str | None = None, name: str | None = None,
                         changelog_path: str | None = None, compact_every: int = 500) -> StreamingQuery:
    """Window metrics per device with a watermark; each micro-batch's changed windows are upserted.

    The table keeps each batch's rows under its label and ``read_metrics_table``
    returns the newest row per window key.  With ``changelog_path`` every
    emitted update is also appended to a changelog with its batch and job.
    Every ``compact_every`` micro-batches the table gets a snapshot of its
    newest rows, so that reading it stays cheap.
    """
    spark = source.sparkSession
    track_late_rows(spark)
    query = name or f"metrics_{duration.replace(' ', '_')}"
    table = BatchTable(spark, table_path, rules="aggregated_metrics")
    changelog = BatchTable(spark, changelog_path) if changelog_path else None
    readings = accepted_readings(parsed_source(source)).select("device_id", "event_time", *MEASURES)
    # A reading without any time has no window, so it can't be late for one.
    counted = readings.observe(READINGS_METRIC, F.count("event_time").alias("readings"))
    metrics = window_metrics(counted.withWatermark("event_time", watermark), duration, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            label = batch_label(run_number(spark, table_path, checkpoint), batch_id)
            rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            table.write_batch(rows, label)
            if (batch_id + 1) % compact_every == 0:
                table.compact(METRIC_KEY)
            if changelog is not None:
                changelog.write_batch(rows.withColumn("query", F.lit(query)), f"{query}-{label}")
        finally:
            batch.unpersist()

    return _start(metrics, query, write, checkpoint, trigger or {"processingTime": duration}, mode="update")


def read_metrics_table(spark: SparkSession, table_path: str, base: DataFrame | None = None) -> DataFrame:
    """The metrics table: base rows overridden by the newest streamed row of each window key."""
    written = BatchTable(spark, table_path).written()
    parts = []
    if base is not None:
        parts.append(base.select(*METRIC_COLUMNS).withColumn(BATCH_COLUMN, F.lit("")))
    if written is not None:
        parts.append(written.select(*METRIC_COLUMNS, BATCH_COLUMN))
    if not parts:
        raise ValueError(f"table {table_path} holds no rows yet")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by_key(rows, METRIC_KEY).select(*METRIC_COLUMNS)


def start_archive_stream(source: DataFrame, archive_root: str, manifest_path: str, checkpoint: str,
                         bucket: str, trigger: dict | None = None, prefix: str = "raw",
                         name: str = "raw_archive") -> StreamingQuery:
    """Archive every record of each micro-batch as hourly NDJSON, then record its files.

    Manifest rows are written only after the archive write succeeded; both
    are replaced when the batch is replayed.
    """
    spark = source.sparkSession
    manifest = BatchTable(spark, manifest_path, id_column="id", rules="raw_batch_manifest")
    parsed = parsed_source(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        label = batch_label(run_number(spark, archive_root, checkpoint), batch_id)
        folders = write_archive(batch, archive_root, label)
        files = batch_manifest(spark, archive_root, label, batch_id, bucket, prefix, folders)
        manifest.write_batch(files, label, stamp_time=None)

    return _start(parsed, name, write, checkpoint, trigger or {"processingTime": "15 seconds"})


def start_console_stream(source: DataFrame, rows: int = 20, trigger: dict | None = None,
                         checkpoint: str | None = None, tee_path: str | None = None,
                         temperature: float = TEMP_THRESHOLD_C, vibration: float = VIBRATION_THRESHOLD_HZ,
                         name: str = "anomaly_console") -> StreamingQuery:
    """Print each micro-batch's anomalies, untruncated, at most ``rows`` per batch.

    With ``tee_path`` the rows handed to the console are also kept, labelled
    by batch, for checking what operators were shown.
    """
    spark = source.sparkSession
    found = detect_anomalies(accepted_readings(parsed_source(source)), temperature, vibration)
    tee = BatchTable(spark, tee_path) if tee_path else None

    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            print(f"-- anomalies, micro-batch {batch_id}")
            batch.show(rows, truncate=False)
            if tee is not None:
                run = run_number(spark, tee_path, checkpoint) if checkpoint else 0
                tee.write_batch(batch, batch_label(run, batch_id), stamp_time=None)
        finally:
            batch.unpersist()

    w = found.writeStream.queryName(name).foreachBatch(show).trigger(**(trigger or {"processingTime": "10 seconds"}))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


def start_feed_totals_stream(source: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None, name: str = "feed_totals") -> StreamingQuery:
    """Running totals of messages, accepted readings and injected anomalies, complete at every trigger.

    The state is one row.  Each trigger adds the complete current totals as a
    new batch, so ``read_feed_totals`` always finds the last complete one.
    """
    spark = source.sparkSession
    totals = feed_totals(parsed_source(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(run_number(spark, table_path, checkpoint), batch_id)
        BatchTable(spark, table_path).write_batch(batch, label, stamp_time=None)

    return _start(totals, name, write, checkpoint, trigger or {"processingTime": "10 seconds"}, mode="complete")


def read_feed_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest totals; the stream must have written some."""
    return BatchTable(spark, table_path).newest().drop(BATCH_COLUMN)


class LateRowCounter(StreamingQueryListener):
    """Sums what each query read over its whole life in this session, by query id.

    ``seen`` counts source rows and ``accepted`` the readings that have a
    window.  ``dropped`` is Spark's own count of late rows.  Spark counts them
    after partial aggregation, so several readings of one window can be one row.
    """

    def __init__(self):
        self._changed = threading.Condition()
        self._ended: set[str] = set()
        self.dropped: dict[str, int] = {}
        self.seen: dict[str, int] = {}
        self.accepted: dict[str, int] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        key = str(p.id)
        n = sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators)
        observed = p.observedMetrics.get(READINGS_METRIC)
        with self._changed:
            self.dropped[key] = self.dropped.get(key, 0) + n
            self.seen[key] = self.seen.get(key, 0) + int(p.numInputRows or 0)
            self.accepted[key] = self.accepted.get(key, 0) + int(observed["readings"] or 0 if observed else 0)
        if n:
            log.warning("stream %s dropped late rows in micro-batch %s", p.name, p.batchId)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def wait_for_end(self, query: StreamingQuery, seconds: float = 120) -> None:
        """Reports arrive in order but late; the one of the query's end is the last."""
        with self._changed:
            if not self._changed.wait_for(lambda: str(query.runId) in self._ended, seconds):
                raise TimeoutError(f"no report of the end of stream {query.name} within {seconds} s")


_TRACKERS: dict[int, LateRowCounter] = {}


def track_late_rows(spark: SparkSession) -> LateRowCounter:
    """The session's counter of late rows, attached on first use (one per session)."""
    key = id(spark)
    if key not in _TRACKERS:
        _TRACKERS[key] = LateRowCounter()
        spark.streams.addListener(_TRACKERS[key])
    return _TRACKERS[key]


def dropped_rows(query: StreamingQuery) -> int:
    """Rows a query dropped as late, by Spark's count over its retained progress reports.

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates``
    reports; ``input_and_late`` counts readings over a query's whole life.
    """
    return sum(int(op.numRowsDroppedByWatermark or 0)
               for p in query.recentProgress for op in p.stateOperators)


def input_and_late(query: StreamingQuery, spark: SparkSession, table_path: str) -> tuple[int, int]:
    """Rows that an ended metrics query read, and readings that came too late for their window.

    A reading is late if no window of the table counts it.  This holds for
    tumbling windows and a table that the query has filled in this session.
    """
    counter = track_late_rows(spark)
    counter.wait_for_end(query)
    kept = 0
    if BatchTable(spark, table_path).written() is not None:
        kept = read_metrics_table(spark, table_path).agg(F.sum("reading_count")).first()[0] or 0
    return counter.seen.get(query.id, 0), counter.accepted.get(query.id, 0) - kept
