"""Running stream jobs over a finished feed, one micro-batch per hour of broker time.

A backfill or a recovery drill needs micro-batches whose bounds are known.
``HourlyFeed`` parses the feed once and lays the readings out in one folder per
hour, with as many files as the hour needs.  It lands the folders one after the
other by a rename, and the jobs take each landed hour as one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.ingest import RECORD_COLUMNS, parse_readings, stored_form
from plantpulse.sinks.store import list_names, make_folder, rename
from plantpulse.streaming.reading_log import LOG_COLUMNS, LOG_SCHEMA

AT_ONCE = {"processingTime": "0 seconds"}
_ALL_FILES = 10**9
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


class HourlyFeed:
    """Parsed broker records in one folder per UTC hour of their broker time, landed on demand."""

    def __init__(self, messages: DataFrame, folder: str):
        self.spark = messages.sparkSession
        self.folder = folder.rstrip("/")
        hour = F.date_format(F.date_trunc("hour", "timestamp"), "yyyyMMddHH")
        ordered = messages.withColumn("hour", hour).repartitionByRange("hour", "timestamp", "partition", "offset")
        parsed = stored_form(parse_readings(ordered, keep=("topic", *RECORD_COLUMNS, "hour")))
        parsed.select(*LOG_COLUMNS, "hour").write.partitionBy("hour").parquet(f"{self.folder}/waiting")
        make_folder(self.spark, f"{self.folder}/landed")
        self.hours = sorted(n for n in list_names(self.spark, f"{self.folder}/waiting") if n.startswith("hour="))

    def land(self, hour: str) -> None:
        """Show the hour's records to the streams, all at once."""
        rename(self.spark, f"{self.folder}/waiting/{hour}", f"{self.folder}/landed/{hour}")

    def stream(self) -> DataFrame:
        return (self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", str(_ALL_FILES))
                .parquet(f"{self.folder}/landed/*"))

    def landed(self) -> DataFrame:
        """The readings of all hours landed so far."""
        return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.folder}/landed")


def redeliver_last_batch(spark: SparkSession, checkpoint: str) -> None:
    """Make a stopped query run its last micro-batch again, as after a crash between write and checkpoint.

    The batch's entry in the checkpoint's commit log is renamed, not removed.
    """
    commits = f"{checkpoint.rstrip('/')}/commits"
    last = max((int(n) for n in list_names(spark, commits) if n.isdigit()), default=None)
    if last is not None:
        rename(spark, f"{commits}/{last}", f"{commits}/undone-{last}")


def run_hourly(feed: HourlyFeed, jobs: dict[str, Callable[[DataFrame, str], StreamingQuery]], checkpoints: str,
               stop_after: Collection[int] = (), redeliver: bool = False) -> None:
    """Run ``jobs`` over all hours of ``feed``, each with its own checkpoint folder.

    A job starts a query from the feed's stream and its checkpoint.  After the
    hours numbered in ``stop_after`` all queries stop, and resume with the
    next hour; with ``redeliver`` their last micro-batch then comes again.
    """
    spark = feed.spark
    before = spark.conf.get(_NO_DATA_BATCHES)
    spark.conf.set(_NO_DATA_BATCHES, "false")  # every micro-batch is an hour
    running: dict[str, StreamingQuery] = {}
    try:
        for i, hour in enumerate(feed.hours):
            feed.land(hour)
            for name, start in jobs.items():
                if name not in running:
                    running[name] = start(feed.stream(), f"{checkpoints}/{name}")
            for query in running.values():
                query.processAllAvailable()
            if i in stop_after:
                _stop(running)
                for name in jobs if redeliver else ():
                    redeliver_last_batch(spark, f"{checkpoints}/{name}")
    finally:
        _stop(running)
        spark.conf.set(_NO_DATA_BATCHES, before)


def _stop(running: dict[str, StreamingQuery]) -> None:
    for query in running.values():
        query.stop()
    running.clear()
