"""Writing the raw archive as hourly NDJSON files, and its manifest.

Every record is written by the executors (nothing is collected), foldered by
the UTC hour of its broker time so that a replay lands in the same folders,
and under a batch folder so that a replay replaces only its own files.
Nulls are written explicitly and times carry their offset and microseconds,
so the archive reads back without loss.  Each record holds its payload twice,
as text and as fields, so the files are compressed with gzip.  The manifest is
computed from the files after they are written, one row per file, and is the
commit record of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.text import key_part
from plantpulse.operators.archive import with_archive_partition
from plantpulse.schemas import ARCHIVE_PARTITIONS, ARCHIVE_RECORD_COLUMNS, READING_SCHEMA
from plantpulse.settings import FILE_FORMAT_JSON

# Archived times: ISO 8601 with microseconds and an explicit offset.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
BATCH_FOLDER = "batch"

ARCHIVE_FILE_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields)
    + [T.StructField("raw_payload", T.StringType()),
       T.StructField("kafka_timestamp", T.TimestampType()),
       T.StructField("event_time", T.TimestampType())]
)

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ARCHIVE_TIME_FORMAT, "encoding": "UTF-8"}
# One task reads a whole gzip file, so a file's length is bounded.
RECORDS_PER_FILE = 500_000
_WRITE_OPTIONS = {**_JSON_OPTIONS, "compression": "gzip", "maxRecordsPerFile": str(RECORDS_PER_FILE)}
# A task keeps this many hours' files open at once; only records of further hours are sorted by folder.
OPEN_FILES = 48
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def archive_records(parsed: DataFrame) -> DataFrame:
    """The archived form of parsed readings: record columns plus folder hour."""
    return with_archive_partition(parsed.select(*ARCHIVE_RECORD_COLUMNS))


def _write_folders(spark: SparkSession, writer: DataFrameWriter, root: str) -> None:
    """Write records to their folders as they come.

    Otherwise each task first sorts whole records by folder, which spills
    them to disk once a task's share outgrows its memory.
    """
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        writer.partitionBy(*ARCHIVE_PARTITIONS, BATCH_FOLDER).options(**_WRITE_OPTIONS).json(root)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def write_hourly(records: DataFrame, root: str, batch: str) -> None:
    """Write records with folder columns ``year``, ``month``, ``day`` and ``hour`` as a new archive's batch ``batch``."""
    _write_folders(records.sparkSession, records.withColumn(BATCH_FOLDER, F.lit(batch)).write, root)


def write_archive(parsed: DataFrame, root: str, batch: str, num_files: int | None = None) -> list[str]:
    """Write parsed readings under ``root/year=/month=/day=/hour=/batch=<batch>/``; return the folders written.

    With ``num_files`` rows are range-partitioned on broker time first, so
    each task writes a contiguous stretch of time (few files per hour,
    balanced even when one hour is busy).  Only the folders of this batch are
    replaced.  The batch's distinct hours are noted while it is written, so
    ``parsed`` is computed once and the manifest can read just its folders.
    """
    records = archive_records(parsed).withColumn(BATCH_FOLDER, F.lit(batch))
    if num_files:
        records = records.repartitionByRange(num_files, "kafka_timestamp")
    written = Observation()
    records = records.observe(written, F.collect_set(F.struct(*ARCHIVE_PARTITIONS)).alias("hours"))
    _write_folders(records.sparkSession, records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), root)
    base = root.rstrip("/")
    return [f"{base}/year={h['year']}/month={h['month']}/day={h['day']}/hour={h['hour']}/{BATCH_FOLDER}={batch}"
            for h in written.get["hours"]]


def read_archive_files(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Read the archive files back, pruning folders outside hours ``[start, end)``.

    Partition values read back as integers.  Filters on the folder columns
    are applied to the listing, so only matching folders are opened.
    """
    df = spark.read.schema(ARCHIVE_FILE_SCHEMA).options(**_JSON_OPTIONS).json(root)
    if start is not None or end is not None:
        hour = F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                F.lit(0), F.lit(0), F.lit("UTC"))
        if start is not None:
            df = df.filter(hour >= F.lit(start).cast("timestamp"))
        if end is not None:
            df = df.filter(hour < F.lit(end).cast("timestamp"))
    return df


def batch_manifest(spark: SparkSession, root: str, batch: str, batch_id: int, bucket: str,
                   prefix: str = "raw", folders: list[str] | None = None) -> DataFrame:
    """One manifest row per file of ``batch``, counted from the files themselves.

    ``folders`` (as ``write_archive`` returns them) limits the listing to the
    batch's own folders; without it the whole archive is listed and filtered.
    ``s3_key`` is the file path under ``root`` with ``prefix`` in front.
    """
    if folders:
        files = spark.read.option("basePath", root).text(list(folders))
    else:
        files = spark.read.text(root).filter(F.col(BATCH_FOLDER) == F.lit(batch))
    files = files.select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    counts = files.groupBy("path").agg(F.count_if(F.col("value") != F.lit("")).alias("record_count"))
    rel = F.regexp_extract(F.col("path"), r"(year=[0-9]+/.*)$", 1)
    return counts.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(bucket).alias("s3_bucket"),
        F.concat(F.lit(prefix.rstrip("/") + "/"), rel).alias("s3_key"),
        F.col("record_count").cast("long").alias("record_count"),
        F.lit(FILE_FORMAT_JSON).alias("file_format"),
        F.current_timestamp().alias("written_at"),
    )


def manifest_by_hour(manifest: DataFrame) -> DataFrame:
    """Manifest rows summed per folder hour of their key."""
    key = F.col("s3_key")
    return (manifest.groupBy(*[key_part(key, p).alias(p) for p in ARCHIVE_PARTITIONS])
            .agg(F.sum("record_count").cast("long").alias("record_count"),
                 F.count(F.lit(1)).alias("files")))
