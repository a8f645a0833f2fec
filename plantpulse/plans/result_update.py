"""Bringing stored anomalies, window metrics and the device registry up to date from a finished feed, together.

One small list names the current files of all three tables and the feeds that
they hold.  It changes by one rename, so readers see all tables before or
after an update, and a run that fails changes none of them.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import ingest
from plantpulse.operators.anomalies import detect_anomalies
from plantpulse.operators.metrics import multi_window_metrics
from plantpulse.operators.registry import dated_registry, merge_registry
from plantpulse.operators.table_rules import apply_defaults, violation
from plantpulse.schemas import ANOMALY_COLUMNS, ANOMALY_TABLE_COLUMNS, METRIC_COLUMNS, METRIC_KEY, METRIC_TABLE_COLUMNS
from plantpulse.session import use_utc, work_dir
from plantpulse.sinks.dated import UnlistedDatedTable
from plantpulse.sinks.ids import with_dense_ids
from plantpulse.sinks.store import latest_by_key, new_version, read_text, upsert, write_text
from plantpulse.sources.tables import AGGREGATED_METRICS, ANOMALY_EVENTS, STORED_REGISTRY, TELEMETRY_MESSAGES, read_table

TABLES = (ANOMALY_EVENTS, AGGREGATED_METRICS, STORED_REGISTRY)
RULES = {ANOMALY_EVENTS: "anomaly_events", AGGREGATED_METRICS: "aggregated_metrics", STORED_REGISTRY: "device_registry"}
REPORT = ("rows_before", "added", "replaced", "set_aside", "rows_after")


def feed_mark(messages: DataFrame) -> str:
    """A mark of the broker records in ``messages``, whatever their order: the same feed has the same mark."""
    record = F.xxhash64("topic", "partition", "offset", "timestamp").cast("decimal(20,0)")
    rows, total = messages.agg(F.count(F.lit(1)), F.sum(record)).first()
    return f"{rows}:{total or 0}"


class ResultTables:
    """The three result tables under ``root``, on top of the ``base`` rows that an earlier system stored."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        text = read_text(spark, f"{self.root}/_tables.json")
        self.listed = {"feeds": [], "anomalies": [], "days": {}, "registry": None} if text is None else json.loads(text)

    def publish(self, listed: dict) -> ResultTables:
        """Make the files in ``listed`` the current ones of all tables, in one step; returns the tables after it."""
        write_text(self.spark, f"{self.root}/_tables.json", json.dumps(listed))
        return ResultTables(self.spark, self.root, self.base)

    def _files(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def metrics(self) -> UnlistedDatedTable:
        """The window metrics by day; of stored windows with equal keys the one with the greatest id counts."""
        stored = self.base[AGGREGATED_METRICS].withColumn("_order", F.col("id"))
        table = UnlistedDatedTable(self.spark, f"{self.root}/metrics", "window_start", METRIC_TABLE_COLUMNS,
                                   base=latest_by_key(stored, METRIC_KEY, order="_order"))
        table.listing = self.listed["days"]
        return table

    def read(self, name: str) -> DataFrame:
        """One of the tables as last published."""
        if name == AGGREGATED_METRICS:
            return self.metrics().read() if self.listed["feeds"] else self.base[name]
        if name == STORED_REGISTRY:
            return self._files(self.listed["registry"]) if self.listed["registry"] else self.base[name]
        stored = self.base[name].select(*ANOMALY_TABLE_COLUMNS)
        added = self.listed["anomalies"]
        return stored.unionByName(self._files(*added).select(*ANOMALY_TABLE_COLUMNS)) if added else stored


def _stamped(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``new`` rows with ids and a batch number after the stored ones; an ``id`` they have already stays.

    ``new`` must come from files: ids are counted in one pass and given in another.
    """
    last_id, last_batch = stored.agg(F.max("id"), F.max("batch_id")).first()
    first = new.filter(F.col("id").isNull()).drop("id")
    numbered, _ = with_dense_ids(first, (last_id or 0) + 1)
    rows = new.filter(F.col("id").isNotNull()).unionByName(numbered)
    return rows.withColumn("batch_id", F.lit(0 if last_batch is None else last_batch + 1).cast("long"))


def _computed(readings: DataFrame, tables: ResultTables) -> dict[str, DataFrame]:
    """This feed's rows for each table, with whether their key is stored already (``known``)."""
    no_id = F.lit(None).cast("long").alias("id")
    anomalies = detect_anomalies(readings).select(no_id, *ANOMALY_COLUMNS, F.lit(False).alias("known"))

    keys = tables.metrics().read().select("id", *METRIC_KEY)
    windows = multi_window_metrics(readings).select(*METRIC_COLUMNS).join(keys, list(METRIC_KEY), "left")

    stored, current = tables.read(STORED_REGISTRY), dated_registry(readings)
    seen = current.select("device_id", F.lit(True).alias("_seen"))
    held = stored.select("device_id", F.lit(True).alias("_held")).distinct()
    merged = merge_registry(stored.join(seen, "device_id", "left_semi"), current)
    registry = merged.join(held, "device_id", "left").withColumn("known", F.col("_held").isNotNull()).drop("_held")
    return {ANOMALY_EVENTS: anomalies, AGGREGATED_METRICS: windows.withColumn("known", F.col("id").isNotNull()), STORED_REGISTRY: registry}


def update_results(messages: DataFrame, tables: ResultTables) -> tuple[ResultTables, DataFrame]:
    """Add a finished feed to the tables; returns them with a report per table and device.

    The feed is parsed once.  Rejected messages stay in the update's
    ``readings`` folder with their ``reason``, and rows that break a column
    rule in its ``computed`` folder with their ``violation``; for a device
    whose merged registry row breaks one, the stored row stays.  A feed that
    the tables hold already changes nothing.
    """
    spark, mark = messages.sparkSession, feed_mark(messages)
    if mark in tables.listed["feeds"]:
        return tables, _report(tables, tables, {})
    version = new_version(spark, tables.root)
    folder = f"{tables.root}/{version}"
    ingest.stored_form(ingest.parse_readings(messages)).write.parquet(f"{folder}/readings")
    readings = ingest.accepted_readings(spark.read.parquet(f"{folder}/readings"))

    judged, fit = {}, {}
    for name, rows in _computed(readings, tables).items():
        filled = apply_defaults(rows, RULES[name])
        filled.withColumn("violation", violation(filled, RULES[name])).write.parquet(f"{folder}/computed/{name}")
        judged[name] = spark.read.parquet(f"{folder}/computed/{name}")
        fit[name] = judged[name].filter("violation is null").drop("violation", "known")

    _stamped(fit[ANOMALY_EVENTS], tables.read(ANOMALY_EVENTS)).write.parquet(f"{folder}/anomalies")
    metrics = tables.metrics()
    metrics.merge(_stamped(fit[AGGREGATED_METRICS], tables.read(AGGREGATED_METRICS)), METRIC_KEY)
    upsert(tables.read(STORED_REGISTRY), fit[STORED_REGISTRY], ("device_id",)).write.parquet(f"{folder}/registry")
    after = tables.publish({
        "feeds": [*tables.listed["feeds"], mark], "anomalies": [*tables.listed["anomalies"], f"{version}/anomalies"],
        "days": metrics.listing, "registry": f"{version}/registry"})
    return after, _report(tables, after, judged)


def _report(before: ResultTables, after: ResultTables, judged: dict[str, DataFrame]) -> DataFrame:
    """Per table and device, the stored rows before and after, and this run's rows by what became of them."""
    what = F.when(F.col("violation").isNotNull(), "set_aside").when(F.col("known"), "replaced").otherwise("added")
    parts = []
    for name in TABLES:
        rows = [(before.read(name), F.lit("rows_before")), (after.read(name), F.lit("rows_after"))]
        rows += [(judged[name], what)] if name in judged else []
        parts += [r.groupBy("device_id", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
                  for r, kind in rows]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.groupBy("table_name", "device_id").agg(
        *[F.sum(F.when(F.col("kind") == c, F.col("n")).otherwise(0)).alias(c) for c in REPORT])


def result_tables_update(spark: SparkSession, root: str) -> DataFrame:
    """All three stored result tables brought up to date from the feed; rows before, changed and after per table and device."""
    use_utc(spark)
    tables = ResultTables(spark, work_dir(spark, "result-update"), {name: read_table(spark, root, name) for name in TABLES})
    return update_results(read_table(spark, root, TELEMETRY_MESSAGES), tables)[1]
