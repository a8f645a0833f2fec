"""Result tables as Parquet folders that are safe to replay and to interrupt.

A table is a folder with a commit log.  A write first reserves its ids, then
puts its rows into a new folder ``_batch=<label>/attempt=<n>``, and last adds
a record to ``_commits``.  Readers take only folders that the log names, the
newest attempt of each label.  A crash between any two steps therefore leaves
at most a gap in the ids and an unused folder, never half a batch or an id
given twice.  Writing the same micro-batch again (after a restart or a retried
task) leaves one copy.

The label names the run and the micro-batch; run numbers kept with the table
make labels of a new checkpoint differ from the old ones.  Records and markers
appear under their name by a rename, so none is ever read half written.

With ``rules`` a table fills the defaults of its columns and sets aside rows
that break a column rule, in a table of their own with the reason.

Keyed tables (``upsert``) keep every batch's rows and resolve the latest row
per key when read: batches are ordered by label, newer wins.  The stored rows
of an earlier system can serve as the table's base.  A table has one writer
at a time (one stream query or one batch job).
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.table_rules import apply_defaults, validate
from plantpulse.sinks.ids import with_dense_ids

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "attempt"
_COMMIT = re.compile(r"(.+?)(?:\.(\d+))?\.json")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new name, with the folders above it; an existing target is an error."""
    fs, p = _hadoop_fs(spark, source)
    _, to = _hadoop_fs(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"can't rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``.

    The text is written under another name and renamed, which replaces an
    earlier file in one step: a reader finds the old text or the new one.
    """
    fs, p = _hadoop_fs(spark, path)
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    target = fs.makeQualified(p)
    draft = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(draft, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` with its parents unless it exists."""
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones such as unfinished texts."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [n for n in (s.getPath().getName() for s in fs.listStatus(p)) if not n.startswith(".")]


def batch_label(run: int, batch_id: int) -> str:
    """Label of one micro-batch of one run; labels sort in write order."""
    return f"{run:06d}-{batch_id:012d}"


def run_number(spark: SparkSession, table_path: str, checkpoint: str) -> int:
    """The number of a stream's run into a table: kept on restart, new for a new checkpoint.

    The table remembers the query id that Spark keeps in each checkpoint.  A
    checkpoint that was reset, or that lies elsewhere, therefore never reuses
    the labels of rows already stored.  Call it from a started query.
    """
    query = json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
    runs = f"{table_path.rstrip('/')}/_runs"
    known = dict(n.split("-", 1)[::-1] for n in list_names(spark, runs))
    if query not in known:
        known[query] = str(max(map(int, known.values()), default=-1) + 1)
        write_text(spark, f"{runs}/{known[query]}-{query}", "")
    return int(known[query])


class BatchTable:
    """An append-only table written one labelled batch at a time."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None,
                 id_column: str | None = None, first_id: int = 1, rules: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.id_column = id_column
        self.first_id = first_id
        self.rules = rules

    def set_aside(self) -> BatchTable:
        """The rows that broke a column rule, with the reason in ``violation``."""
        return BatchTable(self.spark, f"{self.path}/_set_aside")

    def _commits(self) -> dict[str, int]:
        """The newest committed attempt of each label."""
        found: dict[str, int] = {}
        for name in list_names(self.spark, f"{self.path}/_commits"):
            label, attempt = _COMMIT.fullmatch(name).groups("0")
            found[label] = max(int(attempt), found.get(label, 0))
        return found

    def _commit_path(self, label: str, attempt: int) -> str:
        return f"{self.path}/_commits/{label}{f'.{attempt}' if attempt else ''}.json"

    def _committed(self, label: str) -> dict | None:
        attempt = self._commits().get(label)
        return None if attempt is None else json.loads(read_text(self.spark, self._commit_path(label, attempt)))

    def _next_id(self) -> int:
        """The first id not yet given out, kept in one small file so each batch reads O(1)."""
        text = read_text(self.spark, f"{self.path}/_ids/next")
        return self.first_id if text is None else max(self.first_id, int(text))

    def _reserve_ids(self, end: int) -> None:
        if end > self._next_id():
            write_text(self.spark, f"{self.path}/_ids/next", str(end))

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _commit(self, label: str, attempt: int, first: int, rows: int) -> None:
        record = {"label": label, "first_id": first, "rows": rows}
        write_text(self.spark, self._commit_path(label, attempt), json.dumps(record))

    def write_batch(self, df: DataFrame, label: str, stamp_time: str | None = "ingested_at") -> int:
        """Write ``df`` as batch ``label``, in place of an earlier write of the same label.

        A replay of a committed batch with the same row count reuses its ids.
        Returns the rows written; an empty batch writes nothing.
        """
        df = df.persist()
        try:
            if df.isEmpty():
                return 0
            out = df
            if self.rules:
                out, rejected = validate(apply_defaults(df, self.rules), self.rules)
                self.set_aside().write_batch(rejected, label, stamp_time=None)
                if out.isEmpty():
                    return 0
            done = self._committed(label)
            if self.id_column:
                first = done["first_id"] if done else self._next_id()
                numbered, rows = with_dense_ids(out, first, self.id_column)
                if done and done["rows"] != rows:
                    first = self._next_id()
                    numbered, rows = with_dense_ids(out, first, self.id_column)
                self._reserve_ids(first + rows)
                out = numbered
            else:
                first, rows = 0, out.count()
            if stamp_time and stamp_time not in out.columns:
                out = out.withColumn(stamp_time, F.current_timestamp())
            earlier = list_names(self.spark, f"{self.path}/{BATCH_COLUMN}={label}")
            attempt = max((int(n.partition("=")[2]) + 1 for n in earlier), default=0)
            self._write_rows(out, self._folder(label, attempt))
            self._commit(label, attempt, first, rows)
            return rows
        finally:
            df.unpersist()

    def _folder(self, label: str, attempt: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={label}/{ATTEMPT_COLUMN}={attempt}"

    def _snapshot(self) -> tuple[str | None, set[str]]:
        """Path of the newest finished snapshot and the labels of the batches it holds."""
        root = f"{self.path}/_snapshots"
        for name in sorted((n for n in list_names(self.spark, root) if n.startswith("number=")), reverse=True):
            covers = read_text(self.spark, f"{root}/{name}/_covers.json")
            if covers:
                return f"{root}/{name}", set(json.loads(covers))
        return None, set()

    def _rows(self, snapshot: str | None, batches: dict[str, int]) -> DataFrame | None:
        parts = [self.spark.read.parquet(snapshot)] if snapshot else []
        if batches:
            folders = [self._folder(*b) for b in sorted(batches.items())]
            parts.append(self.spark.read.option("basePath", self.path).parquet(*folders).drop(ATTEMPT_COLUMN))
        parts = [p.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string")) for p in parts]
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def _since(self, covered: set[str]) -> dict[str, int]:
        return {label: attempt for label, attempt in self._commits().items() if label not in covered}

    def written(self) -> DataFrame | None:
        """All rows written so far, with their batch label in ``_batch``; None before the first.

        After ``compact`` the newest snapshot stands for the batches it lists,
        and only the folders of other batches are read.
        """
        snapshot, covered = self._snapshot()
        return self._rows(snapshot, self._since(covered))

    def newest(self) -> DataFrame | None:
        """The rows of the last batch alone; None before the first.  For tables that each batch writes in full."""
        batches = self._commits()
        return self._rows(None, {max(batches): batches[max(batches)]}) if batches else None

    def compact(self, keys: tuple[str, ...] | None = None) -> str | None:
        """Write one snapshot of everything written so far; return the greatest label in it.

        With ``keys`` the snapshot keeps only the newest row per key (a keyed
        table); otherwise every row.  It lists the batches it holds, since
        jobs that share a table write labels in no common order.  The list is
        written last: without it a snapshot counts as unfinished.  Batch
        folders stay where they are, so a reader that started earlier is not
        disturbed.
        """
        snapshot, covered = self._snapshot()
        batches = self._since(covered)
        rows = self._rows(snapshot, batches)
        if rows is None:
            return None
        if keys:
            own = "_written_in"
            rows = latest_by_key(rows.withColumn(own, F.col(BATCH_COLUMN)), keys).withColumnRenamed(own, BATCH_COLUMN)
        number = int(snapshot.rsplit("=", 1)[1]) + 1 if snapshot else 0
        target = f"{self.path}/_snapshots/number={number:09d}"
        rows.write.mode("overwrite").parquet(target)
        write_text(self.spark, f"{target}/_covers.json", json.dumps(sorted(covered.union(batches))))
        return max(covered.union(batches))

    def read(self, columns: tuple[str, ...]) -> DataFrame:
        """The base rows and every written batch, in ``columns``."""
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*columns))
        w = self.written()
        if w is not None:
            parts.append(w.select(*columns))
        if not parts:
            raise ValueError(f"table {self.path} holds no rows yet")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def latest_by_key(df: DataFrame, keys: tuple[str, ...], order: str = BATCH_COLUMN) -> DataFrame:
    """One row per key: the row of the greatest ``order`` (the newest batch).

    An aggregation with ``max_by`` over a struct of the row, so Spark combines
    per key before the shuffle.
    """
    values = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert(stored: DataFrame, incoming: DataFrame, keys: tuple[str, ...],
           columns: tuple[str, ...] | None = None) -> DataFrame:
    """``stored`` with each key present in ``incoming`` replaced by the incoming row.

    Stored rows of other keys are kept unchanged.  Merging the same rows again
    gives the same table.  Both sides are projected to ``columns``
    (the incoming columns by default).  Keys compare exactly, as the join
    compares them; rows with a null key never replace anything.
    """
    cols = list(columns or incoming.columns)
    kept = stored.select(*cols).join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*cols))


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` (a folder under ``root``) the one that readers see, in one step."""
    write_text(spark, f"{root.rstrip('/')}/_current", version)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the published version; None before the first."""
    version = read_text(spark, f"{root.rstrip('/')}/_current")
    return version and f"{root.rstrip('/')}/{version}"


def new_version(spark: SparkSession, root: str) -> str:
    """A name that no version under ``root`` has, in order of time."""
    taken = [int(n[1:]) for n in list_names(spark, root) if re.fullmatch(r"v\d+", n)]
    return f"v{max(taken, default=0) + 1:06d}"


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` (a rerun replaces it) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
