"""A keyed table in day folders, merged by rewriting only the days that new rows touch.

A merge writes the touched days anew, beside the old ones, and then publishes
a list that names the current folder of every day.  The list changes by one
rename, so readers see the table before or after a merge and never a mix, and
the files of all other days stay as they are.

Rows of an earlier system can serve as the table's base: a day counts as the
base's until a merge has touched it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.sinks.store import list_names, new_version, read_text, upsert, write_text

NO_DAY = "none"  # the day of rows without a time


class DatedTable:
    """A table of rows with ``columns``, in folders by the UTC day of ``time_column``."""

    def __init__(self, spark: SparkSession, root: str, time_column: str, columns: tuple[str, ...], base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns
        self.base = base
        self._day = F.coalesce(F.date_format(time_column, "yyyy-MM-dd"), F.lit(NO_DAY))

    def folders(self) -> dict[str, str | None]:
        """The current folder of each day that has been written; None for a day left without rows."""
        text = read_text(self.spark, f"{self.root}/_days.json")
        return {} if text is None else json.loads(text)

    def _rows(self, folders: dict[str, str | None], base_days) -> DataFrame:
        parts = []
        paths = [f"{self.root}/{f}" for f in sorted(filter(None, folders.values()))]
        if paths:
            parts.append(self.spark.read.parquet(*paths).select(*self.columns))
        if self.base is not None:
            parts.append(self.base.filter(base_days).select(*self.columns))
        if not parts:
            raise ValueError(f"table {self.root} holds no rows yet")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self) -> DataFrame:
        """The whole table."""
        folders = self.folders()
        return self._rows(folders, ~self._day.isin(list(folders)) if folders else F.lit(True))

    def merge(self, rows: DataFrame, keys: tuple[str, ...]) -> list[str]:
        """Put ``rows`` in place of those with equal ``keys``; returns the days written.

        ``rows`` is read twice: once for its days, of which the list on the
        driver has one entry each.  A key always falls on the same day.
        """
        days = self.days_of(rows)
        if not days:
            return []
        folders = self.folders()
        merged = rows.select(*self.columns)
        if self.base is not None or any(folders.get(d) for d in days):
            merged = upsert(self.read_days(days), merged, keys, self.columns)
        self.replace_days(merged, days)
        return days

    def read_days(self, days: list[str]) -> DataFrame:
        """The rows of ``days``; only their folders are read."""
        known = {d: f for d, f in self.folders().items() if d in days}
        return self._rows(known, self._day.isin([d for d in days if d not in known]))

    def days_of(self, rows: DataFrame) -> list[str]:
        """The days that ``rows`` fall on, one entry each."""
        return sorted(r[0] for r in rows.select(self._day).distinct().collect())

    def replace_days(self, rows: DataFrame, days: list[str]) -> None:
        """Make ``rows`` all that the table holds for ``days``, in one step; a day without rows becomes empty."""
        version = new_version(self.spark, self.root)
        # Large days are split over several tasks, small ones share one.
        rows.select(*self.columns).withColumn("day", self._day).hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.root}/{version}")
        written = {n.partition("=")[2] for n in list_names(self.spark, f"{self.root}/{version}") if n.startswith("day=")}
        self._publish(self.folders() | {d: f"{version}/day={d}" if d in written else None for d in days})

    def _publish(self, folders: dict[str, str | None]) -> None:
        write_text(self.spark, f"{self.root}/_days.json", json.dumps(folders))


class UnlistedDatedTable(DatedTable):
    """A dated table whose list of day folders the caller keeps in ``listing``, to publish it together with other tables."""

    listing: dict[str, str | None] = {}

    def folders(self) -> dict[str, str | None]:
        return self.listing

    def _publish(self, folders: dict[str, str | None]) -> None:
        self.listing = folders
