"""Column rules of the result tables: defaults the store fills in, and validation.

A database would fill omitted columns and refuse rows that break NOT NULL
or length limits, failing the whole write.  Here omitted columns are filled
by ``apply_defaults`` and ``validate`` splits a DataFrame into rows that
satisfy the table's rules and rows set aside with the first broken rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.settings import ANOMALY_TYPE, DEFAULT_DEVICE_TYPE, FILE_FORMAT_JSON, SEVERITY_HIGH


@dataclass(frozen=True)
class TableRules:
    required: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    now_columns: tuple[str, ...] = ()


# NOT NULL columns, text length limits and store defaults of each result table.
TABLE_RULES = {
    "anomaly_events": TableRules(
        required=("device_id", "event_timestamp", "anomaly_type", "severity"),
        max_lengths={"device_id": 64, "anomaly_type": 64, "severity": 16},
        defaults={"anomaly_type": ANOMALY_TYPE, "severity": SEVERITY_HIGH},
        now_columns=("ingested_at",)),
    "aggregated_metrics": TableRules(
        required=("device_id", "window_start", "window_end", "window_duration", "reading_count"),
        max_lengths={"device_id": 64, "window_duration": 16},
        defaults={"reading_count": 0},
        now_columns=("ingested_at",)),
    "raw_batch_manifest": TableRules(
        required=("batch_id", "s3_bucket", "s3_key", "record_count", "file_format"),
        max_lengths={"s3_bucket": 128, "s3_key": 512, "file_format": 16},
        defaults={"record_count": 0, "file_format": FILE_FORMAT_JSON},
        now_columns=("written_at",)),
    "device_registry": TableRules(
        required=("device_id", "device_type", "first_seen", "last_seen"),
        max_lengths={"device_id": 64, "device_type": 64, "location": 128},
        defaults={"device_type": DEFAULT_DEVICE_TYPE},
        now_columns=("first_seen", "last_seen")),
}


def apply_defaults(df: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Fill the columns the store would fill when a writer omits them or leaves them null."""
    rules = TABLE_RULES[table]
    now = now if now is not None else F.current_timestamp()
    cols = {}
    for name, value in rules.defaults.items():
        cols[name] = F.coalesce(F.col(name), F.lit(value)) if name in df.columns else F.lit(value)
    for name in rules.now_columns:
        cols[name] = F.coalesce(F.col(name), now) if name in df.columns else now
    return df.withColumns(cols)


def violation(df: DataFrame, table: str) -> Column:
    """The first broken rule of a row (``<column> is null`` or ``<column> too long``), else null."""
    rules = TABLE_RULES[table]
    rule = None
    checks = [(F.col(c).isNull(), f"{c} is null") for c in rules.required if c in df.columns]
    checks += [(F.char_length(F.col(c)) > F.lit(n), f"{c} too long")
               for c, n in rules.max_lengths.items() if c in df.columns]
    for cond, text in checks:
        rule = F.when(cond, F.lit(text)) if rule is None else rule.when(cond, F.lit(text))
    return rule if rule is not None else F.lit(None).cast("string")


def validate(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: two complementary filters; rejected rows carry ``violation``."""
    marked = df.withColumn("violation", violation(df, table))
    return (marked.filter(F.col("violation").isNull()).drop("violation"),
            marked.filter(F.col("violation").isNotNull()))
