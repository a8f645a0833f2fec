"""Text helpers for archive object keys and bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive object key: raw/year=YYYY/month=MM/day=DD/hour=HH/batch-<id>-<clock>.json
ARCHIVE_PREFIX = "raw/"
ARCHIVE_SUFFIX = ".json"


def is_archive_key(key: Column) -> Column:
    """Archive objects are the keys under ``raw/`` ending in ``.json``; placeholders are not."""
    return key.startswith(ARCHIVE_PREFIX) & key.endswith(ARCHIVE_SUFFIX)


def key_part(key: Column, name: str) -> Column:
    """Integer value of ``name=`` in an object key, null when absent."""
    return F.regexp_extract(key, rf"(?:^|/){name}=([0-9]+)(?:/|$)", 1).try_cast("int")


def batch_from_key(key: Column) -> Column:
    """The integer after ``batch-`` in the file name of an object key."""
    return F.regexp_extract(key, r"(?:^|/)batch-([0-9]+)[^/]*$", 1).try_cast("long")


def body_lines(body: Column) -> Column:
    """Lines of a body, split on newline; a trailing newline adds no line."""
    return F.split(body, "\n")


def count_nonempty_lines(body: Column) -> Column:
    """Number of non-empty lines of ``body``; an empty or null body gives 0."""
    return F.coalesce(F.size(F.filter(body_lines(body), lambda x: x != F.lit(""))), F.lit(0)).cast("long")
