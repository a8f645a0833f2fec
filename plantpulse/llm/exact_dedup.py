"""Exact duplicates: which row stays of each group of equal texts.

Two texts are equal when they are identical after every run of white space
is replaced by one space.  A null text counts as the empty text.

Groups are merged in three steps, and each compares the whole text, not only
its digest.  Spark first combines equal texts inside a map task.  The winners
then meet per digest and salt, and last the winners of all salts meet.  So a
text that fills a third of the table reaches any one task as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.text import collapsed, read_documents, stored

SALTS = 64


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex,
                     salts: int = SALTS) -> DataFrame:
    """One row per text that occurs more than once: ``digest``, ``keep_id`` (its least doc_id), ``group_size``.

    The job stops if two different texts share a digest, rather than merge them.
    """
    rows = docs.select("doc_id", collapsed("text").alias("content")).select(
        "doc_id", "content", digest(F.col("content")).alias("digest"),
        (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    texts = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = texts.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count(F.lit(1)).alias("texts"))
    one_text = F.when(F.col("texts") > 1, F.raise_error(F.lit("two different texts share a digest"))).otherwise(True)
    return groups.filter(one_text & (F.col("group_size") > 1)).select("digest", "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex,
                    salts: int = SALTS) -> DataFrame:
    """Every row's group: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest).

    The row with the least doc_id stays.  Rows repeated under that doc_id are
    all marked as kept; ``drop_duplicates`` leaves one of them.  A row without
    doc_id is never kept while a copy has one.  An empty table gives no rows.
    """
    groups = stored(duplicate_groups(docs, digest, salts), "exact-groups")
    keyed = docs.select("doc_id", digest(collapsed("text")).alias("digest"))
    return keyed.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows repeated under the staying doc_id leave one row.
    """
    groups = stored(duplicate_groups(docs, salts=salts), "exact-groups")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       sha256_hex(collapsed("text")).alias("digest"))
    kept = rows.join(groups, "digest", "left").filter(
        F.col("keep_id").isNull() | (F.col("id") == F.col("keep_id")))
    return kept.dropDuplicates(["digest"]).select("row.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The exact-duplicate group of every document."""
    return mark_duplicates(read_documents(spark, root))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(content) AS text_sha256
FROM texts WINDOW g AS (PARTITION BY content)
"""
