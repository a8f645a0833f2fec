"""Quality rules as a ledger of failure bits, judged by versioned policies.

``measure`` evaluates every rule once per document and stores the
measurements with one bitmask: bit i is set when rule i fails.  A policy is
a version name for a set of rules.  Applying it, or asking what the verdict
would be without one of its rules, is then bit arithmetic on the ledger and
reads no text again.

A null or empty text has no words and fails ``few_words``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.text import SPACE_RUN, collapsed, read_documents, whole_text

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    name: str
    fails: str  # SQL condition over the measurements


# Bit i of ``failed`` belongs to rule i: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "5 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("shouting", "2 * n_upper > word_chars"),
)
BASE_RULES = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE_RULES,
    "v1": tuple(r.name for r in RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    bits = {r.name: 1 << i for i, r in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """The ledger: ``doc_id``, the measurements and ``failed``, one row per document."""
    text = docs.select("doc_id", whole_text("text").alias("text"))
    words = text.select(
        "doc_id",
        F.length(F.regexp_replace("text", SPACE_RUN, "")).alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count_of(F.col("text"), UPPER).alias("n_upper"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.trim(collapsed("text")).alias("inner"))
    split = words.withColumn("words", F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", " ", -1)))
    hashed = split.withColumn("windows", F.expr(
        "case when size(words) < 3 then array() else transform(slice(words, 1, size(words) - 2), "
        "(w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))) end"))
    # Only texts that repeat a window pay for the sort.
    starts = hashed.withColumn("sorted", F.expr(
        "case when size(array_distinct(windows)) < size(windows) "
        "then sort_array(transform(windows, (h, i) -> struct(h as h, i as i))) end"))
    repeats = starts.withColumn("starts", F.expr(
        "sort_array(transform(filter(sorted, (x, i) -> x.h <=> get(sorted, i - 1).h or x.h <=> get(sorted, i + 1).h), x -> x.i))"))
    covered = F.expr("aggregate(transform(starts, (s, i) -> least(3, coalesce(get(starts, i + 1), s + 3) - s)), 0L, (a, x) -> a + x)")
    ledger = repeats.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_upper").cast("long").alias("n_upper"))
    bits = " | ".join(f"if({r.fails}, {1 << i}L, 0L)" for i, r in enumerate(RULES))
    return ledger.withColumn("failed", F.expr(bits))


def fails_policy(rules: tuple[str, ...]) -> Column:
    return F.col("failed").bitwiseAND(F.lit(policy_mask(rules))) != 0


def apply_policy(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """The ledger with ``kept``: whether no rule of the policy fails."""
    return ledger.withColumn("kept", ~fails_policy(POLICIES[version]))


def ablations(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it fails.

    The second count is what leaving the rule out would bring back.
    """
    mask = policy_mask(POLICIES[version])
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, r in enumerate(RULES) if r.name in POLICIES[version]])).alias("r")
    return masks.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failing_alone"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and the current policy's verdict."""
    ledger = apply_policy(measure(read_documents(spark, root)))
    return ledger.withColumn("base_failed", fails_policy(BASE_RULES))
