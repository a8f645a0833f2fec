"""Quality scores from gradient-boosted trees over document statistics.

Spark computes the statistics of every document once.  A bounded sample of
labelled rows trains the trees: values are sorted into histogram bins, and a
level's splits are found from sums per bin.  All trees are full binary trees
of one depth, laid out in flat arrays, so that numpy walks a whole batch down
one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.quality_rules import SYMBOLS, UPPER
from plantpulse.llm.text import SPACE_RUN, collapsed, read_documents, stored, whole_text
from plantpulse.llm.workers import send_package

DIGITS = "0123456789"
MARKS = ".,;:!?'\"()-"


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics``: lengths, and shares of kinds of characters, words and lines.

    A null or empty text has all shares 0.
    """
    text = docs.select("doc_id", whole_text("text").alias("text"), F.trim(collapsed("text")).alias("inner"))
    share = lambda part, whole: F.coalesce(part / F.nullif(whole.cast("double"), F.lit(0.0)), F.lit(0.0))
    count_of = lambda marks: F.length("text") - F.length(F.translate("text", marks, ""))
    split = text.withColumns({
        "words": F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", " ", -1)),
        "lines": F.split("text", "\n", -1),
        "n": F.length(F.regexp_replace("text", SPACE_RUN, ""))})
    n, words, lines = F.col("n"), F.size("words"), F.size("lines")
    return split.select("doc_id", F.array(
        F.log1p(words), share(n, words), share(F.size(F.array_distinct("words")), words),
        share(F.size(F.array_distinct("lines")), lines), share(words, lines),
        share(count_of(SYMBOLS), n), share(count_of(UPPER), n), share(count_of(DIGITS), n), share(count_of(MARKS), n),
        share(count_of("!"), n), share(count_of("|"), words), share(F.octet_length("text") - F.length("text"), n),
        share(F.size(F.filter("words", lambda w: F.length(w) <= 3)), words)).alias("statistics"))


@dataclass
class Forest:
    """``feature`` and ``threshold`` hold each tree's inner nodes level by level, ``leaf`` its leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2,
          smoothing: float = 1.0) -> Forest:
    """Boost trees on the logistic loss; a node without a useful split sends all rows left."""
    count, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], 1)
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total = np.full(count, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-9)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, nodes * bins).reshape(nodes, bins).cumsum(1)
                h = np.bincount(cell, curvature, nodes * bins).reshape(nodes, bins).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
                gain = gain[:, :len(cuts[f])]
                at = gain.argmax(1)
                top = gain[np.arange(nodes), at]
                for i in np.flatnonzero(top > best):
                    best[i], feature[t, first + i], threshold[t, first + i] = top[i], f, cuts[f][at[i]]
            node = 2 * node + 1 + (rows[np.arange(count), feature[t, node]] > threshold[t, node])
        ends = node - inner
        leaf[t] = rate * np.bincount(ends, gradient, inner + 1) / (np.bincount(ends, curvature, inner + 1) + smoothing)
        total += leaf[t][ends]
    return Forest(feature, threshold, leaf, base)


def fit(statistics: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> Forest | None:
    """Train on about ``most_rows`` labelled documents at most, picked by a hash of their id; None without labels.

    ``labels`` holds ``doc_id`` and ``quality``; rows with a null are left out.
    """
    known = labels.filter("doc_id is not null and quality is not null")
    part = min(1.0, most_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**30 < part).select("doc_id", "quality")
    sample = statistics.join(picked, "doc_id").orderBy("doc_id", "quality").select("statistics", "quality").toPandas()
    if sample.empty:
        return None
    return train(np.stack(sample["statistics"]), sample["quality"].to_numpy(np.float64))


def score(statistics: DataFrame, forest: Forest | None) -> DataFrame:
    """``statistics`` with ``score``, the probability of good quality; 0.5 for all without a forest."""
    spark = statistics.sparkSession
    send_package(spark)
    if forest is None:
        return statistics.withColumn("score", F.lit(0.5))
    shared = spark.sparkContext.broadcast(forest)  # a few KB

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.predict(np.stack(rows)) if len(rows) else [], dtype="float64")

    return statistics.withColumn("score", probability("statistics"))


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Documents whose labels are kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    statistics = stored(document_statistics(read_documents(spark, root)), "statistics")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out())
    return score(statistics, fit(statistics, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
