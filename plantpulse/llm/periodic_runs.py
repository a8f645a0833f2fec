"""Periodic runs: stretches of words that repeat one phrase three times or more.

A run has a smallest period q (words q apart are identical), holds at least
``min_words`` words and three periods, and can't be extended on either side.

Runs come from a dictionary of basic factors.  Every factor (stretch of words)
whose length is a power of two gets a name; two neighbouring factors make one
of twice the length, so the names of each length follow from those before.
Only factors that occur again in their document go on, and in ordinary prose
few do.  Two successive occurrences of a factor that fit within twice its
length lie one period apart.  Such pairs form arithmetic progressions.  Each
is extended over all neighbouring starts with the same distance, which gives
the whole run; lengths that find the same run again are deduplicated.

Work is n log n in the words of a slice of documents, whatever they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.batches import id_types, text_slices
from plantpulse.llm.workers import send_package

MIN_WORDS = 24
MIN_PERIODS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _progressions(first: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
    """(start, period, end) of each stretch of neighbouring factors that recur at one distance."""
    order = np.lexsort((first, distance))
    first, distance = first[order], distance[order]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(first) != 1) | (np.diff(distance) != 0)]))
    lasts = np.append(begins[1:], len(first)) - 1
    return np.stack([first[begins], distance[begins], first[lasts] + distance[begins] + length], axis=1)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, period, end) of all runs in a sequence of word numbers, by start, then period.

    ``min_periods`` of three or more is needed for every run to be found.
    """
    found, length = [np.zeros((0, 3), np.int64)], 1
    starts, names = np.arange(len(words)), words
    while len(starts):
        order = np.argsort(names, kind="stable")
        starts, names = starts[order], names[order]
        same, distance = names[1:] == names[:-1], np.diff(starts)
        near = same & (distance <= length)
        if near.any():
            found.append(_progressions(starts[:-1][near], distance[near], length))
        again = np.append(same, False) | np.append(False, same)
        named = np.full(len(words) + length, -1)
        named[starts[again]] = np.cumsum(np.append(True, ~same))[again]
        starts = np.sort(starts[again])
        starts = starts[named[starts + length] >= 0]
        names = named[starts] * (len(words) + 1) + named[starts + length]
        length *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    size = runs[:, 2] - runs[:, 0]
    return runs[size >= np.maximum(min_words, min_periods * runs[:, 1])]


def _described(words: list[list[bytes]], min_words: int) -> tuple[pa.Array, list[str]]:
    """The runs of each text, numbered from its own first word, and its words without repetitions."""
    ends = np.cumsum([len(w) for w in words])
    begins = ends - [len(w) for w in words]
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for own in words for w in own), np.int64, ends[-1])
    # Equal words of two texts get different numbers, so nothing recurs across texts.
    runs = find_runs(flat + np.repeat(np.arange(len(words)) * len(numbers), ends - begins), min_words)
    start, period, end = runs.T
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    keep = np.cumsum(depth)[:-1] == 0
    owner = np.searchsorted(ends, start, side="right")
    texts = [b" ".join(own).decode() for own in words]
    for i in np.unique(owner):
        texts[i] = b" ".join(w for w, k in zip(words[i], keep[begins[i]:ends[i]]) if k).decode()
    fields = [pa.array(start - begins[owner]), pa.array(end - start), pa.array(period)]
    offsets = np.append(np.searchsorted(owner, np.arange(len(words))), len(runs)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(_RUN))), texts


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` (array of start, length and period, by start, then period) and ``collapsed`` per row.

    ``collapsed`` holds the text's words, joined by one space, without those
    that any run has after its first period.  A null text has no words.
    Repeated rows and rows without doc_id are treated one by one; an empty
    table gives no rows.  Other columns are not read.
    """
    send_package(docs.sparkSession)
    id_type, arrow_id = id_types(docs)
    schema = pa.schema([("doc_id", arrow_id), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            # Bytes split at the six ASCII white-space characters, text at many more.
            runs, collapsed = _described([t.encode().split() for t in texts], min_words)
            yield pa.RecordBatch.from_arrays([pa.array(ids, arrow_id), runs.cast(schema.field("runs").type),
                                              pa.array(collapsed, pa.string())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the rest.

    The strongest run has the greatest length per period, compared exactly;
    of equal ones the first counts.  Without a run its four columns are null.
    """
    rows = periodic_runs(docs)
    stronger = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = rows.withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), stronger))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
