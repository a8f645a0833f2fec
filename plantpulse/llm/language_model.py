"""Log-probabilities of texts under an n-gram model of the corpus itself.

The model holds every n-gram up to ``order`` words of the texts it learns
from.  The chance of a word after a context is its count there, smoothed with
the chance after the context without its first word, which gets the weight of
``prior`` occurrences.  Single words are smoothed with half an occurrence each
and one more word that stands for all unknown ones.

Scoring walks through a weighted automaton.  Its states are the contexts.  An
arc stands for a word that was seen after its state's context and carries the
log-probability.  A failure arc leads to the state of the shorter context and
carries the weight that is left for words not seen.  One pass from left to
right over a text keeps the state and adds up what the arcs carry.

The model grows with the corpus, so no task holds all of it.  Documents are
kept in blocks of a few megabytes.  Each block asks for the total counts of
its own n-grams: it deals hashes and local counts to ranges of the hash, which
add them up and send the totals back.  The block then builds the part of the
automaton that its texts can reach.  A frequent n-gram is one number per
block, so no range fills up with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.batches import id_types, text_slices
from plantpulse.llm.text import read_documents, stored
from plantpulse.llm.workers import send_package

ORDER = 2
PRIOR = 300.0  # held-out texts score best between 100 and 500
BLOCK_CHARS = 4_000_000
RANGE_NGRAMS = 2_000_000  # an n-gram takes about 60 bytes while a range adds up

_END = b"\n"  # no word holds white space


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal significance lie together."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(docs: DataFrame, learned: Column, block_chars: int) -> DataFrame:
    """Documents as word numbers: one row per block with its ``ids``, ``learned`` flags, ``lengths``, ``words`` and ``tokens``."""
    id_type, arrow_id = id_types(docs)
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(arrow_id)), ("learned", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("n_learned", pa.int64()),
                        ("words", pa.binary()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, flags, texts) in enumerate(text_slices(batches, block_chars)):
            known, tokens = {_END: 0}, []
            for text in texts:  # bytes lower-case and split by ASCII alone
                tokens.append([known.setdefault(w, len(known)) for w in text.encode().lower().split()] + [0])
            lengths = np.array([len(t) for t in tokens], np.int32)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
            flat = np.fromiter(chain.from_iterable(tokens), np.int32, lengths.sum())
            yield pa.RecordBatch.from_pylist([{
                "block": first + number, "ids": ids, "learned": flags, "lengths": lengths, "n_tokens": len(flat),
                "n_learned": int(lengths[flags].sum()), "words": _packed(hashes), "tokens": _packed(flat)}], schema)

    rows = docs.select("doc_id", F.coalesce(learned, F.lit(True)).alias("learned"), "text")
    return rows.mapInArrow(run, f"block long, ids array<{id_type}>, learned array<boolean>, lengths array<int>, "
                                "n_tokens long, n_learned long, words binary, tokens binary")


class _Grams:
    """The distinct n-grams of a block, by length: their hashes, where each ends first, and which one ends at a token."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, order: int):
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        own = words[tokens]
        hashes, self.keys, self.first, self.at = own, [], [], []
        for n in range(1, order + 1):
            if n > 1:
                hashes = np.concatenate([[np.uint64(0)], hashes[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + own
                hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * n)
            ends = np.flatnonzero(place >= n - 1)
            keys, first, which = np.unique(hashes[ends], return_index=True, return_inverse=True)
            at = np.full(len(tokens), -1)
            at[ends] = which
            self.keys.append(keys)
            self.first.append(ends[first])
            self.at.append(at)


def _block_grams(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, _Grams]:
    tokens, lengths = _unpacked(row["tokens"], np.int32), np.array(row["lengths"], np.int64)
    return tokens, lengths, _Grams(_unpacked(row["words"], np.uint64), tokens, lengths, order)


def _total_counts(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """``totals``: how often the learned texts hold each n-gram of a ``block``, by length ``n`` and ``range`` of the hash.

    ``distinct`` counts the range's n-grams that they hold at all.
    """
    edges = np.array([r * 2**64 // ranges for r in range(1, ranges)], np.uint64)
    asked = pa.schema([("block", pa.int64()), ("n", pa.int32()), ("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    told = pa.schema([("block", pa.int64()), ("n", pa.int32()), ("range", pa.int32()), ("distinct", pa.int64()), ("totals", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, lengths, grams = _block_grams(row, order)
                weight = np.repeat(np.array(row["learned"], float), lengths)
                for n in range(order):
                    ends = grams.at[n] >= 0
                    counts = np.bincount(grams.at[n][ends], weight[ends], len(grams.keys[n])).astype(np.uint32)
                    cuts = np.searchsorted(grams.keys[n], edges)
                    parts = [(r, k, c) for r, (k, c) in enumerate(zip(np.split(grams.keys[n], cuts), np.split(counts, cuts))) if len(k)]
                    yield pa.RecordBatch.from_pylist([{
                        "block": row["block"], "n": n, "range": r, "keys": _packed(np.diff(k, prepend=np.uint64(0))),
                        "counts": _packed(c)} for r, k, c in parts], asked)

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
        counts = np.concatenate([_unpacked(c.as_py(), np.uint32) for c in table.column("counts")])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
        back = np.split(totals[which], np.cumsum([len(k) for k in keys])[:-1])
        seen = pa.array(np.full(len(keys), np.count_nonzero(totals)), pa.int64())
        return pa.Table.from_arrays([table.column("block"), table.column("n"), table.column("range"), seen,
                                     pa.array(map(_packed, back), pa.binary())], schema=told)

    questions = blocks.select("block", "learned", "lengths", "words", "tokens").mapInArrow(
        ask, "block long, n int, range int, keys binary, counts binary")
    return questions.groupBy("range", "n").applyInArrow(add_up, "block long, n int, range int, distinct long, totals binary")


class Automaton:
    """States, arcs and failure arcs for the n-grams of some texts, from their total counts."""

    def __init__(self, tokens: np.ndarray, grams: _Grams, counts: list[np.ndarray], unseen: float, words: float, prior: float):
        """``unseen`` is the count that a word without occurrences gets, ``words`` the sum of all smoothed counts."""
        order, self.size = len(counts), int(tokens.max()) + 1
        self.unknown = float(np.log10(unseen / words))
        states, weights, fails = [np.zeros(0, np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        arcs, gains, targets = [], [], []
        chance, used = np.zeros(0), 1
        for n in range(order):
            first, seen = grams.first[n], counts[n] > 0
            shorter = grams.at[n - 1][first] if n else None
            if n:
                context = grams.at[n - 1][first - 1]
                chance = (counts[n] + prior * chance[shorter]) / (counts[n - 1][context] + prior)
                source = states[n][context]
            else:
                chance, source = (counts[0] + unseen) / words, np.zeros(len(first), np.int64)
            own = np.full(len(first), -1)
            if n < order - 1:
                own[seen] = used + np.arange(seen.sum())
                used += int(seen.sum())
                weights.append(np.log10(prior / (counts[n][seen] + prior)))
                fails.append(states[n][shorter[seen]] if n else np.zeros(seen.sum(), np.int64))
            states.append(own)
            arcs.append((source * self.size + tokens[first])[seen])
            gains.append(np.log10(chance[seen]))
            targets.append((own if n < order - 1 else states[n][shorter] if n else np.zeros(len(first), np.int64))[seen])
        self.weights, self.fails = np.concatenate(weights).tolist(), np.concatenate(fails).tolist()
        self.gains, self.targets = np.concatenate(gains).tolist(), np.concatenate(targets).tolist()
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(len(self.gains))))

    def score(self, tokens: list[int]) -> float:
        """The log10 probability of a text, in one pass."""
        arcs, size, state, total = self.arcs, self.size, 0, 0.0
        for token in tokens:
            arc = arcs.get(state * size + token)
            while arc is None and state:
                total += self.weights[state]
                state = self.fails[state]
                arc = arcs.get(state * size + token)
            if arc is None:
                total += self.unknown
            else:
                total += self.gains[arc]
                state = self.targets[arc]
        return total


def score_texts(docs: DataFrame, learned: Column, order: int = ORDER, prior: float = PRIOR,
                block_chars: int = BLOCK_CHARS, range_ngrams: int = RANGE_NGRAMS) -> DataFrame:
    """The log-probability of every row's text under the n-grams of the rows where ``learned`` is true or null.

    Words are runs without white space, with A-Z lower-cased; an end follows
    the last one and counts as a token.  A null text is empty.  Returns
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that the
    learned texts hold), ``train_tokens`` (all of those texts), ``base_score``
    (by single words alone) and ``score``.  Repeated rows are scored, and
    teach, one by one.  An empty table gives no rows.
    """
    send_package(docs.sparkSession)
    id_type, arrow_id = id_types(docs)
    blocks = stored(_blocks(docs, learned, block_chars), "language-blocks")
    n_tokens, n_learned = blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first()
    ranges = max(1, (n_tokens or 0) * order // range_ngrams)
    totals = stored(_total_counts(blocks, order, ranges), "language-counts")
    vocabulary = totals.filter("n = 0").groupBy("range").agg(F.max("distinct").alias("d")).agg(F.sum("d")).first()[0] or 0
    all_words = (n_learned or 0) + 0.5 * (vocabulary + 1)
    columns = [("doc_id", arrow_id), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
               ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens, lengths, grams = _block_grams(row, order)
        told: list[dict] = [{} for _ in range(order)]
        for n, part, values in zip(*(answers.column(c) for c in ("n", "range", "totals"))):
            told[n.as_py()][part.as_py()] = _unpacked(values.as_py(), np.uint64)
        counts = [np.concatenate([t[r] for r in sorted(t)]).astype(float) if t else np.zeros(0) for t in told]
        automaton = Automaton(tokens, grams, counts, 0.5, all_words, prior)
        begins = np.cumsum(lengths) - lengths
        own = counts[0][grams.at[0]]
        walk = tokens.tolist()
        scores = [automaton.score(walk[b:b + n]) for b, n in zip(begins.tolist(), lengths.tolist())]
        return pa.Table.from_arrays([
            pa.array(row["ids"], arrow_id), pa.array(row["learned"]), pa.array(lengths), pa.array(np.add.reduceat((own > 0).astype(np.int64), begins)),
            pa.array(np.full(len(lengths), n_learned)), pa.array(np.add.reduceat(np.log10((own + 0.5) / all_words), begins)),
            pa.array(scores, pa.float64())], schema=pa.schema(columns))

    asked = blocks.select("block", "ids", "learned", "lengths", "words", "tokens")
    return asked.groupBy("block").cogroup(totals.select("block", "n", "range", "totals").groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability; a fifth of the documents, told by a hash of the id, is held out of the model."""
    docs = read_documents(spark, root)
    scores = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
