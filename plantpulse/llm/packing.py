"""Pack documents into training sequences of balanced attention cost.

Whole sequences are cut off long documents first.  The rest of each document
is a piece shorter than a sequence.  Pieces are taken from the longest down,
and each goes to the sequence of lowest cost that still has room for it.  The
cost of a piece is linear in its length plus a quadratic share for attention.
A piece that fits nowhere whole is cut over the sequences with most room.

The room offered always equals the tokens at hand, so sequences fill up.  The
last tokens of a task fill sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.text import read_documents
from plantpulse.llm.tokens import ID, WORD_MEMORY, encoded, in_batches, load_vocabulary

PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A piece is (doc_id, start, ids, tokens of its document); a place is (sequence, offset, piece).


def piece_cost(length: int, capacity: int) -> float:
    """Linear plus quadratic cost; both parts are equal for a piece that fills a sequence."""
    return length + length * length / capacity


def _cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
    doc_id, start, ids, total = piece
    at = length * ID.itemsize
    return (doc_id, start, ids[:at], total), (doc_id, start + length, ids[at:], total)


def place(pieces: list[tuple], rooms: list[int], capacity: int) -> tuple[list[tuple], list[tuple]]:
    """Places of the pieces in sequences of the given rooms, and the pieces left over when all are full."""
    room, cost, used = np.array(rooms, np.int64), np.zeros(len(rooms)), np.zeros(len(rooms), np.int64)
    placed, left = [], []

    def put(piece: tuple, j: int, length: int) -> None:
        placed.append((j, int(used[j]), piece))
        room[j] -= length
        used[j] += length
        cost[j] += piece_cost(length, capacity)

    for piece in sorted(pieces, key=lambda p: -len(p[2])):
        length = len(piece[2]) // ID.itemsize
        if len(rooms):
            j = int(np.where(room >= length, cost, np.inf).argmin())
            if room[j] >= length:
                put(piece, j, length)
                continue
        while length:
            j = int(room.argmax()) if len(rooms) else -1
            if j < 0 or not room[j]:
                left.append(piece)
                break
            fits = min(length, int(room[j]))
            head, piece = _cut(piece, fits)
            put(head, j, fits)
            length -= fits
    return placed, left


def _pack(documents: Iterator[tuple[object, bytes]], capacity: int, window: int, first_sequence: int) -> Iterator[tuple]:
    sequence = first_sequence
    waiting: list[tuple] = []

    def flush(rooms: list[int]) -> Iterator[tuple]:
        nonlocal sequence, waiting
        placed, waiting = place(waiting, rooms, capacity)
        for j, offset, (doc_id, start, ids, total) in placed:
            yield doc_id, start, len(ids) // ID.itemsize, total, sequence + j, offset, ids
        sequence += len(rooms)

    def tokens() -> int:
        return sum(len(p[2]) for p in waiting) // ID.itemsize

    for doc_id, ids in documents:
        total = len(ids) // ID.itemsize
        piece = (doc_id, 0, ids, total)
        for _ in range(total // capacity):
            (_, start, full, _), piece = _cut(piece, capacity)
            yield doc_id, start, capacity, total, sequence, 0, full
            sequence += 1
        if piece[2]:
            waiting.append(piece)
        if len(waiting) >= window:
            yield from flush([capacity] * (tokens() // capacity))
    rest = tokens()
    powers = [1 << b for b in range(capacity.bit_length(), -1, -1) if (rest % capacity) >> b & 1]
    yield from flush([capacity] * (rest // capacity) + powers)


def pack(docs: DataFrame, capacity: int = 1024, window: int = 8192, vocabulary: str | None = None,
         word_memory: int = WORD_MEMORY) -> DataFrame:
    """The pieces of all documents and their places in sequences.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (as
    little-endian 32-bit integers).  Every document ends in an end id, so a
    null or empty text is one id.  A task packs ``window`` documents at a
    time and hands what is left to the next window, and keeps ``word_memory``
    bytes of encoded words.  Rows repeated in the
    table are packed as often as they occur.
    """
    words = load_vocabulary(docs.sparkSession, vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("doc_id", pa.string() if id_type == "string" else pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        return in_batches(_pack(encoded(batches, words, word_memory), capacity, window, first), schema)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(id="string" if id_type == "string" else "long"))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return with_checksum(pack(read_documents(spark, root)))
