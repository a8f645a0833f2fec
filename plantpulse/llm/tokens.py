"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Words recur, so a worker keeps the ids of the units it has seen and encodes
only new ones.  A unit ends where the byte-level split of such vocabularies
always ends a piece, so the joined ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from plantpulse.llm.batches import row_slices
from plantpulse.llm.workers import send_package

END_ID = 0
ID = np.dtype("<u4")
VOCABULARY = "byte_bpe_50k.json"

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_UNITS = re.compile(rf" ?[{_LETTERS}]+(?=[\s,.;:!?|&$%#*]|$)|\n(?=[{_LETTERS}])|\s*\S+|\s+")
# Python counts these as white space, the tokenizer doesn't: such texts are encoded whole.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class Encoder:
    """Encodes lists of texts to little-endian 32-bit ids; remembers units of about ``most_bytes`` in all."""

    def __init__(self, vocabulary: str, most_bytes: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._texts = self._tokenizer.pre_tokenizer
        self._words = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Names of special tokens get an id of their own, wherever they stand in a text.
        self._whole = [*_SEPARATORS, *(t.content for t in self._tokenizer.get_added_tokens_decoder().values())]
        self._known: dict[str, bytes] = {}
        self._recent: set[str] = set()
        self._held, self._most = 0, most_bytes

    def _learn(self, units: list[str], splits: pre_tokenizers.PreTokenizer) -> None:
        if not units:
            return
        self._tokenizer.pre_tokenizer = splits
        # One call and one result for all units; word_ids tells which unit an id belongs to.
        found = self._tokenizer.encode_batch([units], is_pretokenized=True, add_special_tokens=False)[0]
        flat = np.array(found.ids, ID).tobytes()
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(units)), "right") * ID.itemsize
        at = 0
        for unit, end in zip(units, ends.tolist()):
            self._known[unit] = flat[at:end]
            at = end
        self._held += len(flat) + sum(map(len, units)) + 150 * len(units)

    def encode(self, texts: list[str]) -> list[bytes]:
        units = [[t] if any(map(t.__contains__, self._whole)) else _UNITS.findall(t) for t in texts]
        if self._held > self._most:
            self.forget_rare()
        self._recent = set().union(*units)
        new = self._recent.difference(self._known)
        words = [u for u in new if _WORD.fullmatch(u)]
        self._learn(words, self._words)
        self._learn(list(new.difference(words)), self._texts)
        return [b"".join(map(self._known.__getitem__, u)) for u in units]

    def forget_rare(self) -> None:
        """Free all units but those of the last texts, which hold nearly all frequent words."""
        self._known = {u: self._known[u] for u in self._recent}
        self._held = sum(len(u) + len(ids) + 150 for u, ids in self._known.items())


WORD_MEMORY = 160_000_000  # bytes of encoded words a worker keeps; with less, rare words are encoded again

_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(vocabulary: Broadcast, word_memory: int) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    key = hash(vocabulary.value), word_memory
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary.value, word_memory)
    return _encoders[key]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's text for all tasks (about 2 MB); ``TOKENIZER_DIR`` holds the default one."""
    send_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, word_memory: int = WORD_MEMORY) -> Iterator[tuple[object, bytes]]:
    """(doc_id, ids with the end id) of each row of ``doc_id`` and ``text``; a null text is empty."""
    encoder = _encoder(vocabulary, word_memory)
    end = np.array([END_ID], ID).tobytes()
    for part in row_slices(batches, 1_000_000):
        texts = [t or "" for t in part.column("text").to_pylist()]
        for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
            yield doc_id, ids + end


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``most_bytes`` of binary data."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
