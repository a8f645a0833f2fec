"""Token-id files a reader can open at any document.

A file holds one zstandard frame per document (its ids as little-endian
32-bit integers), one frame with the documents' ids as a JSON list, and last
the seek table of the zstandard seekable format: each frame's compressed and
plain size and the low half of its XXH64.  Any zstandard tool can decompress
the whole file; ``TokenFile`` decompresses only the documents asked for.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm import files
from plantpulse.llm.text import read_documents, stored
from plantpulse.llm.tokens import ID, encoded, in_batches, load_vocabulary
from plantpulse.llm.workers import send_package
from plantpulse.session import work_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` writes the index and the seek table."""

    def __init__(self, out):
        self._out = out
        self._zstd = zstandard.ZstdCompressor(level=1)
        self._entries: list[bytes] = []
        self._doc_ids: list = []
        self.ids = 0

    def _frame(self, data: bytes) -> None:
        frame = self._zstd.compress(data)
        self._out.write(frame)
        self._entries.append(ENTRY.pack(len(frame), len(data), _checksum(data)))

    def add(self, doc_id, ids: bytes) -> None:
        self._frame(ids)
        self._doc_ids.append(doc_id)
        self.ids += len(ids) // ID.itemsize

    def close(self) -> None:
        self._frame(json.dumps(self._doc_ids).encode())
        table = b"".join(self._entries) + FOOTER.pack(len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()


class TokenFile:
    """Reads single documents of a token file by their place in it."""

    def __init__(self, source):
        self._in = source
        self._zstd = zstandard.ZstdDecompressor()
        size = source.seek(0, 2)
        source.seek(size - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table at the end of the file")
        source.seek(size - FOOTER.size - frames * ENTRY.size)
        self._entries = list(ENTRY.iter_unpack(source.read(frames * ENTRY.size)))
        self._starts = [0]
        for packed, _, _ in self._entries:
            self._starts.append(self._starts[-1] + packed)
        self.doc_ids = json.loads(self.frame(frames - 1))

    def frame(self, i: int) -> bytes:
        packed, plain, checksum = self._entries[i]
        self._in.seek(self._starts[i])
        data = self._zstd.decompress(self._in.read(packed), max_output_size=plain)
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, file_bytes: int = 32_000_000) -> DataFrame:
    """Encode ``docs`` into files in ascending doc_id order; returns the list of files.

    One row per file: ``shard`` (order of the files), ``path``, ``documents``
    and ``ids``.  A file takes about ``file_bytes`` of text.  Nulls come first.
    A null text is one end id.  An empty table writes no file.
    """
    spark = docs.sparkSession
    words = load_vocabulary(spark, vocabulary)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    tasks = 1 + size // file_bytes
    schema = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = files.attempt_file(folder, ".ids.zst")
        writer = None
        documents = 0
        for doc_id, ids in encoded(batches, words):
            writer = writer or TokenFileWriter(files.create(path))
            writer.add(doc_id, ids)
            documents += 1
        if writer:
            writer.close()
            shard = int(path.rpartition("part-")[2][:6])
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": documents, "ids": writer.ids}], schema)

    ordered = docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "shard int, path string, documents long, ids long"), "token-files")


def read_token_files(listed: DataFrame, id_type: T.DataType = T.LongType()) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    send_package(listed.sparkSession)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = listed.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    out = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    schema = pa.schema([("doc_id", pa.string() if isinstance(id_type, T.StringType) else pa.int64()),
                        ("start", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_for_seeking(row["path"]) as source:
                    tokens, start = TokenFile(source), row["start"]
                    for i, doc_id in enumerate(tokens.doc_ids):
                        ids = tokens.frame(i)
                        yield doc_id, start, ids
                        start += len(ids) // ID.itemsize

    tasks = max(1, listed.count())
    return placed.repartition(tasks).mapInArrow(lambda batches: in_batches(documents(batches), schema), out)


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    docs = read_documents(spark, root)
    listed = write_token_files(docs, work_dir(spark, "token-output"))
    return read_token_files(listed, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
