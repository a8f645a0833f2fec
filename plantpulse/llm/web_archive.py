"""Web archives (WARC): write pages, and read archives that may be damaged.

Every record is a gzip member of its own.  Pages with an equal payload of at
least ``min_bytes`` bytes share one response record; the others revisit it.

The reader checks each record: the member's own checksum, the header, the
stated length and the payload's SHA-256.  After a failed check it looks for
the next gzip member (or, in a plain archive, version line) that starts a
record, goes on from there and reports the bytes in between as a gap.

Several tasks share a large archive.  Compressed ones are cut anywhere, as a
task can tell the next member by the same search.  In a plain archive a page may
quote version lines or whole records, so it is cut at record bounds, which one
task finds by going from header to header without reading what is between.
"""

from __future__ import annotations

import hashlib
import io
import logging
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import files
from plantpulse.llm.text import stored, whole_text
from plantpulse.llm.tokens import in_batches
from plantpulse.llm.workers import send_package
from plantpulse.session import work_dir

VERSION = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLOCK_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
CHUNK = 1 << 14

RECORDS = ("path string, offset long, end long, gap string, record_type string, record_id string, refers_to string, "
           "url string, payload_digest string, payload_bytes long, payload binary")
_RECORDS = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("end", pa.int64()), ("gap", pa.string()),
                      ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload", pa.binary())])
_PARTS = pa.schema([("path", pa.string()), ("size", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

log = logging.getLogger("plantpulse.archives")


class Damaged(ValueError):
    """A record failed a check."""


def _fields(pairs: list[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in pairs).encode()


def record(record_id: str, url: str | None, payload: bytes, digest: str, date: datetime, refers_to: str | None = None) -> bytes:
    """One response or revisit record as a gzip member.

    A revisit holds the HTTP header alone, whose Content-Length still states
    the payload's size.
    """
    http = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]) + b"\r\n"
    block = http if refers_to else http + payload
    header = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date.strftime("%Y-%m-%dT%H:%M:%SZ")), ("WARC-Target-URI", url or ""),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to:
        header += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _fields(header) + b"\r\n" + block + BLOCK_END) + packer.flush()


def _parse_fields(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines[1:]) if colon}


def parse(data: bytes) -> tuple:
    """The record in ``data`` as (type, id, refers_to, url, digest, payload bytes, payload)."""
    if not data.startswith(VERSION):
        raise Damaged("no version line")
    head, found, rest = data.partition(BLOCK_END)
    fields = _parse_fields(head)
    length = fields.get("content-length", "")
    if not found or not length.isdigit():
        raise Damaged("incomplete header")
    if len(rest) != int(length) + len(BLOCK_END) or not rest.endswith(BLOCK_END):
        raise Damaged("block differs from its stated length")
    block = rest[:int(length)]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(BLOCK_END)
        size = int(_parse_fields(http).get("content-length", len(payload)))
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if kind != "revisit":
        size, actual = len(payload), hashlib.sha256(payload).hexdigest()
        if digest and re.fullmatch("[0-9a-f]{64}", digest) and digest != actual:
            raise Damaged("payload differs from its digest")
        digest = actual
    bare = lambda name: fields.get(name, "").strip("<>") or None
    return kind, bare("warc-record-id"), bare("warc-refers-to"), bare("warc-target-uri"), digest, size, payload


def _member(source, at: int, most: int | None = None) -> tuple[bytes, int]:
    """The plain data of the gzip member at ``at`` and where it ends; only its first ``most`` bytes if given."""
    source.seek(at)
    unpacker, out, read = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        chunk = source.read(CHUNK if most is None else 512)
        read += len(chunk)
        if not chunk:
            raise Damaged("the archive ends inside a record")
        try:
            out.append(unpacker.decompress(chunk, most or 0))
        except zlib.error as e:
            raise Damaged(f"broken gzip member ({e})") from e
        if most and out[-1]:
            break
    return b"".join(out), at + read - len(unpacker.unused_data)


def _plain_end(source, at: int) -> int:
    """Where the uncompressed record at ``at`` ends by its header."""
    source.seek(at)
    head = b""
    while BLOCK_END not in head:
        chunk = source.read(CHUNK)
        if not chunk:
            raise Damaged("the archive ends inside a header")
        head += chunk
        if not head.startswith(VERSION):
            raise Damaged("no version line")
    fields = _parse_fields(head.partition(BLOCK_END)[0])
    length = fields.get("content-length", "")
    if not length.isdigit() or "warc-type" not in fields:
        raise Damaged("incomplete header")
    return at + head.index(BLOCK_END) + 2 * len(BLOCK_END) + int(length)


def _read(source, at: int) -> tuple[bytes, int]:
    """The data of the record at ``at`` and where it ends in the archive."""
    source.seek(at)
    if source.read(len(VERSION)) != VERSION:
        return _member(source, at)
    end = _plain_end(source, at)
    source.seek(at)
    data = source.read(end - at)
    if len(data) < end - at:
        raise Damaged("the archive ends inside a record")
    return data, end


def _starts_record(source, at: int) -> bool:
    source.seek(at)
    try:
        if source.read(len(VERSION)) == VERSION:
            return _plain_end(source, at) > at
        return _member(source, at, most=len(VERSION))[0].startswith(VERSION)
    except Damaged:
        return False


def next_record(source, at: int, size: int) -> int:
    """Where the next record starts at or after ``at``; ``size`` if there is none."""
    marks = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(VERSION))
    while at < size:
        source.seek(at)
        chunk = source.read(CHUNK * 16)
        for m in marks.finditer(chunk):
            if _starts_record(source, at + m.start()):
                return at + m.start()
        at += max(1, len(chunk) - len(VERSION) + 1)
    return size


def following(source, at: int, size: int) -> int:
    """Where to go on after the record at ``at``, be it sound or damaged.

    That is its end if its frame holds: a gzip member that unpacks, or a plain
    record whose stated length leads to a block's end.  Else it is the next record found.
    """
    source.seek(at)
    try:
        if source.read(len(VERSION)) != VERSION:
            return _member(source, at)[1]
        end = _plain_end(source, at)
        source.seek(end - len(BLOCK_END))
        if source.read(len(BLOCK_END)) == BLOCK_END:
            return end
    except Damaged:
        pass
    return next_record(source, at + 1, size)


def ranges(source, size: int, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Cuts an archive into ranges of about ``split_bytes`` for ``salvage``."""
    first = next_record(source, 0, size) if size > split_bytes else size
    source.seek(first)
    start = 0
    if source.read(len(VERSION)) == VERSION:
        at = 0
        while at < size:
            at = following(source, at, size)
            if at - start >= split_bytes and at < size:
                yield start, at
                start = at
        yield start, size
    else:
        step = split_bytes if first < size else max(size, 1)
        yield from ((at, min(at + step, size)) for at in range(0, size, step))


def salvage(source, size: int, start: int = 0, end: int | None = None) -> Iterator[tuple]:
    """Records and gaps of one archive as (offset, end, gap reason, *record).

    Covers the records that start in [start, end), one of ``ranges``.  Gaps
    belong to the range that holds the damaged record's start.  A later range
    can't see a record whose first bytes are damaged, so the range that ends
    before such a gap reports it.
    """
    end = size if end is None else min(end, size)
    at = next_record(source, start, size) if start else 0
    while at < end or at < size and not _starts_record(source, at):
        try:
            data, after = _read(source, at)
            found = parse(data)
        except Damaged as e:
            after = following(source, at, size)
            yield at, after, str(e), *[None] * 7
        else:
            yield at, after, None, *found
        at = after


def read_archives(listed: DataFrame, split_bytes: int = 128 << 20) -> DataFrame:
    """All records and gaps of the archives listed with ``path`` and ``size``.

    A gap has its reason in ``gap`` and no record columns; the bytes from
    ``offset`` to ``end`` could not be read.  An empty file gives no rows.
    """
    send_package(listed.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, io.BufferedReader]]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_for_seeking(row["path"]) as raw:
                    yield row, io.BufferedReader(raw, 1 << 20)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((a["path"], a["size"], *part) for a, source in each(batches) for part in ranges(source, a["size"], split_bytes))
        return in_batches(rows, _PARTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part, source in each(batches):
            for row in salvage(source, part["size"], part["start"], part["end"]):
                yield part["path"], *row

    whole = listed.filter(F.col("size") <= split_bytes).select("path", "size", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    large = listed.filter(F.col("size") > split_bytes).select("path", "size")
    shared = large.repartition("path").mapInArrow(cut, "path string, size long, start long, end long")
    parts = stored(whole.unionByName(shared), "archive-parts")
    return parts.repartition(max(1, parts.count())).mapInArrow(lambda batches: in_batches(read(batches), _RECORDS), RECORDS)


def gaps(records: DataFrame) -> DataFrame:
    """The quarantined byte ranges with their reasons."""
    return records.filter(F.col("gap").isNotNull()).select("path", "offset", "end", F.col("gap").alias("reason"))


def log_gaps(records: DataFrame) -> str | None:
    """Write the quarantined byte ranges to a table, warn about them and return its path; None if there are none."""
    lost = gaps(records)
    found = lost.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("end") - F.col("offset")).alias("bytes")).first()
    if not found.n:
        return None
    path = f"{work_dir(records.sparkSession, 'archive-gaps')}/table"
    lost.write.parquet(path)
    log.warning("%d gaps with %d bytes in all could not be read; they are listed in %s", found.n, found.bytes, path)
    return path


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, date: datetime | None = None) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records; returns the list of archives.

    A null html is an empty payload.  Of equal payloads of at least
    ``min_bytes`` bytes the one with the least page_id is the response.  Rows
    repeated under that page_id are responses too.  An empty table writes no
    archive.
    """
    send_package(pages.sparkSession)
    html = whole_text("html")
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = stored(hashed.filter(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "archive-responses")
    rows = hashed.join(first, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", F.encode("html", "UTF-8").alias("payload"), "digest",
        F.when(F.col("response") != F.coalesce(F.col("page_id"), F.col("response") - 1), F.col("response").cast("string")).alias("response"))
    date = date or datetime.now(timezone.utc)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size = files.attempt_file(folder, ".warc.gz"), None, 0
        for batch in batches:
            for row in batch.to_pylist():
                out = out or files.create(path)
                data = record(f"{PAGE_URN}{row['page_id'] or ''}", row["url"], row["payload"], row["digest"], date,
                              row["response"] and PAGE_URN + row["response"])
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return stored(rows.mapInArrow(write, "path string, size long"), "archive-files")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    records = stored(read_archives(write_archives(pages, work_dir(spark, "web-archive"))).drop("payload"), "archive-records")
    log_gaps(records)
    page = lambda name: F.nullif(F.replace(name, F.lit(PAGE_URN), F.lit("")), F.lit("")).cast("long")
    return records.filter(F.col("gap").isNull()).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
