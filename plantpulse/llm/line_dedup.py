"""Lines that many documents share, dropped everywhere but in one document.

A line's key is the line without white space at its ends and with A-Z
lower-cased.  A key of at least ``min_chars`` code points held by at least
``min_docs`` documents loses all its lines, except in the holder with the
largest doc_id.

Only 128-bit hashes of the keys travel.  They are dealt out by range of the
hash and sorted by hash, document and position, and one pass over the sorted
lines ranks each key's documents.  Hashes are salted by document, and each salt
deals its ranges from another task on, so a line found in a third of the corpus
is spread over ``salts`` groups in as many tasks.  Of each group only
the first ``min_docs`` documents go on to the pass that joins the salts;
every later one is known to be dropped.

The result per document is a keep bitmap instead of text: 64 lines a word,
bit 0 first, with words that keep all their lines left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.text import SPACES, read_documents, whole_text

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_LINES = 64


def _lines(text):
    return F.split(text, "\n", -1)


def _version(text):
    """Tells rows apart that repeat a doc_id with another text."""
    return F.xxhash64(text)


def _hashed_lines(docs: DataFrame, min_chars: int, salts: int, ranges: int) -> DataFrame:
    lines = docs.select("doc_id", whole_text("text").alias("text")).select(
        "doc_id", _version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.withColumn("key", F.translate(F.btrim("line", F.lit(SPACES)), UPPER, UPPER.lower()))
    hashed = keys.filter(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"), "doc_id", "version", "pos")
    # Hashes are uniform, so equal cuts of their span make even ranges without a sampling pass.
    place = F.shiftright(F.shiftrightunsigned("h1", 33) * ranges, 31)  # the hash's first 31 bits
    turn = F.floor(F.col("salt") * ranges / salts)
    return hashed.withColumn("task", F.pmod(place + turn, F.lit(ranges)).cast("int"))


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, salts: int = 32) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``doc_id``, ``version``, ``keep``.

    ``keep`` is a list of (word, bits) in order of word.  ``version`` is the
    hash of the row's text.  Rows that repeat a doc_id count as one document.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = _hashed_lines(docs, min_chars, salts, ranges).repartitionById(ranges, "task")
    newest_first = F.col("doc_id").desc()
    lines = lines.sortWithinPartitions("h1", "h2", "salt", "task", newest_first, "pos")
    salted = lines.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("h1", "h2", "salt", "task").orderBy(newest_first)))
    surplus = salted.filter(F.col("rank") > min_docs).select("doc_id", "version", "pos")

    key = Window.partitionBy("h1", "h2")
    ranked = salted.filter(F.col("rank") <= min_docs).withColumn("rank", F.dense_rank().over(key.orderBy(newest_first)))
    shared = ranked.withColumn("docs", F.max("rank").over(key)).filter(
        (F.col("docs") >= min_docs) & (F.col("rank") > 1)).select("doc_id", "version", "pos")

    dropped = surplus.unionByName(shared)
    words = dropped.groupBy("doc_id", "version", (F.col("pos") / WORD_LINES).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_LINES})")).alias("drop"))
    return words.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("drop").alias("bits")))).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` of every document.

    The lines that stay are joined by line feeds; a document that loses all
    its lines keeps the empty text.
    """
    texts = docs.select("doc_id", whole_text("text").alias("text")).withColumn("version", _version(F.col("text")))
    b = bitmaps.select(F.col("doc_id").alias("b_id"), F.col("version").alias("b_version"),
                       F.map_from_entries("keep").alias("keep"))
    joined = texts.join(b, F.col("doc_id").eqNullSafe(F.col("b_id")) & (F.col("version") == F.col("b_version")), "left")
    lines = joined.withColumn("lines", _lines(F.col("text")))
    bits = F.transform(F.sequence(F.lit(0), ((F.size("lines") - 1) / WORD_LINES).cast("int")),
                       lambda w: F.coalesce(F.try_element_at("keep", w), F.lit(-1).cast("long")))
    marked = lines.withColumn("bits", F.when(F.col("keep").isNotNull(), bits))
    stays = F.expr(f"filter(lines, (line, i) -> (shiftright(get(bits, int(i div {WORD_LINES})), i % {WORD_LINES}) & 1) = 1)")
    kept = marked.withColumn("kept", F.when(F.col("bits").isNotNull(), stays))
    return kept.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("kept_text"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, salts: int = 32) -> DataFrame:
    """Every document's text without the lines that others keep for it."""
    return apply_bitmaps(docs, shared_line_bitmaps(docs, min_chars, min_docs, salts))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many go as shared, and the SHA-256 of what stays."""
    return drop_shared_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
