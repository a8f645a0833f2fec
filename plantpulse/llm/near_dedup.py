"""Near duplicates: texts whose five-word shingles overlap by 0.8 or more.

Signatures come from hashed darts.  Every unit of an element's weight is a
region into which a hash throws darts; a dart has a time and lands on one of
the signature's coordinates.  A coordinate keeps its earliest dart.  Darts are
thrown in slices of time until every coordinate has one, so a text of n
shingles costs about n darts, however long the signature.  Two texts agree on
a coordinate with the probability of their (weighted) similarity.

Texts that agree on a whole band of coordinates are candidates.  They are
compared exactly, by their sets of shingle hashes, and links join texts into
classes.  A crowded band doesn't make all pairs.  Every text is compared with
the band's first one, which joins large groups.  Then the texts outside the
band's largest class are compared with those of other classes, a few at first,
and only if the two can be similar enough.  Two exact bounds tell: shingles that no other such text
holds limit the overlap, and each bit in which two parity maps differ stands
for at least one shingle that only one of the texts has.

Texts of equal words are one text throughout, so copies cost nothing here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.batches import id_types, row_slices
from plantpulse.llm.text import read_documents, stored
from plantpulse.llm.workers import send_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 5  # misses 1 of 30,000 pairs at a similarity of 0.8
COORDINATES = BANDS * ROWS
PARITY_WORDS = 16  # 1,024 bits a text

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_NONE = np.uint64(2**64 - 1)
_known: dict[str, int] = {}


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter text is one shingle."""
    if not words:
        return np.zeros(0, np.uint64)
    if len(_known) > 250_000:
        _known.clear()
    for w in set(words).difference(_known):
        _known[w] = xxhash.xxh3_64_intdigest(w)
    h = np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs ^ h[i:i + len(runs)], i)
    return np.unique(runs)


@cache
def _dart_counts(length: int) -> np.ndarray:
    """Cumulative Poisson probabilities for an area of ``length``."""
    n = np.arange(length + 12 * int(length**0.5 + 1) + 12)
    logs = n * np.log(length) - length - np.concatenate([[0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(logs))


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One signature per text (a row of 32-bit values) from flat arrays of elements, their weights and owners.

    Every text needs an element of positive weight.
    """
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    regions, share = mixed(np.repeat(elements, units) ^ mixed(unit.astype(np.uint64), 7)), np.repeat(weights, units) - unit
    owner = np.repeat(owners, units)
    earliest = np.full(texts * coordinates, _NONE)
    start, length = 0, 1
    while len(regions):
        hits = mixed(regions, 100 + start)
        count = np.searchsorted(_dart_counts(length), (hits >> np.uint64(11)) / 2.0**53, side="right")
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        dart = mixed(np.repeat(hits, count) + nth.astype(np.uint64), 1)
        inside = (mixed(dart, 2) >> np.uint64(11)) / 2.0**53 < np.repeat(share, count)
        dart, whose = dart[inside], np.repeat(owner, count)[inside]
        # 32 bits of time, the same scale in every slice, above 32 bits that name the dart.
        time = (start + (mixed(dart, 3) >> np.uint64(11)) / 2.0**53 * length) * 2.0**18
        value = (time.astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(2**32 - 1))
        np.minimum.at(earliest, whose * coordinates + (mixed(dart, 4) % np.uint64(coordinates)).astype(np.int64), value)
        start, length = start + length, start + length
        if start >= 2**13:
            break
        lacking = (earliest.reshape(texts, coordinates) == _NONE).any(axis=1)[owner]
        regions, share, owner = regions[lacking], share[lacking], owner[lacking]
    return (earliest & np.uint64(2**32 - 1)).astype(np.uint32).reshape(texts, coordinates)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit key per text and band; equal keys mean that the band agrees."""
    rows = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for i in range(rows.shape[2]):
        key = mixed(key ^ rows[:, :, i], i)
    return key.view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
    """A bounded number of rows at a time, and the words of each."""
    for part in row_slices(batches):
        yield part, [_WORDS.findall(t or "") for t in part.column("text").to_pylist()]
    _known.clear()  # an idle worker keeps no word hashes


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``words`` (a digest of its words) and ``keys`` (one per band, none without a word)."""
    send_package(docs.sparkSession)
    id_type, arrow_id = id_types(docs)
    schema = pa.schema([("doc_id", arrow_id), ("version", pa.int64()), ("words", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            digests = [xxhash.xxh3_128_digest(" ".join(w)) for w in words]
            sets = [shingles(w) for w in words]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [[] for _ in words]
            if full:
                elements = np.concatenate([sets[i] for i in full])
                owners = np.repeat(np.arange(len(full)), [len(sets[i]) for i in full])
                found = band_keys(signatures(elements, np.ones(len(elements)), owners, len(full)))
                for i, k in zip(full, found):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(arrow_id), part.column("version"), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, f"doc_id {id_type}, version long, words binary, keys array<long>")


def parity_map(shingle_hashes: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of the shingles falls on it."""
    odd = np.bincount(shingle_hashes.view(np.uint32) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``shingles`` (the text's distinct shingles as sorted 32-bit hashes) and their ``parity`` map."""
    id_type, arrow_id = id_types(docs)
    schema = pa.schema([("doc_id", arrow_id), ("shingles", pa.list_(pa.int32())), ("parity", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            sets = [np.unique((shingles(w) >> np.uint64(32)).astype(np.uint32).view(np.int32)) for w in words]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(arrow_id), pa.array(sets, pa.list_(pa.int32())),
                                              pa.array([parity_map(s) for s in sets], pa.list_(pa.int64()))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, shingles array<int>, parity array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have at least that Jaccard similarity."""
    id_type, arrow_id = id_types(sets)
    schema = pa.schema([("a", arrow_id), ("b", arrow_id)])
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (s.values.to_numpy() for s in (one, other))
                common = 0
                if min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= similarity * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(alike, f"a {id_type}, b {id_type}")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node ``u`` has one edge, to a node ``v`` that has none of its own."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("own")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("own")))).alias("e")).select("e.*")
    roles = ends.groupBy("node").agg(F.sum("own").alias("own"), F.count(F.lit(1)).alias("all"))
    return roles.agg(F.count_if((F.col("own") > 0) & (F.col("all") > 1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class_id`` (the least node it is connected with) of every linked node.

    Links are moved to ever smaller neighbours until each points straight to
    its class.  Every step is a join and an aggregation over stored links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = stored(larger.unionByName(least.filter("m < u").select("u", F.col("m").alias("v"))).distinct(), "links")
        smallest = stored(down.groupBy("u").agg(F.min("v").alias("m")), "links-least")
        edges = stored(down.join(smallest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.*").filter("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("class_id"))


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after further ``links`` between their nodes; only the classes that these touch are connected anew."""
    for end in ("a", "b"):
        of_end = classes.select(F.col("node").alias(end), "class_id")
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce("class_id", end)).select("a", "b")
    moved = components(links)
    to = moved.select(F.col("node").alias("class_id"), F.col("class_id").alias("to"))
    rest = classes.join(to, "class_id", "left").select("node", F.coalesce("to", "class_id").alias("class_id"))
    return stored(rest.unionByName(moved), "classes")


def linkable(nodes: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of the texts ``doc`` that can be similar to another of them: ``doc``, ``size``, ``shared`` and ``parity``.

    ``shared`` counts the shingles that at least one other of the texts holds.
    No overlap can exceed it.
    """
    own = sets.join(nodes, sets["doc_id"] == nodes["doc"]).select("doc", F.size("shingles").alias("size"), "shingles", "parity")
    single = own.select("doc", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).filter("n = 1").groupBy("doc").agg(F.count(F.lit(1)).alias("alone"))
    return own.select("doc", "size", "parity").join(single, "doc", "left").select(
        "doc", "size", "parity", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared")).filter(F.col("shared") >= similarity * F.col("size"))


def _split_bands(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of bands that hold more than one class, with their ``class_id`` and whether it is the band's ``largest``."""
    named = members.join(classes.withColumnRenamed("node", "doc"), "doc", "left").withColumn("class_id", F.coalesce("class_id", "doc"))
    sizes = named.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("key").agg(F.max(F.struct("n", "class_id")).alias("top"), F.count(F.lit(1)).alias("classes")).filter("classes > 1")
    return named.join(split.select("key", "top"), "key").withColumn("largest", F.col("class_id") == F.col("top.class_id")).drop("top")


def _with_places(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``_split_bands`` with a ``place`` for each member outside its band's largest class, null for the others.

    Two texts of different classes are never both in the largest one, so
    comparing the placed texts with all others misses no pair.
    """
    split = _split_bands(members, classes)
    # Texts with the fewest shingles of their own come first: the original that copies vary joins most at once.
    order = Window.partitionBy("key").orderBy(F.col("size") - F.col("shared"), "doc")
    placed = split.filter(~F.col("largest")).withColumn("place", F.row_number().over(order))
    return placed.unionByName(split.filter("largest").withColumn("place", F.lit(None).cast("int"))).drop("largest")


def _classes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``class_id`` of the texts that have a near copy."""
    members = texts.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    crowded = stored(members.groupBy("key").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "bands")
    members = stored(members.join(crowded, "key").select("key", "doc", "first"), "band-members")
    sets = stored(shingle_sets(docs.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")), "shingles")

    links = stored(similar_pairs(members.filter("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct(), sets), "near-links")
    classes = components(links)
    apart = stored(_split_bands(members.select("key", "doc"), classes).select("key", "doc"), "bands-apart")
    apart = stored(apart.join(linkable(apart.select("doc").distinct(), sets), "doc"), "bands-apart")
    more = 1
    while True:
        ranked = stored(_with_places(apart, classes), "band-places")
        if ranked.isEmpty():
            return classes
        heads = ranked.filter(F.col("place") <= more).select(
            "key", F.col("doc").alias("a"), F.col("place").alias("head"), F.col("class_id").alias("of_head"),
            F.col("size").alias("head_size"), F.col("shared").alias("head_shared"), F.col("parity").alias("head_parity"))
        differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("head_parity")[i])) for i in range(PARITY_WORDS))
        overlap, sizes = F.least("shared", "head_shared"), F.col("size") + F.col("head_size")
        possible = (F.col("place").isNull() | (F.col("place") > F.col("head"))) & (F.col("class_id") != F.col("of_head")) & (
            overlap >= SIMILARITY * (sizes - overlap)) & (sizes - differing >= SIMILARITY * (sizes + differing))
        pairs = stored(ranked.join(heads, "key").filter(possible).select(
            F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct(), "near-pairs")
        found = stored(similar_pairs(pairs, sets), "near-links")
        if not found.isEmpty():
            classes = joined_classes(classes, found)
        # These heads have met all others of their bands.
        apart = ranked.filter(F.col("place").isNull() | (F.col("place") > more)).select("key", "doc", "size", "shared", "parity")
        more *= 8


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's class: ``doc_id``, ``class_id`` (the class's least doc_id), ``kept`` and ``version`` (the text's xxhash64).

    A class holds all texts connected by links of a similarity of 0.8 or more,
    and their copies.  Texts without a word are copies of each other.  A text
    of fewer than five words is one shingle.  Rows without doc_id get no class
    unless their text has a copy with one.
    """
    sketches = stored(sketch(docs), "sketches")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "keys"))
    texts = stored(sketches.groupBy("words").agg(F.min(named).alias("t")).select("words", "t.*"), "texts")
    classes = _classes(docs, texts.filter("doc_id is not null").select("doc_id", "keys"))
    of_text = stored(texts.join(classes, texts["doc_id"] == classes["node"], "left").select(
        "words", F.coalesce("class_id", "doc_id").alias("class_id")), "text-classes")
    return sketches.select("doc_id", "version", "words").join(of_text, "words").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept"), "version")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the least doc_id of each class, all columns unchanged.

    Classes tell rows apart by doc_id.  Where rows of one doc_id, or without
    any, hold different texts, all of them stay, so that no text is lost.
    """
    of_id = near_duplicates(docs).groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), (F.min("version") == F.max("version")).alias("one_text"))
    gone = stored(of_id.filter("one_text and not kept").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_documents(spark, root)).drop("version")
