"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  The rates at which documents are
taken stay as close as possible to their prior rates (by relative entropy,
counted per word) while every source meets its target and no rate exceeds
``cap``.  The solution is ``least(cap, prior * exp(multiplier of the source))``,
and the multipliers maximise a concave dual.  Newton's method finds them; each
iteration is one aggregation over the documents' sizes.

Rates then become copies.  A document is taken ``floor(rate)`` times, and
once more if it comes early enough in a pseudo-random order in which a large
fraction comes early.  The order is cut into small bands with stored totals.
They tell in which band a source reaches its target; only there are documents
counted one by one.  One document per source is taken in part, which makes the
source meet its target to the word.  Where texts must stay whole, that document
is rounded to a whole extra copy or none, whichever is nearer to the target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.text import SPACE_RUN, count_words, read_documents, stored

WEIGHTS = (3, 1, 2)
BANDS = 4096
FIXED_POINT = 1024  # word counts are summed as whole 1/1024 words, so that the order of adding can't matter


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``cap`` times its source's
    words; the excess goes to the others by weight.  The windows here see one
    row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))
    # Sources fill up in order of their limit per weight. `level` is the words per weight left for a source and all after it.
    limit = F.col("source_size") * cap
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = sources.withColumn("level", left / weight_left)
    common = F.max("level").over(everything)  # it rises while sources fill up and falls after the last full one
    return leveled.withColumn("common", common).select(
        "source", "source_size", F.least(limit, F.col("common") * F.col("weight")).alias("target"))


def _rate(cap: float) -> Column:
    return F.least(F.lit(cap), F.col("prior") * F.exp("multiplier"))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    right = sources.withColumnRenamed("source", "of_source")
    return rows.join(right, rows["source"].eqNullSafe(right["of_source"]), how).drop("of_source")


def balance(sizes: DataFrame, targets: DataFrame, cap: float = 2.0, tolerance: float = 1e-3,
            most_steps: int = 50) -> DataFrame:
    """``targets`` with each source's ``multiplier``, by Newton steps from the prior rates.

    ``sizes`` holds ``source``, ``size`` and ``prior``.  Steps stop when every
    source is within ``tolerance`` of its target.  A source whose target is its
    limit has all rates at ``cap``, so it starts with the least multiplier that
    puts them there.
    """
    taken = (F.col("size") * _rate(cap) * FIXED_POINT).cast("long")
    free = F.when(F.col("prior") * F.exp("multiplier") < cap, taken).otherwise(0)
    least = sizes.filter("size > 0 AND prior > 0").groupBy("source").agg(F.min("prior").alias("least"))
    at_cap = F.when(F.col("target") >= F.col("source_size") * cap, F.log(cap / F.col("least")) + 1e-9)
    started = _with_source(targets, least, "left").withColumn("multiplier", F.coalesce(at_cap, F.lit(0.0))).drop("least")
    state = started.withColumns({"low": F.lit(None).cast("double"),
                                 "high": F.lit(None).cast("double"), "moving": F.lit(True)})
    for _ in range(most_steps):
        state = stored(state, "mix-step")
        if state.filter("moving").isEmpty():
            break
        sums = _with_source(sizes, state.select("source", "multiplier")).groupBy("source").agg(
            (F.sum(taken) / FIXED_POINT).alias("words"), (F.sum(free) / FIXED_POINT).alias("free"))
        off = F.abs(F.col("target") - F.col("words")) > F.col("target") * tolerance
        # Newton on the logarithm of the words taken, which is a straight line while no rate is capped.
        newton = F.col("multiplier") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif("free", F.lit(0.0))
        known = _with_source(state, sums).withColumns({
            "low": F.when(F.col("words") < F.col("target"), F.col("multiplier")).otherwise(F.col("low")),
            "high": F.when(F.col("words") > F.col("target"), F.col("multiplier")).otherwise(F.col("high"))})
        outside = newton.isNull() | (newton <= F.col("low")) | (newton >= F.col("high"))
        halfway = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("low") + 1, F.col("high") - 1)
        state = known.select(
            "source", "source_size", "target",
            F.when(off, F.when(F.coalesce(outside, F.lit(False)), halfway).otherwise(newton)).otherwise(
                F.col("multiplier")).alias("multiplier"),
            "low", "high", off.alias("moving"))
    return state.select("source", "source_size", "target", "multiplier")


def _placed(rows: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Each row's rate, its whole copies, and its place (turn, then chance) and band in the order of extra copies.

    Extra copies are due up to a turn of about 1.  Half of the bands cover
    turns below 2; the others deal out all later rows by chance, so that no
    rate puts much of a source into one band.
    """
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) + 0.5) / 2**40
    rated = _with_source(rows, sources).withColumn("rate", _rate(cap)).withColumn("whole", F.floor("rate"))
    turned = rated.withColumns({
        "chance": chance,
        "turn": F.least(chance / F.greatest(F.col("rate") - F.col("whole"), F.lit(1e-9)), F.lit(2.0))})
    half = BANDS // 2
    return turned.withColumn("band", F.when(F.col("turn") < 2, F.floor(F.col("turn") * (half / 2))).otherwise(
        half + F.floor(F.col("chance") * half)))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, cap: int = 2,
        prior: Callable[[Column], Column] | None = None, with_rows: bool = False, whole_texts: bool = False) -> DataFrame:
    """How often each document is taken, one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``rate``, ``copies`` (whole ones), ``part_words`` (words of one more,
    partial copy) and ``taken`` (words in all); ``with_rows`` adds the
    document as the struct ``row``.  With ``whole_texts`` no copy is partial.  A null or empty text has size 0 and never
    gets an extra copy.  ``prior`` gives a document's preferred rate from its
    size; it is 1 by default.  Reruns over the same rows agree.
    """
    def preferred(rows: DataFrame) -> DataFrame:
        return rows.withColumn("prior", F.lit(1.0) if prior is None else prior(F.col("size")).cast("double"))

    sizes = stored(preferred(docs.select("doc_id", "source", count_words("text").alias("size"))), "mix-sizes")
    sources = balance(sizes, source_targets(sizes, weights, share, cap), cap)

    room = F.when(F.col("whole") < cap, F.col("size")).otherwise(0)
    before = Window.unboundedPreceding, -1
    sums = _placed(sizes, sources, cap).groupBy("source", "band").agg(
        F.sum(room).alias("room"), F.sum(F.col("whole") * F.col("size")).alias("fixed"), F.max("target").alias("target"))
    of_source = Window.partitionBy("source")
    left = F.round("target").cast("long") - F.sum("fixed").over(of_source) - F.coalesce(
        F.sum("room").over(of_source.orderBy("band").rowsBetween(*before)), F.lit(0))
    # The first band that doesn't fit whole. All before it are taken, none after it.
    edges = sums.withColumn("left", left).filter("left < room").groupBy("source").agg(F.min(F.struct("band", "left")).alias("edge"))
    sources = stored(_with_source(sources, edges, "left"), "mix-edges")

    rows = sizes
    if with_rows:
        rows = preferred(docs.select("doc_id", "source", count_words("text").alias("size"), F.struct("*").alias("row")))
    placed, edge = _placed(rows, sources, cap), F.coalesce("edge.band", F.lit(BANDS))
    sized = lambda part: part.withColumn("room", room)
    settled = sized(placed.filter(F.col("band") != edge)).withColumn("extra", F.when(F.col("band") < edge, F.col("room")).otherwise(0))
    in_band = Window.partitionBy("source", "band").orderBy("turn", "chance", "doc_id").rowsBetween(*before)
    counted = F.col("edge.left") - F.coalesce(F.sum("room").over(in_band), F.lit(0))
    crossed = sized(placed.filter(F.col("band") == edge)).withColumn("extra", F.greatest(F.lit(0), F.least(counted, F.col("room"))))
    if whole_texts:
        crossed = crossed.withColumn("extra", F.when(F.col("extra") * 2 >= F.col("size"), F.col("size")).otherwise(0))
    chosen = settled.unionByName(crossed)
    once_more = (F.col("extra") > 0) & (F.col("extra") == F.col("size"))
    return chosen.select(
        "doc_id", "size", "source_size", "target", "rate",
        (F.col("whole") + once_more.cast("long")).alias("copies"),
        F.when(once_more, 0).otherwise(F.col("extra")).cast("long").alias("part_words"),
        (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
        *(["row"] if with_rows else []))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, cap: int = 2,
                    whole_texts: bool = False) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken.

    A partial copy is the document's first ``part_words`` words with the white
    space between them.  With ``whole_texts`` there is none.
    """
    word = SPACE_RUN[:-1] + "*+[^" + SPACE_RUN[1:-1] + "++"
    part = F.regexp_substr("row.text", F.concat(F.lit(f"^(?:{word}){{"), F.col("part_words"), F.lit("}+")))
    texts = F.concat(F.array_repeat(F.col("row.text"), F.col("copies").cast("int")),
                     F.when(F.col("part_words") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    taken = mix(docs, weights, share, cap, with_rows=True, whole_texts=whole_texts).select("row", F.explode(texts).alias("piece"))
    return taken.select(F.col("row").withField("text", F.col("piece")).alias("row")).select("row.*")


def prefer_long(size: Column, half: int = 200) -> Column:
    """Prior rates from 1 for the shortest to nearly 2 for very long documents, as these teach long contexts."""
    return 1 + size / (size + half)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix(read_documents(spark, root), prior=prefer_long)
