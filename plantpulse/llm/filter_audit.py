"""How quality filters interact: what each removes in every order of application.

Every document is judged once by all filters, which gives it a mask of the
ones it fails.  Counts per part of the corpus and mask are all that the audit
needs: at most 32 cells a part, however many documents there are.

A cell is then folded across the array of all 120 orders.  The fold walks
through one order with the filters applied so far as its state and adds a
struct of counts for each step.  A part's cells are merged by elementwise sums
of their 600 structs.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.text import SPACE_RUN, read_documents, stored, whole_text

# A: short. B: repeats its words. C: many capitals. D: holds markup signs. E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = f"struct<filter_order: string, step: int, filter: string, {', '.join(f'{c}: long' for c in COUNTS)}>"


def _bits(*failing: Column) -> Column:
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failing)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``part`` (its source, null as the empty string) and ``mask``: bit 0 for filter A, and so on.

    A null text is empty.  Only a copy under a larger doc_id fails E: rows
    repeated under one doc_id do not fail for each other, and a row without
    doc_id fails if any row with one has its text.
    """
    text = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), whole_text("text").alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", SPACE_RUN), ""))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    n = F.size("words")
    judged = stored(words.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _bits(
        n < MIN_WORDS, 100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n,
        100 * capitals > MAX_CAPITAL_PERCENT * F.length("text"), F.col("text").rlike("[#$%&*|]")).alias("mask")), "judged")
    # One row per text, matched by its own doc_id: a text with many copies is no heavy key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null").withColumn("first", F.lit(True))
    alone = judged.filter("doc_id is null").groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    named = judged.filter("doc_id is not null").join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", "mask", F.col("first").isNull().alias("copy"))
    unnamed = judged.filter("doc_id is null").join(
        first.join(alone, "digest", "left_semi").select("digest", "first"), "digest", "left").select(
        "doc_id", "part", "mask", F.col("first").isNotNull().alias("copy"))
    return named.unionByName(unnamed).select("doc_id", "part", (F.col("mask") + F.when(F.col("copy"), 16).otherwise(0)).alias("mask"))


def mask_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, and how many documents ``n`` have them; of these, ``good`` have quality 1 and ``toxic`` toxic 1.

    Labels repeated for a document count once, and any 1 among them holds.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    return failed.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def _bit(name: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for i, f in enumerate(FILTERS) for x in (f, 1 << i)]), name)


def _outcome(cell: Column, order: Column, step: Column, name: Column, before: Column) -> Column:
    """The cell's documents at one step, after the filters in ``before`` were applied."""
    bit = _bit(name)
    fails, alive = cell["mask"].bitwiseAND(bit) != 0, cell["mask"].bitwiseAND(before) == 0
    count = lambda where, of="n": F.when(where, cell[of]).otherwise(F.lit(0).cast("long"))
    values = (count(alive & ~fails), count(alive & fails), count(~alive & fails), count(cell["mask"] == bit),
              count(alive & fails, "good"), count(alive & fails, "toxic"))
    return F.struct(order.alias("filter_order"), step.cast("int").alias("step"), name.alias("filter"), *[v.alias(c) for v, c in zip(values, COUNTS)])


def _folded(cell: Column, orders: Column) -> Column:
    """600 structs: the cell's outcome at each step of each order."""
    def walk(order: Column) -> Column:
        start = F.struct(F.lit(0).alias("before"), F.array().cast(f"array<{_STEP}>").alias("steps"))
        def apply(state: Column, name: Column) -> Column:
            outcome = _outcome(cell, order, F.size(state["steps"]) + 1, name, state["before"])
            return F.struct(state["before"].bitwiseOR(_bit(name)).alias("before"), F.concat(state["steps"], F.array(outcome)).alias("steps"))
        return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])

    return F.flatten(F.transform(orders, walk))


def _sum(one: Column, other: Column) -> Column:
    return F.struct(*[one[c].alias(c) for c in ("filter_order", "step", "filter")], *[(one[c] + other[c]).alias(c) for c in COUNTS])


def audit_orders(cells: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from the parts' mask cells; zeros are included.

    ``shapley`` is what the step's filter removes in all orders together.  An
    empty table gives no rows.
    """
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    folded = cells.select("part", F.struct("mask", "n", "good", "toxic").alias("cell")).select("part", _folded(F.col("cell"), orders).alias("steps"))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.reduce(
        F.slice("cells", F.lit(2), F.size("cells")), F.get("cells", F.lit(0)), lambda total, steps: F.zip_with(total, steps, _sum)).alias("steps"))
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return merged.select("part", F.inline("steps")).withColumn("shapley", in_all_orders).select(
        "part", "filter_order", "step", *COUNTS, "shapley")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all filter orders over the documents table, per source."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return audit_orders(stored(mask_cells(failed_filters(read_documents(spark, root)), labels), "mask-cells"))


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words FROM documents),
failing AS (
  SELECT doc_id, part, len(words) < 200 AS "A", 100 * len(list_distinct(words)) < 50 * len(words) AS "B",
         100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) AS "C",
         regexp_matches(text, '[#$%&*|]') AS "D", doc_id > min(doc_id) OVER (PARTITION BY text) AS "E" FROM texts),
fails AS (
  SELECT f.*, l.quality IS NOT DISTINCT FROM 1 AS good, l.toxic IS NOT DISTINCT FROM 1 AS toxic
  FROM failing f LEFT JOIN labels l USING (doc_id)),
verdicts AS (UNPIVOT fails ON "A", "B", "C", "D", "E" INTO NAME filter VALUE fails),
orders AS (
  SELECT '' AS filter_order UNION ALL
  SELECT filter_order || f FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f) WHERE NOT contains(filter_order, f)),
masks AS (
  SELECT part, doc_id, good, toxic, string_agg(filter, '') FILTER (fails) AS failed FROM verdicts GROUP BY ALL),
cells AS (
  SELECT part, coalesce(failed, '') AS failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM masks GROUP BY ALL),
steps AS (
  SELECT filter_order, step, filter_order[step] AS filter, filter_order[1:step - 1] AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE length(filter_order) = 5),
outcomes AS (
  SELECT *, contains(failed, filter) AS fails,
         len(list_intersect(string_split(failed, ''), string_split(before, ''))) - (failed = '' AND before = '')::int = 0 AS alive
  FROM cells, steps),
counts AS (
  SELECT part, filter_order, step, filter, coalesce(sum(n) FILTER (alive AND NOT fails), 0)::bigint AS kept,
         coalesce(sum(n) FILTER (alive AND fails), 0)::bigint AS removed,
         coalesce(sum(n) FILTER (fails AND NOT alive), 0)::bigint AS redundant,
         coalesce(sum(n) FILTER (failed = filter), 0)::bigint AS unique_fails,
         coalesce(sum(good) FILTER (alive AND fails), 0)::bigint AS good_lost,
         coalesce(sum(toxic) FILTER (alive AND fails), 0)::bigint AS toxic_lost
  FROM outcomes GROUP BY ALL)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::bigint AS shapley FROM counts
"""
