"""Periodic runs, the filter audit and the language model against plain restatements.

All texts are made up for the tests.
"""

import collections
import itertools
import math
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.llm import filter_audit, language_model, periodic_runs

SCHEMA = "doc_id long, text string, source string, runs string, n int, words string, learned int, score string"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def rows_of(texts, source=None):
    return [(i, t, source, "clash", 1, "clash", 1, "clash") for i, t in texts]


TEXTS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a b c " * 9), (5, "a b c " * 9), (6, "x " + "a b " * 30 + "c " + "d " * 40),
    (7, "Only Words that DIFFER, and 50% more of é"), (8, "w " * 9000 + "end"), (9, "one two three four"),
    (10, "one two five four\x0bone TWO"), (None, "a b c " * 9), (None, "a b c " * 9), (12, " ".join(f"p{i % 401}" for i in range(1300)))]


def slow_runs(words, least=24):
    """Every maximal stretch for every period, kept unless a smaller period covers it."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)]
        at = 0
        for equal, group in itertools.groupby(same):
            n = len(list(group))
            if equal and n + q >= max(least, 3 * q) and not any(s <= at and s + length >= at + n + q for s, length, _ in found):
                found.append((at, n + q, q))
            at += n
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(4)
    for case in range(400):
        words = [rng.randrange(1 + case % 4) for _ in range(rng.randrange(60))]
        for _ in range(case % 3):  # nested and touching repetitions
            at, p = rng.randrange(len(words) + 1), rng.randrange(1, 9)
            words[at:at] = (words[at:at + p] or [0]) * rng.randrange(2, 6)
        found = periodic_runs.find_runs(np.array(words, np.int64), 6)
        assert [(s, e - s, p) for s, p, e in found.tolist()] == slow_runs(words, 6), words


def test_run_report_of_odd_rows(spark):
    rows = periodic_runs.periodic_runs(spark.createDataFrame(rows_of(TEXTS), SCHEMA)).collect()
    expected = []
    for i, text in TEXTS:
        words = WORD.findall(text or "")
        runs = slow_runs(words) if len(set(words)) > 2 else [(0, 9000, 1)] if words else []
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    key = lambda r: (r[0] or 0, r[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows), key=key) == sorted(expected, key=key)
    report = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame(rows_of(TEXTS), SCHEMA)).collect()}
    assert (report[6].start, report[6].length, report[6].period, report[6].exponent_milli, report[6].n_runs) == (62, 40, 1, 40000, 2)
    assert (report[1].n_runs, report[1].start, report[1].exponent_milli) == (0, None, None)
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filter_audit_walks_every_order(spark):
    rng = random.Random(1)
    cells = [(part, mask, n := rng.randrange(1, 50), rng.randrange(n + 1), rng.randrange(n + 1))
             for part in ("", "x") for mask in rng.sample(range(32), 20)]
    found = filter_audit.audit_orders(spark.createDataFrame(cells, "part string, mask int, n long, good long, toxic long")).collect()
    assert len(found) == 1200 and len({(r.part, r.filter_order, r.step) for r in found}) == 1200
    removed = collections.Counter()
    expected = {}
    for part, order in itertools.product(("", "x"), map("".join, itertools.permutations("ABCDE"))):
        left = [c for c in cells if c[0] == part]
        everything = left
        for step, name in enumerate(order, 1):
            bit = 1 << "ABCDE".index(name)
            out, left = [c for c in left if c[1] & bit], [c for c in left if not c[1] & bit]
            fails = sum(c[2] for c in everything if c[1] & bit)
            gone = sum(c[2] for c in out)
            removed[part, name] += gone
            expected[part, order, step] = (sum(c[2] for c in left), gone, fails - gone, sum(c[2] for c in everything if c[1] == bit),
                                           sum(c[3] for c in out), sum(c[4] for c in out))
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed[r.part, r.filter_order[r.step - 1]]


def test_failed_filters_of_odd_rows(spark):
    texts = [*TEXTS, (5, "a b c " * 9), (20, "A" * 300 + " $"), (21, " ".join(f"w{i}" for i in range(250)))]
    failed = filter_audit.failed_filters(spark.createDataFrame(rows_of(texts), SCHEMA))
    masks = collections.defaultdict(list)
    for r in failed.collect():
        masks[r.doc_id].append(r.mask)
        assert r.part == ""
    for i, text in texts:
        words, text = WORD.findall(text or ""), text or ""
        copy = any(j is not None and (i is None or j < i) and (t or "") == text for j, t in texts)
        mask = ((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words)) + 8 * bool(re.search("[#$%&*|]", text))
                + 4 * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + 16 * copy)
        assert set(masks[i]) == {mask}, (i, masks[i], mask)
    assert sum(map(len, masks.values())) == len(texts)
    labels = spark.createDataFrame([(20, 1, None), (20, 0, 1), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    cells = filter_audit.mask_cells(failed, labels).collect()
    assert (sum(c.n for c in cells), sum(c.good for c in cells), sum(c.toxic for c in cells)) == (len(texts), 1, 1)
    nothing = filter_audit.mask_cells(filter_audit.failed_filters(spark.createDataFrame([], SCHEMA)), labels)
    assert filter_audit.audit_orders(nothing).count() == 0


def test_filter_interactions_match_sql(spark, small_dir):
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    expected = con.execute(filter_audit.FILTER_INTERACTIONS_SQL)
    found = filter_audit.filter_interactions(spark, small_dir)
    assert found.columns == [c[0] for c in expected.description]
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_scores_match_counting(spark, order):
    prior, teaches = 7.0, lambda i: i is None or i % 4 != 1
    tokens = [(i, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]) for i, t in TEXTS]
    counts = collections.Counter(tuple(t[k:k + n]) for i, t in tokens if teaches(i) for n in range(1, order + 1) for k in range(len(t) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    docs = spark.createDataFrame(rows_of(TEXTS), SCHEMA).repartition(3)
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 1, order, prior, block_chars=300, range_ngrams=200).collect()
    key = lambda r: (r[0] or 0, r[2])
    expected = [(i, teaches(i), len(t), sum(counts[(w,)] > 0 for w in t), total, sum(math.log10(chance((w,))) for w in t),
                 sum(math.log10(chance(tuple(t[max(0, k - order + 1):k + 1]))) for k in range(len(t)))) for i, t in tokens]
    for r, e in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert tuple(r)[:5] == e[:5] and tuple(r)[5:] == pytest.approx(e[5:], rel=1e-9)
    # What may follow a context adds up to one, unknown words included.
    known = [g[0] for g in single]
    for context in (("a",), ("zzz",), ("a", "b")):
        history = context[:order - 1]
        assert sum(chance((*history, w)) for w in [*known, "never seen"]) == pytest.approx(1)


def test_language_scores_of_an_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_context_helps_with_held_out_documents(spark, small_dir):
    totals = language_model.language_scores(spark, small_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert totals[0] > totals[1]
