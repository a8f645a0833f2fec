"""Document operators against plain restatements, over small rows made up for the tests."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plantpulse.llm import exact_dedup, line_dedup, mixing, near_dedup, packing, quality_rules, token_files, tokens
from plantpulse.llm.batches import row_slices
from plantpulse.llm.text import stored
from plantpulse.session import work_dir

SPACE = re.compile(r"[\x20\x09-\x0d]+")
WORD = re.compile(r"[^\x20\x09-\x0d]+")
LINE = "this very line is shared by many documents"
BASE = " ".join(f"word{i}" for i in range(120))
SCHEMA = "doc_id long, text string, source string, digest string, row int"


def texts():
    found = {
        1: None, 2: "", 3: " \n\t", 4: "a  b", 5: "a\nb", 6: "a b", 7: BASE, 8: BASE.replace("word60", "other"),
        9: " ".join(f"else{i}" for i in range(90)), 10: f"x\n{LINE}\ny", 11: f"  {LINE.upper()}\t\n{LINE}", 12: f"{LINE}\nz",
        13: "one two three " * 30, 14: "é ß 1/2 ½ don't!!\x1c  <|endoftext|>\n\n ok", 15: "w " * 5000 + "long tail",
        16: "### $$$ | ** " * 40, 17: "\n".join([LINE] * 70 + [str(i) for i in range(70)])}
    return found


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None]
    rows = [(i, t, sources[i % 3], "clash", i) for i, t in texts().items()]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-docs")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_match_brute_force(docs, nothing):
    groups = collections.defaultdict(list)
    for i, t in texts().items():
        groups[SPACE.sub(" ", t or "")].append(i)
    rows = exact_dedup.mark_duplicates(docs).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = SPACE.sub(" ", texts()[r.doc_id] or "")
        own = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.mark_duplicates(nothing).count() == 0


def test_exact_drop_keeps_columns_and_one_of_repeated_rows(docs):
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(g) for g in (
        [i for i, t in texts().items() if SPACE.sub(" ", t or "") == SPACE.sub(" ", own or "")] for own in texts().values())})


def test_different_texts_with_one_digest_stop_the_job(docs):
    with pytest.raises(Exception, match="share a digest"):
        exact_dedup.duplicate_groups(docs, digest=lambda text: F.lit("same")).collect()


def test_shared_lines_match_brute_force(docs, nothing):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, t in texts().items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for salts in (1, 32):
        rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, salts=salts).collect()}
        for i, t in texts().items():
            lines = (t or "").split("\n")
            stays = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
            assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept_text) == (len(lines), len(lines) - len(stays), "\n".join(stays))
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_quality_measurements_match_brute_force(docs):
    ledger = quality_rules.apply_policy(quality_rules.measure(docs))
    for r in ledger.collect():
        text = texts()[r.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.kept == (r.failed == 0)
    alone = {r.rule: (r.failing, r.failing_alone) for r in quality_rules.ablations(ledger).collect()}
    masks = [r.failed for r in ledger.collect()]
    for i, rule in enumerate(quality_rules.RULES):
        assert alone[rule.name] == (sum(m >> i & 1 for m in masks), sum(m == 1 << i for m in masks))


def test_mix_meets_targets_and_limits(docs, nothing):
    rows = mixing.mix(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in texts().items()}
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.size == size[r.doc_id] and r.taken == r.copies * r.size + r.part_words <= 2 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert {(r.doc_id, r.taken) for r in mixing.mix(docs).collect()} == {(r.doc_id, r.taken) for r in rows}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(nothing).count() == 0


def test_no_rate_crowds_a_band_of_the_mix(spark):
    rates = [1.0, 1.1, 1.9, 2.0, 0.01]
    sources = spark.createDataFrame([(str(r), float(np.log(r))) for r in rates], "source string, multiplier double")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1.0).alias("prior"), F.explode(
        F.array(*[F.lit(str(r)) for r in rates])).alias("source"))
    most = mixing._placed(rows, sources, 2).groupBy("source", "band").count().groupBy("source").agg(F.max("count")).collect()
    assert len(most) == len(rates) and all(n < 60 for _, n in most)


def test_mix_keeps_rows_and_meets_targets_at_many_rates(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3], "", i) for i in range(3000)]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test-docs")
    for weights in ((3, 1, 2), (1, 1, 1), (9, 1, 1)):
        taken, target = collections.Counter(), {}
        found = mixing.mix(docs, weights, with_rows=True).collect()
        assert sorted(r.doc_id for r in found) == list(range(3000))
        for r in found:
            assert r.row.doc_id == r.doc_id and r.size == 1 + r.doc_id % 7
            taken[r.row.source] += r.taken
            target[r.row.source] = r.target
        assert all(abs(taken[s] - target[s]) <= 1 for s in target)
        assert sum(r.part_words > 0 for r in found) <= 3


def test_corpus_mix_cuts_no_text(spark, docs):
    mixed = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    assert all(text == texts()[i] and n <= 2 for (i, text), n in mixed.items())
    exact = mixing.mix(docs).collect()
    assert any(r.part_words for r in exact)
    for r in exact:
        assert mixed[r.doc_id, texts()[r.doc_id]] == r.copies + (r.part_words > 0 and 2 * r.part_words >= r.size)


def test_near_copies_share_a_class(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert classes[7] == classes[8] == 7 and classes[9] == 9
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == classes[5] == classes[6] == 4
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_dropping_near_copies_keeps_other_texts_of_the_same_id(spark):
    other = " ".join(f"else{i}" for i in range(90))
    rows = [(2, BASE, "a", "", 1), (5, BASE.replace("word60", "new"), "a", "", 2), (5, other, "a", "", 3),
            (6, other + " end", "a", "", 4), (7, BASE + " end", "a", "", 5), (7, BASE + " end", "a", "", 6)]
    assert sorted(r.row for r in near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 2, 3]


def test_signatures_estimate_weighted_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, 600, dtype=np.uint64)
    one, other = np.full(600, 2.0), np.full(600, 1.5)
    signature = near_dedup.signatures(np.tile(elements, 2), np.concatenate([one, other]), np.repeat([0, 1], 600), 2, 2000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(0.75, abs=0.05)


def reference_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes() for i, t in texts().items()}


@pytest.fixture(scope="module")
def ids():
    return reference_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_files_return_all_ids_in_order(spark, docs, nothing, ids):
    listed = token_files.write_token_files(docs, work_dir(spark, "test-tokens"))
    start = 0
    for r in token_files.read_token_files(listed).orderBy("doc_id").collect():
        assert (r.start, bytes(r.ids)) == (start, ids[r.doc_id])
        start += len(r.ids) // 4
    assert start == sum(len(v) for v in ids.values()) // 4
    assert token_files.read_token_files(token_files.write_token_files(nothing, work_dir(spark, "test-tokens"))).count() == 0


def test_packing_places_every_id_once(docs, nothing, ids):
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(docs, capacity=64, window=4).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(p for _, p in sorted(v)) for i, v in pieces.items()} == ids
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    assert packing.with_checksum(packing.pack(docs)).agg(F.sum("length")).first()[0] == sum(map(len, ids.values())) // 4
    assert zlib.crc32(ids[1]) == packing.with_checksum(packing.pack(docs)).filter("doc_id = 1").first().ids_crc32
    assert packing.pack(nothing).count() == 0


def test_long_texts_are_encoded_a_few_at_a_time(ids):
    batch = pa.record_batch({"doc_id": list(range(40)), "text": ["é" * 300_000, None, "a", "b"] * 10})
    parts = list(row_slices(iter([batch, batch.slice(0, 0)]), 1_000_000))
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(40))
    assert max(p.column("text").to_pylist().count("é" * 300_000) for p in parts) == 2
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read(), most_bytes=1000)
    for i, text in texts().items():
        assert encoder.encode([text or ""])[0] + b"\0\0\0\0" == ids[i]
        assert encoder._held < 1_000_000
    encoder.encode(["a b", "b"])
    encoder.forget_rare()
    assert sorted(encoder._known) == [" b", "a", "b"]


def test_parity_maps_never_overstate_the_difference():
    random = np.random.default_rng(5)
    for size in (1, 40, 3000):
        pool = np.unique(random.integers(-2**31, 2**31, 2 * size, dtype=np.int64)).astype(np.int32)
        for share in (0.0, 0.7, 0.9, 1.0):
            one, other = pool[:size], np.concatenate([pool[:int(share * size)], pool[size:2 * size - int(share * size)]])
            bits = int(np.bitwise_count((near_dedup.parity_map(one) ^ near_dedup.parity_map(other)).view(np.uint64)).sum())
            assert bits <= len(np.setxor1d(one, other))
            assert (bits == 0) == (share == 1.0) or size == 1


def test_crowded_bands_lose_no_link(spark):
    """Variants of one text, many of them too different from each other, against all pairs."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(90):
        words = BASE.split()
        for at in random.choice(120, random.integers(1, 6), replace=False):
            words[at] = f"new{random.integers(3)}"
        rows.append((i, " ".join(words), "a", "", i))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for _, t, *_ in rows]
    expected = list(range(90))
    for i in range(90):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert len(set(expected)) > 5
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_texts_of_a_large_class_are_not_paired_with_each_other(spark):
    members = spark.createDataFrame([(k, d, 100, 90, [0]) for k, docs in ((1, range(50)), (2, range(10, 40)), (3, (3, 60, 61)))
                                     for d in docs], "key long, doc long, size int, shared int, parity array<long>")
    classes = spark.createDataFrame([(d, 0) for d in range(1, 49)], "node long, class_id long")
    found = near_dedup._with_places(members, classes).collect()
    assert collections.Counter(r.key for r in found) == {1: 50, 3: 3}
    assert sorted((r.key, r.place) for r in found if r.place) == [(1, 1), (3, 1), (3, 2)]
    assert [r.doc for r in found if r.key == 1 and r.place] == [49]


def test_links_added_later_give_the_same_classes(spark):
    rng = np.random.default_rng(3)
    pairs = [tuple(map(int, p)) for p in rng.integers(0, 60, (45, 2))]
    links = lambda some: spark.createDataFrame(some, "a long, b long")
    whole = sorted(map(tuple, near_dedup.components(links(pairs)).collect()))
    later = near_dedup.joined_classes(near_dedup.components(links(pairs[:25])), links(pairs[25:]))
    assert sorted(map(tuple, later.collect())) == whole
    of = {n: n for n in range(60)}
    for _ in of:
        for a, b in pairs:
            of[a] = of[b] = min(of[a], of[b])
    assert whole == sorted((n, c) for n, c in of.items() if n != c)


def shared_by_weight(sizes, weights, share=1.5, cap=2):
    """Targets by sharing again and again what goes beyond a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, target = share * sum(sizes.values()), {}, {}
    while len(full) < len(sizes):
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: (left - sum(full.values())) * weight[s] / open_weight for s in sizes if s not in full}
        above = {s: cap * sizes[s] for s, t in target.items() if t > cap * sizes[s]}
        if not above:
            break
        full |= above
    return {s: full.get(s, target.get(s)) for s in sizes}


def test_mix_tilts_prior_rates_by_one_factor_a_source(spark):
    sources = ["a", "b", "c", None]
    rows = [(i, "w " * (1 + i * i % 977), sources[min(i % 7, 3)], "", i) for i in range(2000)]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test-docs")
    size = {i: 1 + i * i % 977 for i in range(2000)}
    sizes = collections.Counter()
    for i, _, source, *_ in rows:
        sizes[source] += size[i]
    targets = shared_by_weight(sizes, mixing.WEIGHTS)
    found = mixing.mix(docs, prior=mixing.prefer_long, with_rows=True).collect()
    taken, factors = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.target == pytest.approx(targets[r.row.source]) and r.taken <= 2 * r.size
        assert r.taken == pytest.approx(r.rate * r.size, abs=r.size)
        taken[r.row.source] += r.taken
        if r.rate < 2:
            factors[r.row.source].append(r.rate / (1 + r.size / (r.size + 200)))
    full = [s for s in sizes if targets[s] == 2 * sizes[s]]
    assert 0 < len(full) < len(sizes)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=1e-3)
    assert all(max(f) == pytest.approx(min(f)) for f in factors.values())
    assert len({round(r.rate, 6) for r in found if r.row.source not in full}) > 100
