"""Web archives with damage made up for the tests, and the two trained models."""

import hashlib
import io
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from plantpulse.llm import language_id, quality_model, web_archive
from plantpulse.session import work_dir


def make_records(n=6):
    payloads = [f"<p>{i}</p>".encode() * 50 for i in range(n)]
    return payloads, [web_archive.record(f"urn:page:{i}", "http://x", p, hashlib.sha256(p).hexdigest(), datetime(2024, 1, 1))
                      for i, p in enumerate(payloads)]


def test_reader_goes_on_after_damage():
    payloads, records = make_records()
    broken = bytearray(records[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    data = b"".join(records[:2]) + bytes(broken) + records[3] + b"junk" + records[4] + records[5][:-20]
    rows = list(web_archive.salvage(io.BytesIO(data), len(data)))
    assert [r[-1] for r in rows if r[2] is None] == [payloads[i] for i in (0, 1, 3, 4)]
    assert len([r for r in rows if r[2]]) == 3
    assert [r[0] for r in rows[1:]] == [r[1] for r in rows[:-1]] and rows[-1][1] == len(data)


def test_splits_read_each_record_once():
    payloads, records = make_records(40)
    data = b"".join(records)
    found = [r[-1] for at in range(0, len(data), 777) for r in web_archive.salvage(io.BytesIO(data), len(data), at, at + 777)]
    assert found == payloads


def test_splits_report_the_gaps_of_a_whole_read():
    _, records = make_records(9)
    for i in (0, 2, 4, 5, 8):  # deliberately corrupted at their first bytes, or in the middle
        at = len(records[i]) // 2 if i == 4 else 0
        records[i] = records[i][:at] + b"\0\0\0" + records[i][at + 3:]
    data = b"".join(records)
    read = lambda *part: list(web_archive.salvage(io.BytesIO(data), len(data), *part))
    whole = read()
    assert len([r for r in whole if r[2]]) == 4 and whole[-1][1] == len(data)
    for at in range(1, len(data)):
        assert read(0, at) + read(at) == whole
    for width in (50, 333):
        assert [r for at in range(0, len(data), width) for r in read(at, at + width)] == whole


def plain(payload, page, digest=None):
    header = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page}>\r\n"
              f"WARC-Payload-Digest: sha256:{digest or hashlib.sha256(payload).hexdigest()}\r\nContent-Length: {len(payload)}\r\n\r\n")
    return header.encode() + payload + b"\r\n\r\n"


def test_plain_archives_read_the_same_however_they_are_cut():
    quoted = plain(b"<p>a record inside a page</p>", 99)
    payloads = [b"<p>WARC/1.1 is a format</p>" * 3, quoted, b"x" * 40 + quoted * 3 + b"y", b"", b"WARC/1.0\r\n\r\n", b"<p>last</p>" * 9]
    sound = [plain(p, i) for i, p in enumerate(payloads)]
    wrong_digest = plain(payloads[2], 2, "0" * 64)
    headless = b"\0" * 9 + sound[4][9:]  # deliberately corrupted, as are the next ones
    for records, lost in ((sound, []), ([*sound[:2], wrong_digest, *sound[3:]], [2]), ([*sound[:4], headless, sound[5]], [4]),
                          ([*sound[:5], sound[5][:-20]], [5])):
        data = b"".join(records)
        source, read = io.BytesIO(data), lambda *part: list(web_archive.salvage(io.BytesIO(data), len(data), *part))
        whole = read()
        assert [r[-1] for r in whole if r[2] is None] == [p for i, p in enumerate(payloads) if i not in lost]
        assert [r[:2] for r in whole if r[2]] == [(len(b"".join(records[:i])), len(b"".join(records[:i + 1]))) for i in lost]
        for width in range(1, len(data) + 2):
            parts = list(web_archive.ranges(source, len(data), width))
            assert [r for part in parts for r in read(*part)] == whole
        assert len(list(web_archive.ranges(source, len(data), 1))) >= len(payloads) - 1


def test_gaps_of_shared_archives_are_logged(spark, tmp_dir, caplog):
    _, records = make_records(9)
    files = {"sound.warc.gz": b"".join(records), "hurt.warc.gz": b"".join([*records[:3], b"\0" * 50, *records[4:]]),
             "plain.warc": b"".join(plain(plain(b"quoted", 7), i) for i in range(5)), "empty.warc": b""}
    for name, data in files.items():
        with open(f"{tmp_dir}/{name}", "wb") as f:
            f.write(data)
    listed = spark.createDataFrame([(f"{tmp_dir}/{n}", len(d)) for n, d in files.items()], "path string, size long")
    found = web_archive.read_archives(listed, split_bytes=300)
    assert found.filter("gap is null").count() == 9 + 8 + 5
    table = web_archive.log_gaps(found)
    assert [(r.path.rpartition("/")[2], r.end - r.offset) for r in spark.read.parquet(table).collect()] == [("hurt.warc.gz", 50)]
    assert "1 gaps with 50 bytes" in caplog.text
    assert web_archive.log_gaps(found.filter("gap is null")) is None


def test_equal_pages_revisit_the_first(spark):
    big = "<html>" + "x" * 200
    pages = spark.createDataFrame([(3, "u", big), (1, None, big), (2, "u", "small"), (5, "u", "small"), (4, "u", None)],
                                  "page_id long, url string, html string")
    listed = web_archive.write_archives(pages, work_dir(spark, "test-archive"))
    rows = {r.record_id: r for r in web_archive.read_archives(listed).collect()}
    assert len(rows) == 5 and all(r.gap is None for r in rows.values())
    assert (rows["urn:page:3"].record_type, rows["urn:page:3"].refers_to, rows["urn:page:3"].payload_bytes) == ("revisit", "urn:page:1", 206)
    assert all(rows[f"urn:page:{i}"].record_type == "response" for i in (1, 2, 4, 5))
    assert web_archive.write_archives(pages.limit(0), work_dir(spark, "test-archive")).count() == 0


def test_posteriors_match_word_by_word_recursion():
    rng = np.random.default_rng(0)
    lengths, transitions = np.array([1, 5, 300, 129, 128]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    found, at, step = language_id.posteriors(scores, lengths, transitions), 0, np.exp(transitions)
    for n in lengths:
        e = np.exp(scores[at:at + n])
        forward, backward = e.copy(), np.ones((n, 3))
        for t in range(1, n):
            forward[t] = forward[t - 1] @ step * e[t]
            forward[t] /= forward[t].sum()
        for t in range(n - 2, -1, -1):
            backward[t] = step @ (e[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
        both = forward * backward
        assert np.allclose(found[at:at + n], both / both.sum(axis=1, keepdims=True))
        at += n


def test_languages_of_held_out_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.filter("text is not null").collect()}
    rows = language_id.document_languages(spark, odd_dir).collect()
    judged = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang.get(r.doc_id)]
    assert len(rows) == docs.count() and np.mean(judged) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id not in lang} == {"und"}


def test_switching_text_is_labelled_word_by_word():
    one, other = [(w, "x") for w in ("abab", "abba") * 3], [(w, "y") for w in ("zuzu", "zyzz") * 3]
    model = language_id.train([one + other, other + one] * 5)
    labels = model.label([["abab", "abba", "abab", "zuzu", "zyzz", "zuzu"]])[0].argmax(axis=1)
    assert list(labels) == [0, 0, 0, 1, 1, 1]


def test_only_taught_languages_stay(spark, odd_dir):
    """Foreign texts made up for the test, beside the corpus that the tagger is taught with."""
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw " * 3,
               "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar akıl ve vicdana sahiptirler " * 3,
               "Все люди рождаются свободными и равными в своем достоинстве и правах " * 3, "人人生而自由 在尊严和权利上一律平等 " * 9,
               "xqzk vbrtw pqxj zzkv wqrt hjkx qpvz mxwq kkqz jvxw " * 5, "12 34 --", None]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("n", F.lit(1))
    rows = spark.createDataFrame([(-i, t, None, 2) for i, t in enumerate(foreign, 1)], docs.schema)
    model = language_id.fit(docs)
    assert language_id.keep_identified(rows, model).count() == 0
    worded = docs.filter(F.col("text").rlike("[A-Za-z]{3}"))
    assert language_id.keep_identified(worded, model).count() == worded.count()


def test_quality_of_held_out_documents(spark, odd_dir):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    rows = quality_model.quality_scores(spark, odd_dir).collect()
    judged = [r.predicted == quality[r.doc_id] for r in rows if r.held_out and quality.get(r.doc_id) is not None]
    assert np.mean(judged) > 0.95 and all(0 <= r.score <= 1 for r in rows)
