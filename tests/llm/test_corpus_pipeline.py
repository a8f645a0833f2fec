"""All stages of the corpus pipeline over documents made up for the test."""

import collections

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_what_they_should(spark, odd_dir, tmp_dir):
    corpus = spark.read.parquet(f"{odd_dir}/documents.parquet").filter("length(text) > 400 and lang is not null")
    base, other = [r.text for r in corpus.filter("length(text) < 5000").orderBy(F.xxhash64("text")).limit(400).collect() if len(r.text.split()) > 80][:2]
    made = [(900_001, base + " more", "en"), (900_002, base + "  more", "en"), (900_003, base + " more words", "en"), (900_004, other + " more", "en"),
            (900_005, None, None), (900_006, " \n", "en"), (900_007, "12 34", None),
            (900_008, "Все люди рождаются свободными и равными в своем достоинстве и правах " * 5, None)]
    columns = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(made, columns).unionByName(corpus.select("doc_id", "text", "lang")).select(
        "*", F.lit("s").alias("source"), F.lit(0).alias("n_chars"), *[F.lit(1).alias(c) for c in ("n", "row", "digest", "key", "words", "size", "version")])
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    left, docs = {}, spark.read.parquet(f"{tmp_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tmp_dir), "test-stage")
        assert name == "pack" or docs.columns == columns
        left[name] = collections.Counter(r.doc_id for r in docs.select("doc_id").collect())
    made_ids = lambda name: {i for i in left[name] if i > 900_000}
    assert made_ids("language") == {900_001, 900_002, 900_003, 900_004}
    assert made_ids("exact copies") == {900_001, 900_003, 900_004}
    assert not {900_003} & made_ids("near copies")
    assert set(left["mix"]) <= set(left["near copies"]) and set(left["pack"]) == set(left["mix"])
    assert max(left["mix"].values()) <= 2
