"""The stages from raw documents to shards, on invented documents with columns named like those of the operators."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from strata.llm.mixing import copies_for_mix

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, items string, n_words string, "
          "lang_pred string, rejected string, copies string")
EXTRA = ("my score", "my items", "my words", "my lang", "no", "my copies")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(12)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefg"), ("bb", "nopqrstu"))}
    texts = [(lang, " ".join(draw.choices(words[lang], k=60))) for lang in ("aa", "bb") * 60]
    texts += [texts[5], (texts[7][0], texts[7][1] + " more"), ("aa", None), ("bb", "..."), ("aa", texts[9][1])]
    rows = [(i, text, lang, f"s{i % 3}", 1, *EXTRA) for i, (lang, text) in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, texts[20][1])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_acts_and_leaves_other_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {row.doc_id for row in docs.collect()}
    gone = {"language": {122, 123}, "near copies": {120, 121, 124}, "benchmark": {20}}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        rows = docs.collect()
        assert docs.columns == columns + ["shard", "slot"] * (name == "shards")
        assert all(tuple(row)[5:11] == EXTRA for row in rows)
        if name in gone:
            ids -= gone[name]
            assert sorted(row.doc_id for row in rows) == sorted(ids)
    assert {row.doc_id for row in rows} <= ids and len({(row.shard, row.slot) for row in rows}) == len(rows) > 60


def test_stages_accept_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_texts_of_twice_the_words_are_taken_twice_as_often(spark):
    """Source s0 may give a sixth of all words, and s1, with an equal weight of words, is there to take the rest."""
    texts = [(i, "w " * (20 if i % 2 else 40), f"s{i % 8 > 3:d}", 7) for i in range(8000)]
    found = copies_for_mix(spark.createDataFrame(texts, "doc_id long, text string, source string, u int"), weights=(1, 9)).filter("source = 's0'")
    taken = {row["size"]: row.taken / row.all for row in found.groupBy("size").agg({"copies": "sum", "doc_id": "count"}).toDF("size", "taken", "all").collect()}
    assert 1.7 < taken[40] / taken[20] < 2.3
