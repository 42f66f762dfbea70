"""Ranked search against scores summed document by document; all rows are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import ranked_search
from strata.llm.ranked_search import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, queries, k):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    total, words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, asked in wanted.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in asked if t in c)
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -negative) for rank, (negative, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(9)
    words = ["".join(draw.choices("abcDEé1", k=draw.randint(1, 4))) for _ in range(200)]
    texts = [draw.choice([" ", "-", "\t"]).join(draw.choices(words, k=draw.choice([1, 5, 5, 40, 300]))) for _ in range(300)]
    texts += texts[:40] + [None, "", "--", " ".join(draw.choices(words, k=20000)), "only here"]
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("cell, query_bytes", [(2_000_000, 4 << 20), (500, 100)])
def test_search_matches_all_scores(spark, documents, monkeypatch, cell, query_bytes):
    monkeypatch.setattr(ranked_search, "POSTINGS_PER_CELL", cell)
    monkeypatch.setattr(ranked_search, "PASS_BYTES", query_bytes)
    queries = [(1, documents[3][1]), (2, "ONLY there"), (3, None), (4, "..."), (5, documents[7][1]), (5, "only"), (None, documents[9][1])]
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in documents], "doc_id long, text string, n int, score int").repartition(4)
    found = [tuple(row) for row in search(table, spark.createDataFrame(queries, "item_id long, text string"), 7).collect()]
    assert Counter(found) == Counter(expected(documents, queries, 7))


def test_empty_tables_find_nothing(spark, documents):
    table, empty = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert search(empty, table.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert search(table, empty.withColumnRenamed("doc_id", "item_id")).collect() == []
