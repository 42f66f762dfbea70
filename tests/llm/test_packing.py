"""Packed sequences against whole tokenised texts; all rows are made up here."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing

SCHEMA = "doc_id long, text string, length int, ids string"


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß世", k=draw.randint(1, 9))) for _ in range(300)]
    texts = [draw.choice(["", " ", "\n"]).join(draw.choices(words, k=draw.choice([3, 50, 900]))) for _ in range(60)]
    texts += [None, "", " ", "a  b  c", "<|endoftext|> it's", "x" * 5000, " ".join(draw.choices(words, k=30000))]
    return [(i, text, 7, "kept out") for i, text in enumerate(texts)]


def test_sequences_hold_every_token_once(spark, rows, tokenizer_dir, monkeypatch):
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = packing.pack_documents(documents, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        assert len(row.ids) == 4 * row.length and row.length > 0
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, *_ in rows:
        parts = sorted(pieces[doc_id], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in parts), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert {row.doc_tokens for row in parts} == {len(ids)}
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        lengths.append(sum(n for _, n in parts))
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 3 * 8


def test_long_texts_are_cut_without_changing_ids(rows, tokenizer_dir, monkeypatch):
    tokenizer = packing.TextTokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    whole = [tokenizer.encode(text or "").tolist() for _, text, *_ in rows]
    monkeypatch.setattr(packing, "SLICE_CHARS", 40)
    assert [tokenizer.encode(text or "").tolist() for _, text, *_ in rows] == whole


def test_costs_are_balanced():
    draw = np.random.default_rng(1)
    lengths = np.minimum(draw.lognormal(5, 1.2, 4000).astype(int) + 1, 2048)
    room = np.full(lengths.sum() // 2048, 2048)
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.balance(lengths, room, 256):
        cost[sequence] += n + n * n / (6 * 256)
    in_turn = np.add.reduceat(lengths + lengths**2 / (6 * 256), np.arange(0, 4000, 10))
    assert np.std(list(cost.values())) < np.std(in_turn) / 2
    assert len(cost) == len(room)


def test_repeated_rows_and_empty_tables(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    twice = packing.pack_documents(spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string"), path)
    assert sum(row.length for row in twice.collect()) == 6
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
