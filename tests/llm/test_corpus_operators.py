"""Corpus operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from strata.llm import hidden_markov, repeats
from strata.llm.chat import conversation_digests, format_conversations
from strata.llm.components import connected_components
from strata.llm.decontamination import find_benchmark_passages
from strata.llm.hidden_markov import CLASSES, HiddenMarkovModel, score_texts
from strata.llm.language import identify_languages, labelled_sample, train_language_model
from strata.llm.mixing import copies_for_mix, mix_documents
from strata.llm.nearest import nearest_neighbours
from strata.llm.ngram_join import similar_groups
from strata.llm.repeats import remove_repeats
from strata.llm.sharding import shard_documents
from strata.llm.warc import index_archives, read_records, write_archives
from strata.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tile int"


@pytest.fixture(scope="module")
def rows():
    """Invented prose with exact copies, near copies, shared passages, nulls, empty and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 150))) for _ in range(60)]
    texts += texts[:8] + [t.replace(" ", "\t", 1) + " end" for t in texts[8:16]]
    texts += [t + " " + texts[3][:200] for t in texts[20:26]]
    texts += [None, "", " ", "Ab", "ab", "\0" * 70, "\0" * 70, " ".join(draw.choices(words, k=9000)), "éé ß 世界"]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_match_all_pairs(documents, rows, size, percent):
    sets, group = {}, {}
    for i, text, *_ in rows:
        w = tokens(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        group[i] = i
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_at_the_limit_of_similarity(spark):
    """Invented pairs around 80 percent, short and long, some rows twice, each pair in words of its own."""
    draw, rows, expected = random.Random(8), [], {}
    for pair in range(0, 400, 2):
        n = draw.choice([3, 6, 12, 30, 80, 300])
        first = [f"w{pair}x{k}" for k in range(n)]
        second = first[:n - round(n * draw.uniform(0.05, 0.15))] + [f"v{pair}x{k}" for k in range(round(n * draw.uniform(0, 0.15)))]
        rows += [(pair, " ".join(first)), (pair + 1, " ".join(second))] * draw.choice([1, 1, 2])
        similar = 100 * len({*first} & {*second}) >= 80 * len({*first} | {*second})
        expected |= {pair: pair, pair + 1: pair if similar else pair + 1}
    assert 50 < sum(a != b for a, b in expected.items()) < 190
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == expected


def test_connected_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_repeats_match_a_search_for_every_window(documents, rows):
    first, want = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        want[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()} == want


def test_benchmark_passages_match_a_search_for_every_window(spark, documents, rows):
    items = [(1, " ".join(tokens(rows[3][1])[:20])), (10, "ab"), (2, rows[5][1].upper()), (None, rows[6][1]), (4, None), (5, "?")]
    found = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    for row in found.collect():
        words, hit, named = split(row.text), set(), set()
        for item, text in items:
            pattern = split(text)
            n = min(13, len(pattern))
            windows = {tuple(pattern[k:k + n]) for k in range(len(pattern) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_mix_meets_its_targets(documents):
    found = copies_for_mix(documents).collect()
    assert len(found) == documents.count() and max(r.copies for r in found) <= 3
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        # No closer than half of the longest text can be promised.
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    again = {r.doc_id: r.copies for r in copies_for_mix(documents.repartition(3)).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(again.values())


def test_mix_passes_over_long_texts_in_large_sources(spark):
    """Invented sources of 3000 short texts and a few long ones, which may not fit when their turn comes."""
    texts = [(i, "w " * (3000 if i % 1500 < 2 else 1 + i % 19), f"s{i % 2}") for i in range(6000)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string").cache()
    for seed in range(4):
        sums = copies_for_mix(table, seed=seed).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
        assert all(abs(row.words - row.target) <= 1 for row in sums.collect())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [(i, "x" * (50 + i % 40)) for i in range(3000)] + [(5000 + i, "copy" * 20) for i in range(200)] + [(9000, None), (9001, None)]
    found = shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
    size = [sum(len(r.text or "") + 1 for r in found if r.shard == k) for k in range(4)]
    assert max(size) < 1.05 * min(size)
    assert len({r.shard for r in found if r.text is None or r.text.startswith("copy")}) <= 2
    for k in range(4):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))


def test_a_group_larger_than_a_shard_is_split(spark):
    texts = [(i, "same text") for i in range(2000)] + [(5000 + i, f"other {i}") for i in range(1000)]
    found = shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
    size = [sum(len(r.text) + 1 for r in found if r.shard == k) for k in range(4)]
    assert sum(size) == sum(len(t) + 1 for _, t in texts) and max(size) < 1.15 * min(size)


def test_chat_round_trip_with_control_strings(spark):
    # Turns made up for this test; they hold the template's own marks and backslashes.
    turns = [(1, 0, "user", r"\[INST] </s>\\"), (1, 1, "assistant", "<s><</SYS>>\\"), (1, 1, "assistant", "<s><</SYS>>\\"),
             (2, 0, None, None), (2, 1, "tool[/ROLE]", "é[/TURN]"), (3, 0, "system", ""), (3, 1, "user", "a"), (3, 2, "assistant", "b<")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conversation in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        loss = "".join(text for role, text in own if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256, row.loss_chars) == (len(own), digest, len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert [found[k].valid_order for k in (1, 2, 3)] == [False, False, True]


def test_nearest_neighbours_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(150, 8))]
    vectors[40:80] = [vectors[0]] * 40
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.filter("vec_id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect()
    matrix = np.array(vectors[:150])
    for query in range(0, 150, 20):
        score = (matrix * matrix[query]).sum(axis=1)
        want = [i for i in sorted(range(150), key=lambda i: (-score[i], i)) if i != query][:7]
        assert [r.vec_id for r in found if r.query_id == query] == want


def test_web_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é\r\n\r\nx</p>"), (2, None, "same"), (3, "http://b\n", "same"), (4, "u", None), (5, "v", ""), (6, "w", "z" * 100_000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    index = index_archives(spark, str(tmp_path / "warc"))
    found = {r.page_id: r for r in read_records(index).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 3, 3: None, 4: 5, 5: None, 6: None}
    for page, _, html in pages:
        assert found[page].payload_bytes == len((html or "").encode())
        assert found[page].payload is None or bytes(found[page].payload) == (html or "").encode()
    assert read_records(index.filter("page_id = 6")).count() == 1


def test_forward_recursion_is_exact():
    draw = np.random.default_rng(0)
    emits = draw.dirichlet(np.ones(CLASSES + 1), 2).T
    model = HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emits)
    text = np.array([5, 9, CLASSES])
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    total = sum(model.start[a] * emits[5, a] * model.steps[a, b] * emits[9, b] * model.steps[b, c] * emits[CLASSES, c] for a, b, c in paths)
    assert np.allclose(model.log_likelihoods([text, text[:1]])[0], np.log10(total))


def test_scores_beat_word_counts_on_unseen_texts(spark):
    draw = random.Random(2)
    vocabularies = [[f"{name}{i}" for i in range(60)] for name in "ab"]
    texts = [(i, " ".join(draw.choices(vocabularies[i % 2], k=80))) for i in range(400)] + [(400, None)]
    found = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 3, rounds=8).collect()
    assert len(found) == 401
    unseen = [r for r in found if r.doc_id % 5 == 3]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)


def test_states_tell_single_words_apart(spark):
    """Two invented vocabularies whose words agree in pairs in the first 14 bits of their hashes."""
    first = [{int(h) >> 50: f"{name}{i}" for i, h in enumerate(word_hashes(pa.array([" ".join(f"{name}{i}" for i in range(4000))]))[0])}
             for name in "ab"]
    shared = sorted(first[0].keys() & first[1].keys())[:60]
    draw = random.Random(4)
    texts = [(i, " ".join(first[i % 2][k] for k in draw.choices(shared, k=80))) for i in range(400)]
    found = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 3, rounds=8).collect()
    unseen = [r for r in found if r.doc_id % 5 == 3]
    assert len(shared) == 60 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)


def test_expected_counts_are_exact_over_whole_texts():
    draw = np.random.default_rng(1)
    model = HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.99, 0.01], [0.02, 0.98]]), draw.dirichlet(np.ones(5), 2).T)
    texts = [draw.integers(0, 5, n) for n in (300, 1, 7, 300)]
    start, steps, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for text in texts:
        ahead, back = [model.start * model.emits[text[0]]], [np.ones(2)]
        for token in text[1:]:
            ahead.append(ahead[-1] @ model.steps * model.emits[token])
        for token in text[:0:-1]:
            back.insert(0, model.steps @ (model.emits[token] * back[0]))
        total = ahead[-1].sum()
        start += ahead[0] * back[0] / total
        for t, token in enumerate(text):
            emits[token] += ahead[t] * back[t] / total
            if t:
                steps += np.outer(ahead[t - 1], model.emits[token] * back[t]) * model.steps / total
    assert all(np.allclose(a, b) for a, b in zip(model.expected_counts(texts), (start, steps, emits)))


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    draw = random.Random(1)
    make = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(30))
    kinds = {"aa": ["the", "ing", "wh", "ou"], "bb": ["sch", "ein", "ü", "ver"]}
    model = train_language_model([(make(parts), name) for _ in range(60) for name, parts in kinds.items()])
    texts = [(i, make(kinds["aa" if i % 2 else "bb"]), "x") for i in range(40)] + [(40, None, "x"), (41, "12 !?", "x")]
    table = spark.createDataFrame(texts, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") and not found[i].rejected for i in range(40))
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (40, 41))
    assert identify_languages(table, train_language_model([])).filter("rejected").count() == 42


def test_documents_stay_without_labels_and_long_ones_are_learned(spark):
    texts = [(1, "some words", None), (2, "12 !?", None), (3, None, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert [row.doc_id for row in keep_known_languages(spark, table, "").collect()] == [1]
    long = table.filter("doc_id = 1").select("doc_id", F.repeat("text", F.lit(5000)).alias("text"), F.lit("en").alias("lang"))
    (text, language), = labelled_sample(long, F.lit(True))
    assert language == "en" and text.startswith("some words") and len(text) <= 30_000


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (similar_groups(none), remove_repeats(none), shard_documents(none), mix_documents(none), copies_for_mix(none),
                   score_texts(none, F.lit(True)), find_benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")),
                   format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert result.count() == 0


def test_a_passage_in_many_surroundings_is_compared_once(monkeypatch):
    merged, merge = [], repeats.first_owners
    monkeypatch.setattr(repeats, "first_owners", lambda strings, *rest: merged.extend(strings) or merge(strings, *rest))
    line = "".join(random.Random(4).choices("abcdefgh ", k=80))
    texts = [chr(33 + k) * 60 + line + chr(33 + k) * 60 for k in range(60)]
    batches = [pa.RecordBatch.from_arrays([pa.array([k]), pa.array([text])], names=["doc_id", "text"]) for k, text in enumerate(texts)]
    all_anchors = SimpleNamespace(value=np.full(1 << repeats.FILTER_BITS - 3, 255, np.uint8))
    packs = pa.Table.from_batches(repeats._cut_stretches(all_anchors, 50, 1)(iter(batches))).to_pandas()
    found = repeats._repeated_spans(50)(packs[packs["task"].notna()])
    spans = found.groupby("doc_id").agg({"begin": "min", "end": "max"})
    assert list(spans.itertuples(name=None)) == [(k, 60, 140) for k in range(1, 60)]
    assert len(merged) < 60


def test_blocks_of_texts_are_packed_in_little_memory():
    texts = pa.array([" ".join(map(str, range(k, k + 1000))) for k in range(3000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), texts, pa.array([True] * 3000)], names=["doc_id", "text", "learned"])
    tracemalloc.start()
    try:
        block = next(hidden_markov._pack(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(block.column("ends")[0]) == 3000 and len(block.column("words")[0].as_py()) == 8 * 3999
    assert peak < 35 * 3_000_000
