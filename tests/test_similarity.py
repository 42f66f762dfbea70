"""Blockwise comparison of all pairs against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from strata.operators import factor_scores, recommend, similarity


def test_profiles_are_not_sent_more_often_as_items_grow():
    assert [similarity.tile_count(n) for n in (0, 600, 6_000, 60_000, 360_000)] == [1, 2, 12, 12, 12]


@pytest.mark.parametrize("tile, at_once", [(2048, 2048), (7, 2048), (2048, 9), (15, 4)])
def test_most_similar_matches_all_pairs(spark, monkeypatch, tile, at_once):
    monkeypatch.setattr(similarity, "ITEMS_PER_TILE", tile)
    monkeypatch.setattr(similarity, "ITEMS_AT_ONCE", at_once)
    draw, profiles = random.Random(2), defaultdict(dict)
    for item in range(40):
        for feature in draw.sample(range(12), draw.randint(1, 6)):
            profiles[item][feature] = draw.choice([0.0, 0.25, 0.5, 1.0, -0.5])
    profiles[50] = {k: v / 2 for k, v in profiles[3].items()}
    profiles[51] = {4: 0.0}
    rows = [(item, feature, value) for item, profile in profiles.items() for feature, value in profile.items()]
    found = similarity.most_similar(spark.createDataFrame(rows, "item long, feature long, value double").repartition(5), 6).collect()
    vectors = {i: np.array([p.get(f, 0.0) for f in range(12)]) for i, p in profiles.items() if any(p.values())}
    expected = []
    for a, x in vectors.items():
        near = sorted((-round(float(x @ y / np.sqrt((x @ x) * (y @ y))), 6), b) for b, y in vectors.items() if b != a)
        expected += [(a, rank, b, -minus + 0.0) for rank, (minus, b) in enumerate(near[:6], 1)]
    assert [tuple(row) for row in sorted(found)] == sorted(expected)


@pytest.fixture(scope="module")
def factors(spark):
    """Small whole numbers, so that many scores are equal."""
    draw = random.Random(6)
    users = [(u, [float(draw.randint(-1, 2)) for _ in range(3)]) for u in range(60)]
    items = [(i * 3, [float(draw.randint(-1, 2)) for _ in range(3)]) for i in range(50)]
    schema = "{} long, features array<float>"
    return users, items, spark.createDataFrame(users, schema.format("user")), spark.createDataFrame(items, schema.format("item"))


def ranking(features, items):
    return [item for _, item in sorted((-sum(a * b for a, b in zip(features, other)), item) for item, other in items)]


@pytest.mark.parametrize("tile", [1 << 17, 9])
def test_top_items_keep_ties_in_order(factors, monkeypatch, tile):
    monkeypatch.setattr(factor_scores, "ITEMS_PER_TILE", tile)
    users, items, user_table, item_table = factors
    found = defaultdict(list)
    for row in sorted(factor_scores.top_items(user_table, item_table, 8).collect()):
        found[row.user].append(row.item)
    assert found == {user: ranking(features, items)[:8] for user, features in users}


@pytest.mark.parametrize("tile", [1 << 17, 9])
def test_positions_match_whole_rankings(spark, factors, monkeypatch, tile):
    monkeypatch.setattr(factor_scores, "ITEMS_PER_TILE", tile)
    users, items, _, item_table = factors
    draw, by_id, rows, expected = random.Random(7), dict(items), [], {}
    for user, features in users:
        wanted, *known = draw.sample(sorted(by_id), draw.choice([1, 2, 20]))
        rows.append((user, features, wanted, by_id[wanted], known + [10**9]))
        expected[user] = [i for i in ranking(features, items) if i not in known].index(wanted)
    table = spark.createDataFrame(rows, "user long, features array<float>, wanted long, wanted_features array<float>, known array<long>")
    assert {row.user: row.better for row in factor_scores.count_better(table, item_table).collect()} == expected


def test_most_rated_ranking_is_exact(spark):
    """Invented ratings with ties in time and in popularity, a movie seen only as held out, and users with one rating."""
    draw = random.Random(11)
    rows = {(u, m): (u, m, 1.0, draw.randint(1, 9)) for u in range(80) for m in
            {int(draw.paretovariate(0.7)) % 40 for _ in range(draw.randint(1, 25))}}
    rows[80, 999] = (80, 999, 5.0, 10)
    rows[80, 1] = (80, 1, 5.0, 1)
    clean = spark.createDataFrame(list(rows.values()), "userId long, movieId long, rating double, timestamp long")
    train, held = recommend.hold_out_last(clean)
    seen = defaultdict(list)
    for user, movie, _, time in rows.values():
        seen[user].append((time, movie))
    last = {user: max(all_)[1] for user, all_ in seen.items() if len(all_) > 1}
    assert {row.userId: row.movieId for row in held.collect()} == last
    counts = defaultdict(int)
    for user, movie, *_ in rows.values():
        counts[movie] += last.get(user) != movie
    order = [movie for minus, movie in sorted((-n, movie) for movie, n in counts.items() if n)]
    gains = []
    for user, wanted in last.items():
        left = [m for m in order if m not in {movie for _, movie in seen[user]} - {wanted}][:10]
        gains.append(1 / (left.index(wanted) + 1) if wanted in left else 0.0)
    report = {row.ranking: row for row in recommend.ranking_report(train, held, recommend.fit_als(train, 2, 2, 0.1, 1)).collect()}
    exact = report["most_rated"]
    assert (exact.users, exact.hits) == (len(last), sum(g > 0 for g in gains)) and exact.hits > 10
    assert exact.mrr == pytest.approx(sum(gains) / len(gains)) and exact.hit_rate == exact.hits / exact.users
    assert report["als"].users == exact.users and report["als"].hit_rate / 10 <= report["als"].mrr <= report["als"].hit_rate


def test_a_report_without_held_out_ratings_has_null_rates(spark):
    clean = spark.createDataFrame([(1, 5, 3.0, 1), (2, 5, 4.0, 1)], "userId long, movieId long, rating double, timestamp long")
    train, held = recommend.hold_out_last(clean)
    rows = recommend.ranking_report(train, held, recommend.fit_als(train, 2, 1, 0.1, 1)).collect()
    assert [tuple(row)[1:] for row in rows] == [(0, 0, None, None)] * 2


def test_cluster_agreement_matches_listed_pairs(spark):
    draw = random.Random(3)
    first = {m: draw.randrange(4) for m in range(60)}
    second = {m: draw.randrange(3) for m in range(20, 80)}

    def table(clusters, shift=0):
        return spark.createDataFrame([(m, c + shift) for m, c in clusters.items()], "movieId long, cluster int")

    both = sorted(first.keys() & second.keys())
    pairs = [(first[a] == first[b], second[a] == second[b]) for a in both for b in both if a < b]
    shared, kept = sum(x for x, _ in pairs), sum(x and y for x, y in pairs)
    row = recommend.cluster_agreement(table(first), table(second, 9)).first()
    assert tuple(row) == (40, shared, kept, kept / shared, sum(y for _, y in pairs) / len(pairs))
    assert recommend.cluster_agreement(table(first), table(first, 5)).first().agreement == 1
    assert tuple(recommend.cluster_agreement(table({1: 1}), table({2: 1})).first()) == (0, 0, 0, None, None)


def test_blocks_follow_the_number_of_ratings():
    assert [recommend.als_blocks(n) for n in (0, 10**6, 5 * 10**7)] == [10, 10, 50]
