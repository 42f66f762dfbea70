"""Collision-event jobs against SQL, ROC-area properties, and split invariants."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.auc import exact_auc
from strata.plans import collisions as P
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = [
    (P.collisions_ingest, P.COLLISIONS_INGEST_SQL),
    (P.collisions_validation_report, P.COLLISIONS_VALIDATION_REPORT_SQL),
    (P.collisions_feature_summary, P.COLLISIONS_FEATURE_SUMMARY_SQL),
    (P.feature_auc_screen, P.FEATURE_AUC_SCREEN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same_rows(query(spark, d).collect(), duck_rows(sql, d))


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_across_many_tasks(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 40)), rng.randint(0, 1)) for g in range(3) for _ in range(400)]
    rows += [(3, 1.0, 1), (3, 1.0, 0)]      # all scores equal: 0.5
    rows += [(4, 2.0, 1), (4, 3.0, 1)]      # one class only: NULL
    df = spark.createDataFrame(rows, "g int, s double, y int").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r.g: r.auc for r in exact_auc(df, "s", "y", "g").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in range(5):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert math.isclose(got[g], want, rel_tol=1e-12)


def test_approx_screen_within_one_percent(spark):
    d = sf_dir("sf0.01")
    exact = {r.feature: r.auc for r in P.feature_auc_screen(spark, d).collect()}
    approx = P.approx_feature_auc_screen(spark, d).collect()
    assert len(approx) == 28
    for r in approx:
        assert abs(r.auc - exact[r.feature]) <= 0.01 * exact[r.feature]


def test_split_is_complete_and_partition_independent(spark):
    d = sf_dir("odd")
    a = P.collisions_train_test_split(spark, d)
    rows_a = sorted(tuple(r) for r in a.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows_b = sorted(tuple(r) for r in P.collisions_train_test_split(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows_a == rows_b
    clean = sorted(tuple(r) for r in P.collisions_ingest(spark, d).collect())
    assert sorted(r[:-1] for r in rows_a) == clean


def test_identical_events_can_split(spark):
    from strata.operators.events import split_events
    from strata.sources.tables import COLLISION_FEATURES
    row = tuple([1.0] + [0.5] * 28)
    df = spark.createDataFrame([row] * 2000, ", ".join(["label double"] + [f"{c} double" for c in COLLISION_FEATURES]))
    parts = {r.part: r["count"] for r in split_events(df, 20).groupBy("part").count().collect()}
    assert parts["train"] + parts["test"] == 2000
    assert abs(parts["train"] / 2000 - 0.7) < 0.05


def test_tuning_sample_is_inside_train(spark):
    d = sf_dir("sf0.1")
    split = P.split_clean_events(spark, d)
    train = split.filter(F.col("part") == "train")
    n = train.count()
    sample = P.collisions_tuning_sample(spark, d)
    k = sample.count()
    assert abs(k - 0.05 * n) <= 3 * math.sqrt(0.0475 * n) + 1
    assert sample.exceptAll(train.select(*sample.columns)).count() == 0


def test_copies_keep_their_values_and_are_numbered_across_tasks(spark, monkeypatch):
    from strata.operators import splits
    monkeypatch.setattr(splits, "COPIES_PER_TASK", 7)
    rows = [(0.0, "a")] * 20 + [(-0.0, "a")] * 7 + [(0.0, None)] * 8 + [(2.5, "b")]
    found = splits.number_copies(spark.createDataFrame(rows, "x double, y string").repartition(5), ["x", "y"]).collect()
    expected = [(str(x), y, i) for x, y, n in [(0.0, "a", 20), (-0.0, "a", 7), (0.0, None, 8), (2.5, "b", 1)] for i in range(1, n + 1)]
    assert sorted(map(repr, [(str(row.x), row.y, row.copy) for row in found])) == sorted(map(repr, expected))


def test_sketched_area_counts_ties_one_half(spark):
    from strata.operators.auc import sketched_feature_auc
    rows = [(1.0, 1.0, 5.0), (1.0, 2.0, 5.0), (0.0, 1.0, 5.0), (0.0, 0.0, 5.0)] * 50
    found = {row.feature: row.auc for row in sketched_feature_auc(
        spark.createDataFrame(rows, "label double, x double, y double"), ["x", "y"], "label").collect()}
    assert found["x"] == pytest.approx(0.875, abs=0.002) and found["y"] == pytest.approx(0.5)
