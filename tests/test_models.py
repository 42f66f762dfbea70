"""Invariants of the fitted-model jobs: ALS, k-means, tree tuning and claims models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import recommend as M
from strata.operators import trees as T
from strata.plans import claims_models as CMP
from strata.plans import recommend as R
from strata.plans import trees as TP
from strata.plans.ratings import folded_ratings, load_clean_ratings
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folded(spark):
    return folded_ratings(load_clean_ratings(spark, sf_dir("sf0.01")), 42).persist()


def test_cross_validation_invariants(spark, folded):
    rows = M.cross_validate_als(spark, folded, M.ALS_SETTINGS, 42).collect()
    assert len(rows) == 9
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    stddev = folded.agg(F.stddev_pop("rating")).first()[0]
    for r in rows:
        assert r.scored + r.dropped == sizes[r.fold]
        assert r.mae <= r.rmse
        assert r.rmse < stddev * 1.2
    summary = M.cv_summary(spark.createDataFrame(rows)).collect()
    assert len(summary) == 6
    for s in summary:
        assert s["count"] == 3 and s["min"] <= s["mean"] <= s["max"]


def test_cross_validation_resumes_from_recorded_fits(spark, folded):
    first = M.cross_validate_als(spark, folded, [(5, 5, 0.1)], 42, folds=(0,)).collect()[0].asDict()
    calls = []
    done = {(5, 5, 0.1, 0): first}
    rows = M.cross_validate_als(spark, folded, [(5, 5, 0.1)], 42, folds=(0, 1), done=done,
                                on_result=calls.append).collect()
    assert len(rows) == 2 and [c["fold"] for c in calls] == [1]


def test_prediction_is_factor_dot_product(spark, folded):
    train, test = folded.filter("fold != 0"), folded.filter("fold = 0")
    model = M.fit_als(train, 10, 10, 0.1, 42)
    preds = {(r.userId, r.movieId): r.prediction for r in M.predict_pairs(model, test).collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for (u, m), p in list(preds.items())[:200]:
        assert math.isclose(p, float(users[u] @ items[m]), rel_tol=1e-4, abs_tol=1e-4)
    # pairs with an unseen user or movie are dropped
    seen_u, seen_m = set(users), set(items)
    expected = sum(1 for r in test.collect() if r.userId in seen_u and r.movieId in seen_m)
    assert len(preds) == expected


def test_factors_and_clusters(spark):
    d = sf_dir("sf0.01")
    factors = R.als_item_factors(spark, d).collect()
    movies = {r.movieId for r in load_clean_ratings(spark, d).select("movieId").distinct().collect()}
    assert {r.movieId for r in factors} == movies and len(factors) == len(movies)
    assert all(len(r.features) == 10 and all(math.isfinite(x) for x in r.features) for r in factors)
    fac = spark.createDataFrame(factors)
    members = M.cluster_items(fac, 25, 42).collect()
    assert len(members) == len(movies) and len({m.cluster for m in members}) <= 25
    vec = {r.movieId: np.array(r.features) for r in factors}
    centres = {}
    for m in members:
        centres.setdefault(m.cluster, []).append(vec[m.movieId])
    centres = {c: np.mean(v, axis=0) for c, v in centres.items()}
    for m in members:
        dist = {c: float(np.sum((vec[m.movieId] - x) ** 2)) for c, x in centres.items()}
        assert dist[m.cluster] <= min(dist.values()) + 1e-3


def test_recommendations(spark):
    d = sf_dir("sf0.01")
    recs = R.recommend_movies_per_user(spark, d).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.userId, []).append(r)
    users = {r.userId for r in load_clean_ratings(spark, d).select("userId").distinct().collect()}
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rec_rank)
        assert [r.rec_rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10
        assert len({r.movieId for r in rows}) == len(rows)
        assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]))


def test_cluster_tag_profile(spark):
    rows = R.cluster_tag_profile(spark, sf_dir("sf0.01")).collect()
    for f in (0, 1, 2):
        assert len([r for r in rows if r.fold == f]) <= 27
    for r in rows:
        assert r.items <= r.size and r.relevance <= r.items and 1 <= r.tag_rank <= 3 and 1 <= r.cluster_rank <= 3


def test_boosted_prefix_equals_shorter_fit(spark):
    from strata.sources.tables import COLLISION_FEATURES
    clean = TP._split(spark.read.parquet(f"{sf_dir('sf0.01')}/collisions.parquet"), 20)
    data = T.assemble(clean, COLLISION_FEATURES).select("features", "label").persist()
    long = T.boosted({"max_iter": 6, "step_size": 0.3, "max_depth": 3}, 42).fit(data)
    short = T.boosted({"max_iter": 3, "step_size": 0.3, "max_depth": 3}, 42).fit(data)
    got = T.boosted_prefix_scores(long, data, [3]).select("margin_3")
    scored = short.transform(data)
    want = scored.select(T.positive_score(scored).alias("m"))
    a = [r[0] for r in got.collect()]
    b = [r[0] for r in want.collect()]
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def test_small_grid_search(spark):
    from strata.operators.events import EVENT_COLUMNS
    sample = TP._split(spark.read.parquet(f"{sf_dir('sf0.01')}/collisions.parquet"), 20)
    grid = {"max_depth": [2, 3], "num_trees": [3], "max_bins": [16]}
    seen = []
    rows = T.grid_search(spark, sample, EVENT_COLUMNS[1:], EVENT_COLUMNS + ["copy"], grid, T.forest, 42,
                         on_result=lambda p, a: seen.append(p))
    assert len(rows) == 2 and len(seen) == 2
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in rows)
    assert all(0.5 < r["mean_auc"] <= 1 for r in rows)


def test_full_data_models(spark):
    d = sf_dir("sf0.01")
    metrics, importances, _ = TP.train_full(spark, spark.read.parquet(f"{d}/collisions.parquet"))
    m = metrics.collect()
    assert len(m) == 2 and m[0].train_rows == m[1].train_rows
    assert all(r.test_auc > 0.6 for r in m)
    imp = importances.collect()
    assert len(imp) == 6
    for model in ("random_forest", "boosted_trees"):
        rows = sorted([r for r in imp if r.model == model], key=lambda r: r.rank)
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
        assert all(0 <= r.importance <= 1 and r.feature == f"_c{r.position}" for r in rows)


def test_claims_models(spark):
    d = sf_dir("sf0.01")
    scored = CMP.claims_two_stage_scoring(spark, d).collect()
    assert all(r.predicted_amount == 0 for r in scored if not r.has_claim)
    linear = CMP.claims_linear_scoring(spark, d)
    assert linear.count() == len(scored)
    table = {(r.model, r.population): r for r in CMP.claims_model_comparison(spark, d).collect()}
    assert table[("linear", "all")].rows == table[("two_stage", "all")].rows == len(scored)
    assert table[("two_stage", "predicted_positive")].rows <= len(scored)
    for r in table.values():
        if r.rows:
            assert r.mae ** 2 <= r.mse + 1e-9
    errors = {("linear", "all"): [r.prediction - r.Claim_Amount for r in linear.collect()],
              ("two_stage", "all"): [r.predicted_amount - r.Claim_Amount for r in scored],
              ("two_stage", "predicted_positive"): [r.predicted_amount - r.Claim_Amount for r in scored if r.has_claim]}
    for population, found in errors.items():
        if found:
            assert table[population].mae == pytest.approx(sum(map(abs, found)) / len(found))
            assert table[population].mse == pytest.approx(sum(e * e for e in found) / len(found))
    rep = CMP.claims_claim_classifier_report(spark, d).first()
    assert rep.true_pos + rep.false_pos + rep.true_neg + rep.false_neg == len(scored)
    assert rep.true_pos + rep.false_pos == table[("two_stage", "predicted_positive")].rows


def test_predictions_ignore_test_amounts(spark):
    from strata.operators import claim_models as CM
    from strata.operators.claims import complete_claims, split_claims
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/claims.parquet")
    split = split_claims(complete_claims(raw), 40)
    _, train, test = CM.prepare_train_test(split)
    model = CM.fit_linear(train)
    a = {r.Row_ID: r.prediction for r in CM.linear_scores(model, test).collect()}
    b = {r.Row_ID: r.prediction for r in CM.linear_scores(model, test.withColumn("Claim_Amount", F.lit(1e6))).collect()}
    assert a == b


def test_severity_fails_clearly_without_positive_amounts(spark):
    from strata.operators import claim_models as CM
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]), 0.0)], ["features", "Claim_Amount"])
    with pytest.raises(ValueError, match="no training claim"):
        CM.fit_severity(df)


def test_cv_summary_golden(spark):
    # Fold metrics of one recorded three-fold run of setting (10, 10, 0.1) and their printed summary.
    rows = [(10, 10, 0.1, 0, 0.8040636623213441, 0.6193397323517636, 1, 0),
            (10, 10, 0.1, 1, 0.804193470137412, 0.619473004914563, 1, 0),
            (10, 10, 0.1, 2, 0.804942914660758, 0.6202648514908777, 1, 0)]
    got = {r.metric: r for r in M.cv_summary(spark.createDataFrame(rows, M.CV_SCHEMA)).collect()}
    assert got["rmse"]["count"] == 3 and got["mae"]["count"] == 3
    assert math.isclose(got["rmse"]["mean"], 0.8044000157065048, rel_tol=1e-12)
    assert math.isclose(got["rmse"]["stddev"], 4.746229800326454e-4, rel_tol=1e-9)
    assert math.isclose(got["mae"]["mean"], 0.6196925295857348, rel_tol=1e-12)
    assert math.isclose(got["mae"]["stddev"], 5.001046553758351e-4, rel_tol=1e-9)
    assert got["rmse"]["min"] == 0.8040636623213441 and got["rmse"]["max"] == 0.804942914660758


def test_cv_summary_single_fold_has_null_stddev(spark):
    rows = [(5, 5, 0.1, 0, 0.9, 0.7, 1, 0)]
    got = M.cv_summary(spark.createDataFrame(rows, M.CV_SCHEMA)).collect()
    assert all(r["stddev"] is None and r["count"] == 1 for r in got)


def test_cross_validation_job_resumes(spark, tmp_path):
    d = sf_dir("sf0.001")
    out = str(tmp_path / "cv")
    assert R.run_als_cross_validation(spark, f"{d}/ratings.parquet", out, seed=3)["fits_run"] == 9
    first = {(r["rank"], r.fold): r.rmse for r in spark.read.parquet(f"{out}/fold_metrics").collect()}
    assert len(first) == 9
    # A second run finds every fit recorded and refits nothing: the metrics stay identical.
    assert R.run_als_cross_validation(spark, f"{d}/ratings.parquet", out, seed=3)["fits_run"] == 0
    again = {(r["rank"], r.fold): r.rmse for r in spark.read.parquet(f"{out}/fold_metrics").collect()}
    assert again == first
    assert len(spark.read.parquet(f"{out}/summary").collect()) == 6


def test_weighted_classifier_finds_more_claims(spark):
    d = sf_dir("sf0.1")
    plain = CMP.claims_claim_classifier_report(spark, d).first()
    weighted = CMP.claims_weighted_classifier_report(spark, d).first()
    total = lambda r: r.true_pos + r.false_pos + r.true_neg + r.false_neg
    assert total(plain) == total(weighted)
    assert weighted.true_pos + weighted.false_pos >= plain.true_pos + plain.false_pos
    assert weighted.true_pos >= plain.true_pos


def test_full_data_fits_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/collisions.parquet")
    first, _, _ = TP.train_full(spark, raw)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        second, _, _ = TP.train_full(spark, raw.repartition(3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    a = {r.model: (r.test_auc, r.accuracy) for r in first.collect()}
    b = {r.model: (r.test_auc, r.accuracy) for r in second.collect()}
    assert a == b


def test_tuning_job_resumes_from_recorded_grid_points(spark, tmp_path):
    path = f"{sf_dir('sf0.01')}/collisions.parquet"
    out = str(tmp_path / "tuning")
    first = TP.run_tree_model_tuning(spark, path, out)
    assert first["points_fitted"] == 54
    report = {r.model: r for r in spark.read.parquet(first["tuning_report"]).collect()}
    again = TP.run_tree_model_tuning(spark, path, out)
    assert again["points_fitted"] == 0
    rerun = {r.model: r for r in spark.read.parquet(again["tuning_report"]).collect()}
    assert set(report) == {"random_forest", "boosted_trees"}
    for model in report:
        assert report[model].cv_auc == rerun[model].cv_auc
        assert report[model].test_auc == rerun[model].test_auc


def test_clusters_do_not_depend_on_partitioning(spark):
    factors = R.als_item_factors(spark, sf_dir("sf0.01")).persist()
    a = {r.movieId: r.cluster for r in M.cluster_items(factors, 25, 42).collect()}
    b = {r.movieId: r.cluster for r in M.cluster_items(factors.repartition(7), 25, 42).collect()}
    factors.unpersist()
    assert a == b
