"""Ratings and tag-genome jobs against SQL, plus validation edge cases."""

from __future__ import annotations

import pytest

from strata.operators import ratings as R
from strata.plans import genome as G
from strata.plans import ratings as P
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = [
    (P.ratings_ingest, P.RATINGS_INGEST_SQL),
    (P.ratings_validation_report, P.RATINGS_VALIDATION_REPORT_SQL),
    (P.movie_rating_stats, P.MOVIE_RATING_STATS_SQL),
    (P.most_rated_movies, P.MOST_RATED_MOVIES_SQL),
    (P.movie_mean_baseline_error, P.MOVIE_MEAN_BASELINE_ERROR_SQL),
    (G.tag_genome_ingest, G.TAG_GENOME_INGEST_SQL),
    (G.top_tags_per_movie, G.TOP_TAGS_PER_MOVIE_SQL),
    (G.popular_movie_tag_profile, G.POPULAR_MOVIE_TAG_PROFILE_SQL),
    (G.movies_missing_tag_scores, G.MOVIES_MISSING_TAG_SCORES_SQL),
    (G.similar_movies, G.SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same_rows(query(spark, d).collect(), duck_rows(sql, d))


def test_latest_rating_wins(spark):
    rows = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 2.0, 200), (1, 10, 5.0, 300),
            (1, 10, 5.5, 400), (1, 10, None, 500), (0, 10, 4.0, 900), (2, 10, 1.0, 5), (2, 10, 1.0, 5)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    got = sorted(tuple(r) for r in R.clean_ratings(df).collect())
    assert got == [(1, 10, 5.0, 300), (2, 10, 1.0, 5)]
    report = {r.reason: r.rows for r in R.validation_report(df).collect()}
    assert report == {"bad_id": 1, "null_timestamp": 0, "null_rating": 1, "bad_rating": 1,
                      "superseded": 4, "kept": 2}


def test_equal_timestamps_keep_higher_rating(spark):
    df = spark.createDataFrame([(1, 1, 2.0, 7), (1, 1, 4.5, 7)], "userId long, movieId long, rating double, timestamp long")
    assert [tuple(r) for r in R.clean_ratings(df).collect()] == [(1, 1, 4.5, 7)]


def test_baseline_error_empty(spark):
    df = spark.createDataFrame([], "userId long, movieId long, rating double, timestamp long")
    r = R.movie_mean_baseline_error(df).collect()[0]
    assert r.rows == 0 and r.rmse is None and r.mae is None


def test_fold_assignment_is_partition_independent(spark):
    d = sf_dir("sf0.01")
    a = P.ratings_fold_assignment(spark, d, seed=7)
    b = P.ratings_fold_assignment(spark, d, seed=7).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.fold: r["count"] for r in a.groupBy("fold").count().collect()}
    total = sum(counts.values())
    assert set(counts) <= {0, 1, 2} and total == P.ratings_ingest(spark, d).count()


def test_fold_shares_on_large_input(spark):
    from pyspark.sql import functions as F
    from strata.operators.splits import assign_folds
    df = spark.range(200000).select((F.col("id") % 1000).alias("userId"), (F.col("id") / 1000).cast("long").alias("movieId"))
    shares = {r.fold: r["count"] / 200000 for r in assign_folds(df, ["userId", "movieId"], 3).groupBy("fold").count().collect()}
    for f, p in [(0, 0.33), (1, 0.33), (2, 0.34)]:
        assert abs(shares[f] - p) < 0.01


def test_ingest_job(spark, tmp_path):
    d = sf_dir("odd")
    counts = P.run_ratings_ingest(spark, f"{d}/ratings.parquet", str(tmp_path / "r"))
    assert counts["kept"] == len(duck_rows(P.RATINGS_INGEST_SQL, d))
    assert counts["kept"] + counts["quarantined"] <= counts["read"]
    counts = G.run_tag_genome_ingest(spark, f"{d}/tag_scores.parquet", f"{d}/tags.parquet", str(tmp_path / "g"))
    assert counts["kept"] == len(duck_rows(G.TAG_GENOME_INGEST_SQL, d))
