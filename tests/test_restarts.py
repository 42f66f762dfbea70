"""Restarts, changed inputs and extreme values: recorded work is reused only where it belongs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.logs import well_formed
from strata.operators import trees as T
from strata.operators import weblog as W
from strata.operators.auc import sketched_feature_auc
from strata.operators.ratings import clean_ratings
from strata.plans import recommend as R
from strata.plans.progress import run_identity
from strata.streaming import incremental
from tests.conftest import sf_dir


def test_timestamps_of_any_size_come_back_unchanged(spark):
    rows = [(1, 1, 3.0, 2**53 + 1), (1, 1, 4.5, 2**53 + 1), (1, 2, 0.5, 2**60), (1, 2, 5.0, -2**62), (1, 3, 2.0, -2**63)]
    got = clean_ratings(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4.5, 2**53 + 1), (1, 2, 0.5, 2**60), (1, 3, 2.0, -2**63)]


def test_cross_validation_refits_for_another_seed_or_input(spark, tmp_path):
    ratings = f"{sf_dir('sf0.001')}/ratings.parquet"
    out = str(tmp_path / "cv")
    assert R.run_als_cross_validation(spark, ratings, out, seed=3)["fits_run"] == 9
    assert R.run_als_cross_validation(spark, ratings, out, seed=4)["fits_run"] == 9
    fewer = str(tmp_path / "fewer.parquet")
    spark.read.parquet(ratings).filter("userId % 5 <> 0").write.parquet(fewer)
    assert R.run_als_cross_validation(spark, fewer, out, seed=3)["fits_run"] == 9
    assert R.run_als_cross_validation(spark, ratings, out, seed=3)["fits_run"] == 0


def test_identity_ignores_row_order(spark):
    rows = spark.range(100).withColumn("x", F.col("id") * 2)
    assert run_identity(rows, 1) == run_identity(rows.repartition(7, "x"), 1)
    assert run_identity(rows, 1) != run_identity(rows, 2)
    assert run_identity(rows, 1) != run_identity(rows.filter("id > 0"), 1)


def test_a_failed_grid_search_keeps_its_finished_points(spark):
    rows = spark.range(200).selectExpr("id", "double(id % 2) AS label", "double(id % 7 + id % 2) AS x")
    grid = {"max_depth": [2, 3], "num_trees": [2], "max_bins": [8]}
    done = {}

    def make(params, seed, label):
        if params["max_depth"] == 3:
            raise RuntimeError("stopped")
        return T.forest(params, seed, label)

    try:
        T.grid_search(spark, rows, ["x"], ["id"], grid, make, 1, on_result=lambda p, auc: done.update({tuple(p.values()): auc}),
                      parallelism=1)
    except RuntimeError:
        pass
    assert list(done) == [(2, 2, 8)]


def test_points_that_finish_after_a_failure_are_kept(spark):
    """All points run at once; one fails at once, and the others end later."""
    rows = spark.range(200).selectExpr("id", "double(id % 2) AS label", "double(id % 7 + id % 2) AS x")
    grid = {"max_depth": [2, 3, 4, 5], "num_trees": [2], "max_bins": [8]}
    done = {}

    def make(params, seed, label):
        if params["max_depth"] == 2:
            raise RuntimeError("stopped")
        return T.forest(params, seed, label)

    with pytest.raises(RuntimeError, match="stopped"):
        T.grid_search(spark, rows, ["x"], ["id"], grid, make, 1, on_result=lambda p, auc: done.update({p["max_depth"]: auc}),
                      parallelism=8)
    assert sorted(done) == [3, 4, 5]


def test_a_partly_visible_ledger_doubles_no_line(spark, tmp_path):
    log = spark.read.parquet(f"{sf_dir('odd')}/access_log.parquet")
    table = str(tmp_path / "t")
    files = sorted(r.log_file for r in log.select("log_file").distinct().collect())
    # A run wrote all files, but its ledger names only the first of them.
    requests, _ = W.parse_access_log(log)
    requests.write.partitionBy("day").parquet(f"{table}/requests/run=rhalf")
    spark.createDataFrame([(files[0],)], "log_file string").write.parquet(f"{table}/ledger/run=rhalf")
    assert incremental.ingest_new_files(spark, log, table)["files"] == len(files) - 1
    got = incremental.ingested_requests(spark, table)
    assert got.exceptAll(requests).count() == 0 and requests.exceptAll(got).count() == 0


def test_a_bracket_in_the_host_does_not_hide_the_stamp(spark):
    # A made-up line with an address in brackets.
    line = '[::1] - - [01/Oct/1996:00:00:01 -0600] "GET index.html HTTP/1.0" 200 12'
    log = spark.createDataFrame([(line, "a")], "value string, log_file string")
    assert log.select(well_formed(F.col("value"))).first()[0]
    assert W.parse_access_log(log)[0].count() == 1


def test_sketched_area_without_rows(spark):
    assert sketched_feature_auc(spark.createDataFrame([], "label double, x double"), ["x"], "label").count() == 0
