"""Streaming and incremental jobs: restarts, late files and re-runs give the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import weblog as W
from strata.operators.ratings import clean_ratings
from strata.plans import streams as S
from strata.plans import weblog as P
from strata.plans.ratings import RATINGS_INGEST_SQL
from strata.streaming import incremental, log_streams, ratings_upsert
from tests.conftest import assert_same_rows, duck_rows, sf_dir


@pytest.fixture(scope="module")
def log_files(spark, tmp_path_factory):
    """The sf0.01 log split into one Parquet file per source file, in table order."""
    src = spark.read.parquet(f"{sf_dir('sf0.01')}/access_log.parquet")
    root = tmp_path_factory.mktemp("logsrc")
    names = sorted(r.log_file for r in src.select("log_file").distinct().collect())
    paths = []
    for i, name in enumerate(names):
        p = root / f"part-{i:04d}"
        src.filter(F.col("log_file") == name).coalesce(1).write.parquet(str(p))
        paths.append(p)
    return src, names, paths


def _copy_files(paths, dest):
    import shutil
    dest.mkdir(parents=True, exist_ok=True)
    for p in paths:
        for f in p.glob("*.parquet"):
            shutil.copy(f, dest / f"{p.name}.parquet")


def test_slot_stream_survives_restart_and_late_files(spark, log_files, tmp_path):
    src, names, paths = log_files
    inbox = tmp_path / "inbox"
    half = len(paths) // 2
    _copy_files(paths[:half], inbox)
    q = log_streams.start_slot_counts(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "ckpt"),
                                      max_files_per_trigger=2)
    q.awaitTermination()
    _copy_files(paths[half:], inbox)          # files that arrive after a stop
    q = log_streams.start_slot_counts(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "ckpt"),
                                      max_files_per_trigger=3)
    q.awaitTermination()
    q = log_streams.start_slot_counts(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    q.awaitTermination()                       # a restart with nothing new changes nothing
    got = log_streams.slot_counts_table(spark, str(tmp_path / "sink")).collect()
    assert_same_rows(got, duck_rows(P.REQUESTS_BY_SLOT_SQL, sf_dir("sf0.01")))


def test_hourly_and_page_streams(spark, log_files, tmp_path):
    src, names, paths = log_files
    inbox = tmp_path / "inbox"
    _copy_files(paths, inbox)
    q = log_streams.start_hourly_counts(spark, str(inbox), str(tmp_path / "h"), str(tmp_path / "hc"),
                                        max_files_per_trigger=5)
    q.awaitTermination()
    hourly = log_streams.hourly_counts_table(spark, str(tmp_path / "h"))
    stamped = W.with_stamp(src).filter(F.col("day").isNotNull())
    want = stamped.groupBy("day", "hour").count().collect()
    got = hourly.collect()
    assert len(got) == len(want)
    assert sum(r.requests for r in got) == sum(r["count"] for r in want)
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in got)
    q = log_streams.start_page_counts(spark, str(inbox), str(tmp_path / "p"), str(tmp_path / "pc"),
                                      max_files_per_trigger=7)
    q.awaitTermination()
    pages = log_streams.page_counts_table(spark, str(tmp_path / "p")).collect()
    assert_same_rows(pages, duck_rows(P.HTML_PAGE_COUNTS_SQL, sf_dir("sf0.01")))


def test_stream_queries_over_table(spark):
    d = sf_dir("sf0.01")
    assert_same_rows(S.access_log_stream_slot_counts(spark, d).collect(), duck_rows(P.REQUESTS_BY_SLOT_SQL, d))
    assert_same_rows(S.access_log_stream_page_counts(spark, d).collect(), duck_rows(P.HTML_PAGE_COUNTS_SQL, d))
    hourly = S.access_log_stream_hourly_counts(spark, d)
    valid = duck_rows(P.LOG_COVERAGE_SQL, d)[0][1]
    assert hourly.agg(F.sum("requests")).first()[0] == valid


def test_incremental_ingest_exactly_once(spark, tmp_path):
    d = sf_dir("odd")
    log = spark.read.parquet(f"{d}/access_log.parquet")
    table = str(tmp_path / "t")
    files = sorted(r.log_file for r in log.select("log_file").distinct().collect())
    first = set(files[: len(files) // 3])
    # A run that stops after writing its data but before committing: never visible.
    requests, _ = W.parse_access_log(log.filter(F.col("log_file").isin(*first)))
    requests.write.partitionBy("day").parquet(f"{table}/requests/run=rstopped")
    assert incremental.ingested_requests(spark, table).count() == 0
    incremental.ingest_new_files(spark, log.filter(F.col("log_file").isin(*first)), table)
    incremental.ingest_new_files(spark, log.filter(F.col("log_file").isin(*first)), table)   # offered again
    out = incremental.ingest_new_files(spark, log, table)
    assert out["files"] == len(files) - len(first)
    assert incremental.ingest_new_files(spark, log, table)["files"] == 0
    got = incremental.ingested_requests(spark, table)
    want, _ = W.parse_access_log(log)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ratings_upsert_any_order(spark, tmp_path):
    d = sf_dir("odd")
    raw = spark.read.parquet(f"{d}/ratings.parquet")
    part = F.pmod(F.xxhash64("userId", "movieId", "timestamp"), F.lit(3))
    for i, b in enumerate([2, 0, 1, 0]):
        ratings_upsert.merge_batch(raw.filter(part == b), str(tmp_path / "t"), b)
    got = ratings_upsert.current_ratings(spark, str(tmp_path / "t")).collect()
    assert_same_rows(got, duck_rows(RATINGS_INGEST_SQL, d))


def test_ratings_stream_upsert(spark, tmp_path):
    d = sf_dir("odd")
    raw = spark.read.parquet(f"{d}/ratings.parquet")
    inbox = tmp_path / "inbox"
    part = F.pmod(F.xxhash64("userId", "movieId", "timestamp"), F.lit(3))
    for b in range(3):
        raw.filter(part == b).coalesce(1).write.parquet(str(inbox / f"b{b}"))
        for f in (inbox / f"b{b}").glob("*.parquet"):
            f.rename(inbox / f"b{b}-{f.name}")
    q = ratings_upsert.start_ratings_upsert_stream(spark, str(inbox), str(tmp_path / "t"), str(tmp_path / "ck"),
                                                   max_files_per_trigger=1)
    q.awaitTermination()
    got = ratings_upsert.current_ratings(spark, str(tmp_path / "t")).collect()
    assert_same_rows(got, duck_rows(RATINGS_INGEST_SQL, d))


def test_registered_upsert_and_ingest_queries(spark):
    d = sf_dir("sf0.01")
    assert_same_rows(S.ratings_upsert_batches(spark, d).collect(), duck_rows(RATINGS_INGEST_SQL, d))
    assert_same_rows(S.ratings_stream_upsert(spark, d).collect(), duck_rows(RATINGS_INGEST_SQL, d))
    got = S.access_log_incremental_ingest(spark, d)
    want, _ = W.parse_access_log(spark.read.parquet(f"{d}/access_log.parquet"))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_hourly_stream_matches_sql(spark):
    d = sf_dir("odd")
    assert_same_rows(S.access_log_stream_hourly_counts(spark, d).collect(), duck_rows(P.HOURLY_WINDOW_COUNTS_SQL, d))
