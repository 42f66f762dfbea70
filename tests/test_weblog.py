"""Web-log reports against SQL over the same table, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import weblog as W
from strata.plans import weblog as P
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = [
    (P.log_coverage, P.LOG_COVERAGE_SQL),
    (P.requests_by_hour, P.REQUESTS_BY_HOUR_SQL),
    (P.requests_by_slot, P.REQUESTS_BY_SLOT_SQL),
    (P.slot_daily_average, P.SLOT_DAILY_AVERAGE_SQL),
    (P.slot_daily_average_by_month, P.SLOT_DAILY_AVERAGE_BY_MONTH_SQL),
    (P.daily_slot_requests, P.DAILY_SLOT_REQUESTS_SQL),
    (P.html_page_counts, P.HTML_PAGE_COUNTS_SQL),
    (P.top_html_pages, P.TOP_HTML_PAGES_SQL),
    (P.top_page_share, P.TOP_PAGE_SHARE_SQL),
    (P.top_pages_per_day, P.TOP_PAGES_PER_DAY_SQL),
    (P.top_hosts, P.TOP_HOSTS_SQL),
    (P.malformed_lines_per_file, P.MALFORMED_LINES_PER_FILE_SQL),
    (P.broken_pages_report, P.BROKEN_PAGES_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same_rows(query(spark, d).collect(), duck_rows(sql, d))


def lines(spark, values):
    return spark.createDataFrame([(v, "f1") for v in values], "value string, log_file string")


def test_slot_edges(spark):
    log = lines(spark, [
        'h - - [01/Oct/1996:03:59:59 -0400] "GET /a.html HTTP/1.0" 200 1',
        'h - - [01/Oct/1996:04:00:00 -0400] "GET /a.html HTTP/1.0" 200 1',
        'h - - [01/Oct/1996:23:59:59 -0400] "GET /a.html HTTP/1.0" 200 1',
    ])
    got = {r.slot: r.requests for r in W.requests_by_slot(log).collect()}
    assert got == {"0-4": 1, "4-8": 1, "8-12": 0, "12-16": 0, "16-20": 0, "20-24": 1}


def test_only_first_stamp_counts(spark):
    log = lines(spark, ['h - - [01/Oct/1996:01:00:00 -0400] "GET /x?d=[02/Oct/1996:13 HTTP/1.0" 200 1'])
    got = {r.hour: r.requests for r in W.requests_by_hour(log).collect()}
    assert got[1] == 1 and sum(got.values()) == 1


def test_coverage_and_impossible_dates(spark):
    log = lines(spark, [
        'h - - [21/Oct/1996:10:00:00 -0400] "GET / HTTP/1.0" 200 1',
        'h - - [21/Oct/1996:11',           # cut short after the hour: still valid
        'h - - [21/Oc',                    # cut before the hour
        'h - - [31/Sep/1996:10:00:00 -0400] "GET / HTTP/1.0" 200 1',
        'h - - [00/Oct/1996:10:00:00 -0400] "GET / HTTP/1.0" 200 1',
        'h - - [21/Oct/1996:24:00:00 -0400] "GET / HTTP/1.0" 200 1',
        '',
    ])
    r = W.log_coverage(log).collect()[0]
    assert (r.total, r.valid, r.missed, r.days) == (7, 2, 5, 1)


def test_no_valid_lines_gives_null_average(spark):
    log = lines(spark, ["junk", "-"])
    rows = W.slot_daily_average(log).collect()
    assert len(rows) == 6
    assert all(r.requests == 0 and r.days == 0 and r.avg_requests is None for r in rows)


def test_html_file_names(spark):
    paths = ["/a/b.html", "/a.html/b.html", "/a.html?x=b.html", "/a.htmlx", "/a.HTML"]
    log = lines(spark, [f'h - - [01/Oct/1996:01:00:00 -0400] "GET {p} HTTP/1.0" 200 1' for p in paths])
    got = sorted((r.file, r.requests) for r in W.html_page_counts(log).collect())
    assert got == [("a.html", 2), ("a.html?x=b.html", 1), ("b.html", 1)]


def test_ties_break_by_name(spark):
    log = lines(spark, [f'h - - [01/Oct/1996:01:00:00 -0400] "GET /{n}.html HTTP/1.0" 200 1'
                        for n in ["b", "a", "c", "c"]])
    got = [(r.page_rank, r.file) for r in W.top_html_pages(log, 2).collect()]
    assert got == [(1, "c.html"), (2, "a.html")]


def test_month_filter_counts_other_months_as_missed(spark):
    log = lines(spark, [
        'h - - [01/Oct/1996:01:00:00 -0400] "GET / HTTP/1.0" 200 1',
        'h - - [30/Sep/1996:23:00:00 -0400] "GET / HTTP/1.0" 200 1',
    ])
    rows = {r.slot: r for r in W.slot_daily_average(log, month="Oct/1996").collect()}
    assert rows["0-4"].requests == 1 and rows["20-24"].requests == 0 and rows["0-4"].days == 1


def test_parse_request_fields(spark):
    log = lines(spark, [
        'host1 - - [27/Oct/1996:02:00:00 -0500] "GET /p.html HTTP/1.0" 404 -',
        'host2 - - [27/Oct/1996:02:00:00 -0500] "POST /q" 200 12',
        'host3 - - [27/Oct/1996:02:00:60 -0500] "GET /q HTTP/1.0" 200 12',
        'host4 - - [27/Oct/1996:02:00:00 -0500] "GET /q HTTP/1.0" 200 12 extra',
    ])
    requests, quarantine = W.parse_access_log(log)
    rows = sorted(requests.collect(), key=lambda r: r.host)
    assert [r.host for r in rows] == ["host1", "host2"]
    assert rows[0].bytes is None and rows[0].status == 404 and rows[0].zone == "-0500"
    assert rows[1].protocol is None and rows[1].hour == 2 and rows[1].bytes == 12
    assert quarantine.count() == 2


def test_traffic_report_job(spark, tmp_path):
    d = sf_dir("sf0.01")
    written = P.run_log_traffic_report(spark, f"{d}/access_log.parquet", str(tmp_path / "report"))
    slots = spark.read.parquet(written["slot_averages"])
    assert_same_rows(slots.collect(), duck_rows(P.SLOT_DAILY_AVERAGE_SQL, d))
    top = spark.read.parquet(written["top_pages"])
    assert_same_rows(top.collect(), duck_rows(P.TOP_HTML_PAGES_SQL, d))
    cov = spark.read.parquet(written["coverage"])
    assert_same_rows(cov.collect(), duck_rows(P.LOG_COVERAGE_SQL, d))


def test_ingest_job_accounts_for_every_line(spark, tmp_path):
    d = sf_dir("odd")
    counts = P.run_access_log_ingest(spark, f"{d}/access_log.parquet", str(tmp_path / "ingest"))
    total = spark.read.parquet(f"{d}/access_log.parquet").count()
    assert counts["read"] == total
    bad = duck_rows(P.MALFORMED_LINES_PER_FILE_SQL, d)
    assert counts["kept"] == sum(r[2] for r in bad)


def test_approx_top_pages_within_bounds(spark):
    d = sf_dir("sf0.01")
    exact = {r[0]: r[1] for r in duck_rows(P.HTML_PAGE_COUNTS_SQL, d)}
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = P.approx_top_html_pages(spark, d).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.requests - exact[r.file]) <= 0.001 * n
        assert exact[r.file] >= twentieth - 0.002 * n
    reported = {r.file for r in got}
    for f, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert f in reported


def test_approx_distinct_hosts_within_bounds(spark):
    d = sf_dir("sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(
        f"WITH {P.STAMPED_LINES_SQL} SELECT day, count(DISTINCT host), count(*) FROM lines WHERE day IS NOT NULL GROUP BY day", d)}
    got = P.approx_daily_distinct_hosts(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        hosts, requests = exact[r.day]
        assert r.requests == requests
        assert abs(r.hosts - hosts) <= 0.05 * hosts and r.hosts <= requests


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_table_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same_rows(P.access_log_requests(spark, d).collect(), duck_rows(P.ACCESS_LOG_INGEST_SQL, d))


def test_text_log_ingest(spark, tmp_path):
    import gzip
    src = tmp_path / "logs"
    src.mkdir()
    # Made-up log lines for the test.
    with gzip.open(src / "access-19961001.log.gz", "wt") as fh:
        fh.write('a.example - - [01/Oct/1996:00:00:01 -0400] "GET /x.html HTTP/1.0" 200 10\n')
        fh.write('cut short line [01/Oct/1996:0\n')
    counts = P.run_access_log_ingest(spark, str(src), str(tmp_path / "out"), fmt="text")
    assert counts == {"read": 2, "kept": 1, "quarantined": 1}
    row = spark.read.parquet(str(tmp_path / "out" / "requests")).first()
    assert row.path == "/x.html" and row.log_file.endswith("access-19961001.log.gz")


def test_approx_top_pages_bounds_when_sketch_saturates(spark):
    # Made-up lines: 200,000 requests over 60,000 files with skewed popularity.
    n = 200_000
    ids = spark.range(n).select(
        F.when(F.col("id") % 10 < 4, F.col("id") % 30)
         .otherwise(F.col("id") % 60_000).alias("f"))
    log = ids.select(F.concat(F.lit('h - - [01/Oct/1996:01:00:00 -0400] "GET /d/p'), F.col("f").cast("string"),
                              F.lit('.html HTTP/1.0" 200 1')).alias("value"), F.lit("f1").alias("log_file"))
    exact = {r.file: r.requests for r in W.html_page_counts(log).collect()}
    assert len(exact) > 10_000
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = W.approx_top_html_pages(log, 20).collect()
    assert 12 <= len(got) <= 20       # the 12 heavy files must be there; tail files may be left out
    for r in got:
        assert abs(r.requests - exact[r.file]) <= 0.001 * n
        assert exact[r.file] >= twentieth - 0.002 * n
    reported = {r.file for r in got}
    assert all(f in reported for f, c in exact.items() if c > twentieth + 0.002 * n)
