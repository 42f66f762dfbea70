"""Visits against SQL, a plain loop over one host's requests, and the job that writes them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.operators.visits import page_flows, visitor_sessions
from strata.plans import visits as P
from tests.conftest import assert_same_rows, duck_rows, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(P.visitor_sessions, P.VISITOR_SESSIONS_SQL), (P.page_flows, P.PAGE_FLOWS_SQL)])
def test_matches_sql(spark, query, sql, sf):
    assert_same_rows(query(spark, sf_dir(sf)).collect(), duck_rows(sql, sf_dir(sf)))


def test_steps_cross_midnight_and_repeated_pages_are_one_view(spark):
    """Made-up requests: a visit over two midnights, of which one day has no page, and a second visit."""
    times = [("1996-10-01 23:50:00", "/a.html"), ("1996-10-01 23:55:00", "/b.html"), ("1996-10-01 23:55:00", "/b.html")]
    day, end = dt.datetime(1996, 10, 2), dt.datetime(1996, 10, 3)
    times += [(str(day + dt.timedelta(minutes=25 * i)), "/x.gif") for i in range(58) if day + dt.timedelta(minutes=25 * i) < end]
    times += [("1996-10-03 00:10:00", "/b.html"), ("1996-10-03 00:11:00", "/c.html"), ("1996-10-03 02:00:00", "/c.html")]
    rows = [("h", dt.datetime.fromisoformat(time), path) for time, path in times]
    found = page_flows(spark.createDataFrame(rows, "host string, event_time timestamp_ntz, path string")).collect()
    assert sorted(tuple(row) for row in found) == [
        ("/a.html", "/b.html", 1, 1.0), ("/b.html", "/c.html", 1, 1.0), ("/c.html", "(exit)", 2, 1.0)]


def test_visits_match_a_loop_over_all_requests(spark):
    """A proxy with most of the requests (invented), over midnights, with pauses of exactly the limit and one second more."""
    draw, rows = random.Random(4), []
    for host, n in [("proxy", 4000), ("a", 50), ("b", 1), ("é", 20)]:
        time = dt.datetime(1996, 10, 1, 20)
        for _ in range(n):
            time += dt.timedelta(seconds=draw.choice([0, 0, 1, 30, 599, 600, 601, 40000]))
            rows.append((host, time, draw.choice(["/", "/x.html", "/é.html?q", "/Z.HTML", "/a"])))
    expected, last = [], None
    for host, time, path in sorted(rows, key=lambda row: (row[0], row[1])):
        if last and last[0] == host and (time - last[2]).total_seconds() <= 600:
            last[2] = time
            last[3].append((time, path))
        else:
            last = [host, time, time, [(time, path)]]
            expected.append(last)
    expected = [(host, start, end, len(seen), sum(".html" in path for _, path in seen),
                 min(path for time, path in seen if time == start), max(path for time, path in seen if time == end))
                for host, start, end, seen in expected]
    draw.shuffle(rows)
    requests = spark.createDataFrame(rows, "host string, event_time timestamp_ntz, path string").repartition(7)
    assert_same_rows(visitor_sessions(requests, 600).collect(), expected)


def test_job_writes_visits_of_all_well_formed_lines(spark, tmp_path):
    counts = P.run_visitor_sessions(spark, f"{sf_dir('odd')}/access_log.parquet", str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/visits")
    assert written.agg({"requests": "sum"}).first()[0] == counts["kept"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == counts["quarantined"] > 0


def _odd_requests(spark):
    """Made-up requests, some of them repeated or without a host, a time or a path."""
    rows = [("a", "09:55:00", "/b.html"), ("a", "09:55:00", "/b.html"), ("a", "09:55:00", None), ("a", "10:05:00", None),
            ("a", "10:10:00", "/a.html"), ("a", None, "/n.html"), ("a", None, "/n.html"), (None, "09:50:00", "/a.html"),
            (None, "10:01:00", "/b.html"), ("b", None, "/x.html"), ("a", "14:00:00", "/a.html"), ("a", "14:30:00", "/c.html"),
            ("a", "15:00:01", "/d.html")]
    rows = [(host, time and dt.datetime.fromisoformat(f"1996-10-01 {time}"), path) for host, time, path in rows]
    return spark.createDataFrame(rows, "host string, event_time timestamp_ntz, path string")


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_visits_send_requests_once_and_runs_once(spark):
    visits = visitor_sessions(_odd_requests(spark))
    assert _shuffles(visits) == 2
    found = [(row.host, row.visit_start and f"{row.visit_start:%H:%M:%S}", row.visit_end and f"{row.visit_end:%H:%M:%S}", *row[3:])
             for row in visits.collect()]
    assert_same_rows(found, [
        (None, "09:50:00", "10:01:00", 2, 2, "/a.html", "/b.html"), ("b", None, None, 1, 1, None, None),
        ("a", "09:55:00", "10:10:00", 7, 5, "/b.html", "/a.html"), ("a", "14:00:00", "14:30:00", 2, 2, "/a.html", "/c.html"),
        ("a", "15:00:01", "15:00:01", 1, 1, "/d.html", "/d.html")])


def test_flows_send_requests_once(spark):
    flows = page_flows(_odd_requests(spark))
    # Requests and runs, then steps and pages; the plan shows the requests' shuffle twice, and Spark runs it once.
    assert _shuffles(flows) == 5
    assert_same_rows(flows.collect(), [
        ("/a.html", "(exit)", 1, 1 / 3), ("/a.html", "/b.html", 1, 1 / 3), ("/a.html", "/c.html", 1, 1 / 3), ("/b.html", "(exit)", 1, 0.5),
        ("/b.html", "/a.html", 1, 0.5), ("/c.html", "(exit)", 1, 1.0), ("/d.html", "(exit)", 1, 1.0), ("/n.html", "/b.html", 1, 1.0),
        ("/x.html", "(exit)", 1, 1.0)])
