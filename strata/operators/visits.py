"""Visits of a web site, runs of one host's requests without a long pause, and the ways that they take through its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour() -> Column:
    """The hour of a request, counted from 1970 on the clock that wrote it."""
    return (F.unix_date(F.to_date("event_time")) * 24 + F.hour("event_time")).alias("hour")


def _join_runs(runs: DataFrame, keys: list[str], pause_seconds: int) -> DataFrame:
    """Join runs of requests that follow each other within the pause; runs of equal keys do not overlap."""
    order = Window.partitionBy(*keys).orderBy("visit_start")
    pause = F.col("visit_start") - F.lag("visit_end").over(order)
    starts = F.when(pause > F.make_dt_interval(secs=F.lit(pause_seconds)), 1).otherwise(0)
    numbered = runs.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min_by("entry_path", "visit_start").alias("entry_path"), F.max_by("exit_path", "visit_end").alias("exit_path"),
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("requests").alias("requests"), F.sum("html_requests").alias("html_requests")).drop("_visit")


def visitor_sessions(requests: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row per visit, from typed requests (host, event_time, path).

    A visit goes on while the next request of the host comes at most
    ``pause_seconds`` after the last. Of several requests in the first or last
    second, the smallest path is the entry and the largest the exit.

    Requests are sent once, by host and hour, and joined to runs there; only these runs
    are sent again to be joined across the hours of each host. So a task need not hold more
    than one hour of a host's requests, even if the host is a proxy with a large share of all lines.
    """
    seconds = requests.repartition("host", _hour()).groupBy("host", _hour(), "event_time").agg(
        F.count("*").alias("requests"), F.count_if(F.contains("path", F.lit(".html"))).alias("html_requests"),
        F.min("path").alias("entry_path"), F.max("path").alias("exit_path"))
    runs = seconds.withColumns({"visit_start": F.col("event_time"), "visit_end": F.col("event_time")})
    runs = _join_runs(runs, ["host", "hour"], pause_seconds)
    return _join_runs(runs, ["host"], pause_seconds).select(
        "host", "visit_start", "visit_end", "requests", "html_requests", "entry_path", "exit_path")


def page_flows(requests: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Where visitors go from each HTML page: (path, next_path, steps, share).

    Within a visit, HTML pages are ordered by second, then by path; the same path several
    times in a row is one view. Each view leads to the next one or, at the end of
    the visit, to ``(exit)``. ``share`` is the part of a page's views that take the step.

    As in ``visitor_sessions``, requests are sent once, by host and hour, and steps are first
    found there. Only the first and last page of each run then meet across the hours.
    """
    page = F.when(F.contains("path", F.lit(".html")), F.col("path")).alias("page")
    seen = requests.select("host", "event_time", page).repartition("host", _hour()).select("*", _hour())
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    order = Window.partitionBy("host", "hour").orderBy("event_time", "page")
    runs = (seen.withColumn("_starts", F.when(F.col("event_time") - F.lag("event_time").over(order) > pause, 1).otherwise(0))
            .withColumn("run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    following = F.when(F.lead("run").over(order) == F.col("run"), F.lead("page").over(order))
    within = (runs.filter("page is not null").select(F.col("page").alias("path"), following.alias("next_path"))
              .filter("path <> next_path"))

    view = F.when(F.col("page").isNotNull(), F.struct("event_time", "page"))
    ends = runs.groupBy("host", "hour", "run").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.min(view)["page"].alias("first_page"), F.max(view)["page"].alias("last_page"))
    order = Window.partitionBy("host").orderBy("start")
    visits = (ends.withColumn("_starts", F.when(F.col("start") - F.lag("end").over(order) > pause, 1).otherwise(0))
              .withColumn("visit", F.sum("_starts").over(order)))
    following = F.when(F.lead("visit").over(order) == F.col("visit"), F.lead("first_page").over(order))
    across = (visits.filter("last_page is not null")
              .select(F.col("last_page").alias("path"), F.coalesce(following, F.lit("(exit)")).alias("next_path"))
              .filter("path <> next_path"))
    steps = within.unionByName(across).groupBy("path", "next_path").agg(F.count("*").alias("steps"))
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("path")))
