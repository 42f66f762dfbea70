"""Web-log reports over a DataFrame of raw lines ``(value[, log_file])``.

Every report parses a line once and aggregates with partial (map-side)
aggregation, so a hot key such as one proxy host or ``index.html`` is
combined inside each task before the shuffle. Slot reports pool all days:
a slot is a time-of-day bucket, not an event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.logs import SLOTS, add_html_file, add_request, add_stamp, slot_label, well_formed
from strata.operators.ranking import top_k, top_k_per_group


def with_stamp(log: DataFrame) -> DataFrame:
    """Add ``day`` and ``hour`` under the slot rule (NULL for lines that are not valid)."""
    return add_stamp(log)


def _slot_counts(hour_col: str = "hour") -> list:
    return [F.count_if(slot_label(F.col(hour_col)) == label).alias(f"s_{start}")
            for label, start, _ in SLOTS]


def _unpivot_slots(wide: DataFrame, keep: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(label).alias("slot"), F.col(f"s_{start}").alias("requests"))
            for label, start, _ in SLOTS]
    return wide.select(*keep, F.inline(F.array(*rows)))


def log_coverage(log: DataFrame) -> DataFrame:
    """total, valid, missed lines and distinct days with valid traffic, in one pass."""
    parsed = add_stamp(log.select("value")).select("day")
    return parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("day").alias("valid"),
        F.count_distinct("day").alias("days"),
    ).select("total", "valid", (F.col("total") - F.col("valid")).alias("missed"), "days")


def requests_by_hour(log: DataFrame) -> DataFrame:
    """Valid requests per hour of day 0..23, always 24 rows."""
    hours = add_stamp(log.select("value")).select("hour")
    wide = hours.agg(*[F.count_if(F.col("hour") == h).alias(f"h{h}") for h in range(24)])
    rows = [F.struct(F.lit(h).alias("hour"), F.col(f"h{h}").alias("requests")) for h in range(24)]
    return wide.select(F.inline(F.array(*rows)))


def requests_by_slot(log: DataFrame) -> DataFrame:
    """Valid requests in each four-hour slot, always six rows."""
    hours = add_stamp(log.select("value")).select("hour")
    return _unpivot_slots(hours.agg(*_slot_counts()), [])


def slot_daily_average(log: DataFrame, month: str | None = None) -> DataFrame:
    """Per slot: requests, distinct active days of the whole log, and requests per day.

    ``month`` (text like ``'Oct/1996'``) restricts valid lines to one month;
    other months then count as missed. One scan: the slot counts and the day
    count share a single aggregate.
    """
    parsed = with_stamp(log.select("value"))
    if month is not None:
        in_month = F.date_format(F.col("day"), "MMM/yyyy") == F.lit(month)
        parsed = parsed.withColumn("day", F.when(in_month, F.col("day"))).withColumn(
            "hour", F.when(in_month, F.col("hour")))
    wide = parsed.agg(*_slot_counts(), F.count_distinct("day").alias("days"))
    out = _unpivot_slots(wide, ["days"])
    return out.select("slot", "requests", "days",
                      F.try_divide(F.col("requests").cast("double"), F.col("days")).alias("avg_requests"))


def slot_daily_average_by_month(log: DataFrame) -> DataFrame:
    """The slot averages of every month with valid lines (text like ``'Oct/1996'``): six rows a month."""
    parsed = with_stamp(log.select("value")).filter("day is not null")
    wide = parsed.groupBy(F.date_format("day", "MMM/yyyy").alias("month")).agg(*_slot_counts(), F.count_distinct("day").alias("days"))
    return _unpivot_slots(wide, ["month", "days"]).select(
        "month", "slot", "requests", "days", (F.col("requests") / F.col("days")).alias("avg_requests"))


def daily_slot_requests(log: DataFrame) -> DataFrame:
    """Requests per calendar day and slot: six rows for every day with valid lines."""
    parsed = with_stamp(log.select("value")).filter(F.col("day").isNotNull())
    wide = parsed.groupBy("day").agg(*_slot_counts())
    return _unpivot_slots(wide, ["day"])


def html_page_counts(log: DataFrame) -> DataFrame:
    """Requests per HTML file name over every line holding '.html'."""
    files = add_html_file(log.select("value")).select("file").filter(F.col("file").isNotNull())
    return files.groupBy("file").agg(F.count(F.lit(1)).alias("requests"))


def top_html_pages(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested HTML files, ties to the smaller name."""
    ranked = top_k(html_page_counts(log), k, [F.desc("requests"), F.asc("file")], "page_rank")
    return ranked.select("page_rank", "file", "requests")


def top_page_share(log: DataFrame, k: int = 20) -> DataFrame:
    """Top-k pages with their percentage of the top-k total (the pie chart's data)."""
    top = top_html_pages(log, k)
    # At most k rows reach this window.
    total = F.sum("requests").over(Window.partitionBy())
    return top.select(
        "page_rank",
        F.regexp_replace("file", r"\.html$", "").alias("name"),
        "requests",
        (F.lit(100.0) * F.col("requests") / total).alias("pct"),
    )


def top_pages_per_day(log: DataFrame, k: int = 3) -> DataFrame:
    """For each day, the k most requested HTML files among valid lines."""
    parsed = add_html_file(add_stamp(log.select("value"))).select("day", "file")
    counts = (parsed.filter(F.col("day").isNotNull() & F.col("file").isNotNull())
              .groupBy("day", "file").agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_k_per_group(counts, ["day"], k, [F.desc("requests"), F.asc("file")], "page_rank")
    return ranked.select("day", "page_rank", "file", "requests")


def top_hosts(log: DataFrame, k: int = 20) -> DataFrame:
    """The k hosts with the most valid requests and their share of all valid requests.

    The total of valid requests is the sum of the per-host counts, so both
    come from one aggregate of one scan (the shared exchange is reused).
    """
    parsed = add_stamp(log.select("value")).select("day", F.substring_index(F.col("value"), " ", 1).alias("host"))
    counts = (parsed.filter(F.col("day").isNotNull())
              .groupBy("host").agg(F.count(F.lit(1)).alias("requests")))
    valid = counts.agg(F.sum("requests").alias("valid"))
    ranked = top_k(counts, k, [F.desc("requests"), F.asc("host")], "host_rank")
    # ``valid`` is a single row, so this join is a broadcast of one row.
    return ranked.crossJoin(F.broadcast(valid)).select(
        "host_rank", "host", "requests",
        (F.col("requests") / F.col("valid")).alias("share"))


def malformed_lines_per_file(log: DataFrame) -> DataFrame:
    """Per source file: all lines, well-formed, malformed and slot-valid lines."""
    flags = add_stamp(log.select("log_file", "value")).select(
        "log_file", well_formed(F.col("value")).alias("ok"), F.col("day").isNotNull().alias("valid"))
    agg = flags.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("well_formed"),
        F.count_if("valid").alias("valid"),
    )
    return agg.select("log_file", "lines", "well_formed",
                      (F.col("lines") - F.col("well_formed")).alias("malformed"), "valid")


REQUEST_COLUMNS = ["log_file", "host", "event_time", "zone", "day", "hour",
                   "method", "path", "protocol", "status", "bytes"]


def parse_access_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed requests and quarantined ``(log_file, value)`` lines.

    Both outputs come from one parsed projection; callers that write both
    should persist it or write from one pass.
    """
    parsed = add_request(log.select("log_file", "value"), "value", "r")
    requests = parsed.filter(F.col("r").isNotNull()).select("log_file", "r.*").select(*REQUEST_COLUMNS)
    quarantine = parsed.filter(F.col("r").isNull()).select("log_file", "value")
    return requests, quarantine


def approx_top_html_pages(log: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-k HTML files from a frequent-items sketch of bounded size.

    Each task keeps a sketch of at most ``max_items_tracked`` counters and the
    sketches are merged, so memory does not grow with the number of distinct
    files. The count error is at most about 3.5 / ``max_items_tracked`` of the
    counted lines (0.00035 of them with the default 10,000 counters). A few more candidates than k are drawn from the sketch and
    re-ranked so ties break by file name.
    """
    files = add_html_file(log.select("value")).select("file").filter(F.col("file").isNotNull())
    spare = max(k * 4, k + 20)
    sketch = files.agg(F.expr(f"approx_top_k(file, {spare}, {max_items_tracked})").alias("top"))
    cands = sketch.select(F.inline("top")).select(F.col("item").alias("file"),
                                                   F.col("count").cast("bigint").alias("requests"))
    ranked = top_k(cands, k, [F.desc("requests"), F.asc("file")], "page_rank")
    return ranked.select("page_rank", "file", "requests")


def approx_daily_distinct_hosts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact valid requests and a HyperLogLog estimate of distinct hosts.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    estimate within 5% with overwhelming probability. The estimate is capped
    at the day's request count, which bounds it from above exactly.
    """
    parsed = add_stamp(log.select("value")).select("day", F.substring_index(F.col("value"), " ", 1).alias("host"))
    agg = (parsed.filter(F.col("day").isNotNull()).groupBy("day")
           .agg(F.approx_count_distinct("host", rsd).alias("hosts"),
                F.count(F.lit(1)).alias("requests")))
    return agg.select("day", F.least("hosts", "requests").cast("bigint").alias("hosts"), "requests")


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Compact per-(day, hour, file) line counts from one parse of the log.

    Invalid lines keep NULL day and hour, lines without '.html' a NULL file.
    Every report of the log job (slot averages, coverage, top pages) can be
    derived from this rollup, which is far smaller than the log.
    """
    parsed = add_html_file(add_stamp(log.select("value"))).select("day", "hour", "file")
    return parsed.groupBy("day", "hour", "file").agg(F.count(F.lit(1)).alias("lines"))


def broken_pages(requests: DataFrame) -> DataFrame:
    """Every path that was asked for and not found, from typed requests.

    ``hosts`` counts the hosts that did not find it; ``last_served`` is the last time
    that it was served (status 200 or 304), NULL if never.
    """
    missed = F.col("status") == 404
    found = requests.groupBy("path").agg(
        F.count("*").alias("requests"), F.count_if(missed).alias("not_found"),
        F.count_distinct(F.when(missed, F.col("host"))).alias("hosts"),
        F.min(F.when(missed, F.col("event_time"))).alias("first_not_found"),
        F.max(F.when(missed, F.col("event_time"))).alias("last_not_found"),
        F.max(F.when(F.col("status").isin(200, 304), F.col("event_time"))).alias("last_served"))
    return found.filter("not_found > 0")
