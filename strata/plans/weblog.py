"""Web-log workload: traffic per four-hour slot, top pages, coverage and ingest.

Query functions take ``(spark, data_dir)`` and read the ``access_log`` table
of that folder. ``run_log_traffic_report`` and ``run_access_log_ingest`` are
the batch entry points that write their results. The SQL constants state the
same results in plain SQL over a table named ``access_log`` and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.logs import SLOTS
from strata.operators import weblog as W
from strata.operators.ranking import top_k
from strata.sources.tables import (ACCESS_LOG_SCHEMA, balance_partitions, read_log_lines, read_table,
                                   read_with_schema)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_partitions(read_table(spark, data_dir, "access_log"))


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.log_coverage(_log(spark, data_dir))


def requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.requests_by_hour(_log(spark, data_dir))


def requests_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.requests_by_slot(_log(spark, data_dir))


def slot_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.slot_daily_average(_log(spark, data_dir))


def slot_daily_average_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot averages of each month of the archived log."""
    return W.slot_daily_average_by_month(balance_partitions(read_table(spark, data_dir, "access_log_archive")))


def daily_slot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.daily_slot_requests(_log(spark, data_dir))


def html_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.html_page_counts(_log(spark, data_dir))


def top_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_html_pages(_log(spark, data_dir), 20)


def top_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_page_share(_log(spark, data_dir), 20)


def top_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_pages_per_day(_log(spark, data_dir), 3)


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_hosts(_log(spark, data_dir), 20)


def malformed_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.malformed_lines_per_file(_log(spark, data_dir))


def broken_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that visitors did not find, how many were affected, and when they last worked."""
    return W.broken_pages(W.parse_access_log(_log(spark, data_dir))[0])


def approx_top_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_top_html_pages(_log(spark, data_dir), 20)


def approx_daily_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_daily_distinct_hosts(_log(spark, data_dir))


def access_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests of every well-formed line (the ingest job's table, unwritten)."""
    requests, _ = W.parse_access_log(_log(spark, data_dir))
    return requests


# ---------------------------------------------------------------- entry points

def read_raw_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw lines with their source file: a ``(value, log_file)`` table, or text files (plain or gzip)."""
    if fmt == "text":
        return balance_partitions(read_log_lines(spark, path))
    return balance_partitions(read_with_schema(spark, path, ACCESS_LOG_SCHEMA))


def run_access_log_ingest(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> dict:
    """Parse raw lines, write typed requests partitioned by day, quarantine the rest.

    ``fmt`` is ``'parquet'`` for a ``(value, log_file)`` table or ``'text'``
    for raw log files, whose names become ``log_file``. Writes
    ``<output_dir>/requests`` (Parquet, partitioned by ``day``) and
    ``<output_dir>/quarantine`` (``log_file, value``). Returns the number of lines
    in the input, and of those kept and quarantined, counted in the written files.
    """
    log = read_raw_log(spark, input_path, fmt)
    requests, quarantine = W.parse_access_log(log)
    out = output_dir.rstrip("/")
    requests.write.mode("overwrite").partitionBy("day").parquet(f"{out}/requests")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/requests").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"read": log.count(), "kept": kept, "quarantined": quarantined}


def reports_from_rollup(rollup: DataFrame, k: int = 20, month: str | None = None) -> dict[str, DataFrame]:
    """Slot averages, top pages, page shares and coverage from ``traffic_rollup``."""
    r = rollup
    if month is not None:
        in_month = F.date_format(F.col("day"), "MMM/yyyy") == F.lit(month)
        r = r.withColumn("day", F.when(in_month, F.col("day"))).withColumn(
            "hour", F.when(in_month, F.col("hour")))
    slot_sums = [F.sum(F.when((F.col("hour") >= s) & (F.col("hour") < e), F.col("lines")).otherwise(0))
                 .cast("bigint").alias(f"s_{s}") for _, s, e in SLOTS]
    wide = r.agg(*slot_sums, F.count_distinct("day").alias("days"))
    rows = [F.struct(F.lit(label).alias("slot"), F.col(f"s_{s}").alias("requests")) for label, s, _ in SLOTS]
    slots = wide.select("days", F.inline(F.array(*rows))).select(
        "slot", "requests", "days",
        F.try_divide(F.col("requests").cast("double"), F.col("days")).alias("avg_requests"))
    pages = (r.filter(F.col("file").isNotNull()).groupBy("file")
             .agg(F.sum("lines").cast("bigint").alias("requests")))
    top = top_k(pages, k, [F.desc("requests"), F.asc("file")], "page_rank").select("page_rank", "file", "requests")
    # At most k rows reach this window.
    share = top.select("page_rank", F.regexp_replace("file", r"\.html$", "").alias("name"), "requests",
                       (100.0 * F.col("requests") / F.sum("requests").over(Window.partitionBy())).alias("pct"))
    coverage = r.agg(F.sum("lines").cast("bigint").alias("total"),
                     F.sum(F.when(F.col("day").isNotNull(), F.col("lines")).otherwise(0)).cast("bigint").alias("valid"),
                     F.count_distinct("day").alias("days"))
    coverage = coverage.select("total", "valid", (F.col("total") - F.col("valid")).alias("missed"), "days")
    return {"slot_averages": slots, "top_pages": top, "top_page_share": share, "coverage": coverage}


def run_log_traffic_report(spark: SparkSession, log_path: str, output_dir: str,
                           month: str | None = None, k: int = 20, fmt: str = "parquet") -> dict[str, str]:
    """The web-log job: parse each line once, then write all four reports.

    The lines are reduced once to a per-(day, hour, file) rollup, which is
    persisted; the slot averages, top pages, their shares and the coverage
    counts are all small aggregates of it. Returns the written locations.
    """
    log = read_raw_log(spark, log_path, fmt)
    rollup = W.traffic_rollup(log).persist()
    try:
        out = output_dir.rstrip("/")
        written = {}
        for name, df in reports_from_rollup(rollup, k, month).items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
            written[name] = f"{out}/{name}"
        return written
    finally:
        rollup.unpersist()


def log_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requests per active day in each four-hour slot, over the whole log."""
    return W.slot_daily_average(_log(spark, data_dir))


# --------------------------------------------------------------- SQL oracles

_MONTHS_SQL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

# Lines with the slot rule applied: day (real date of the first stamp) and hour.
STAMPED_LINES_SQL = rf"""
stamped_raw AS (
  SELECT value, log_file,
         regexp_extract(value, '^[^\[]*\[(\d{{2}})/([A-Za-z]{{3}})/(\d{{4}}):(\d{{2}})', ['d','m','y','h']) AS s
  FROM access_log
), stamped AS (
  SELECT value, log_file,
         CASE WHEN s.d <> '' AND try_cast(s.h AS INTEGER) <= 23
                   AND coalesce(list_position({_MONTHS_SQL}, s.m), 0) > 0
              THEN try_cast(s.y || '-' || lpad(CAST(list_position({_MONTHS_SQL}, s.m) AS VARCHAR), 2, '0')
                            || '-' || s.d AS DATE) END AS day,
         s.h AS hh
  FROM stamped_raw
), lines AS (
  SELECT value, log_file, day, CASE WHEN day IS NOT NULL THEN try_cast(hh AS INTEGER) END AS hour,
         CASE WHEN contains(value, '.html') THEN regexp_extract(value, '[^/]*\.html', 0) END AS file,
         split_part(value, ' ', 1) AS host
  FROM stamped
)"""

_SLOTS_SQL = "SELECT * FROM (VALUES ('0-4', 0, 4), ('4-8', 4, 8), ('8-12', 8, 12), ('12-16', 12, 16), ('16-20', 16, 20), ('20-24', 20, 24)) AS t(slot, lo, hi)"

LOG_COVERAGE_SQL = f"""WITH {STAMPED_LINES_SQL}
SELECT count(*) AS total, count(day) AS valid, count(*) - count(day) AS missed, count(DISTINCT day) AS days
FROM lines"""

REQUESTS_BY_HOUR_SQL = f"""WITH {STAMPED_LINES_SQL}
SELECT h.hour, CAST(count(l.hour) AS BIGINT) AS requests
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN lines l ON l.hour = h.hour
GROUP BY h.hour"""

REQUESTS_BY_SLOT_SQL = f"""WITH {STAMPED_LINES_SQL}, slots AS ({_SLOTS_SQL})
SELECT s.slot, CAST(count(l.hour) AS BIGINT) AS requests
FROM slots s LEFT JOIN lines l ON l.hour >= s.lo AND l.hour < s.hi
GROUP BY s.slot"""

SLOT_DAILY_AVERAGE_SQL = f"""WITH {STAMPED_LINES_SQL}, slots AS ({_SLOTS_SQL}),
counts AS (
  SELECT s.slot, CAST(count(l.hour) AS BIGINT) AS requests
  FROM slots s LEFT JOIN lines l ON l.hour >= s.lo AND l.hour < s.hi GROUP BY s.slot),
d AS (SELECT count(DISTINCT day) AS days FROM lines)
SELECT slot, requests, days, CASE WHEN days > 0 THEN requests / days END AS avg_requests
FROM counts, d"""

SLOT_DAILY_AVERAGE_BY_MONTH_SQL = f"""WITH {STAMPED_LINES_SQL.replace("FROM access_log", "FROM access_log_archive")},
slots AS ({_SLOTS_SQL}),
months AS (SELECT strftime(day, '%b/%Y') AS month, count(DISTINCT day) AS days FROM lines WHERE day IS NOT NULL GROUP BY month)
SELECT month, slot, count(hour) AS requests, days, count(hour) / days AS avg_requests
FROM months CROSS JOIN slots LEFT JOIN lines ON strftime(day, '%b/%Y') = month AND hour >= lo AND hour < hi
GROUP BY month, slot, days"""

DAILY_SLOT_REQUESTS_SQL = f"""WITH {STAMPED_LINES_SQL}, slots AS ({_SLOTS_SQL}),
days AS (SELECT DISTINCT day FROM lines WHERE day IS NOT NULL)
SELECT d.day, s.slot,
       CAST((SELECT count(*) FROM lines l WHERE l.day = d.day AND l.hour >= s.lo AND l.hour < s.hi) AS BIGINT) AS requests
FROM days d, slots s"""

HTML_PAGE_COUNTS_SQL = f"""WITH {STAMPED_LINES_SQL}
SELECT file, count(*) AS requests FROM lines WHERE file IS NOT NULL GROUP BY file"""

TOP_HTML_PAGES_SQL = f"""WITH {STAMPED_LINES_SQL},
c AS (SELECT file, count(*) AS requests FROM lines WHERE file IS NOT NULL GROUP BY file),
r AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, file) AS INTEGER) AS page_rank, file, requests FROM c)
SELECT page_rank, file, requests FROM r WHERE page_rank <= 20"""

TOP_PAGE_SHARE_SQL = f"""WITH {STAMPED_LINES_SQL},
c AS (SELECT file, count(*) AS requests FROM lines WHERE file IS NOT NULL GROUP BY file),
r AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, file) AS INTEGER) AS page_rank, file, requests FROM c),
t AS (SELECT * FROM r WHERE page_rank <= 20)
SELECT page_rank, regexp_replace(file, '\\.html$', '') AS name, requests,
       100.0 * requests / sum(requests) OVER () AS pct
FROM t"""

TOP_PAGES_PER_DAY_SQL = f"""WITH {STAMPED_LINES_SQL},
c AS (SELECT day, file, count(*) AS requests FROM lines WHERE day IS NOT NULL AND file IS NOT NULL GROUP BY day, file),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, file) AS INTEGER) AS page_rank,
             file, requests FROM c)
SELECT day, page_rank, file, requests FROM r WHERE page_rank <= 3"""

TOP_HOSTS_SQL = f"""WITH {STAMPED_LINES_SQL},
c AS (SELECT host, count(*) AS requests FROM lines WHERE day IS NOT NULL GROUP BY host),
v AS (SELECT count(day) AS valid FROM lines),
r AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS host_rank, host, requests FROM c)
SELECT host_rank, host, requests, requests / valid AS share FROM r, v WHERE host_rank <= 20"""

# Full-line layout check for the per-file quality report.
_FULL_LINE_SQL = (r"""'^([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-]\d{4})\]"""
                  r""" "([^ ]+) ([^ ]+)(?: ([^ ]+))?" (\d{3}) (\d+|-)$'""")

MALFORMED_LINES_PER_FILE_SQL = f"""WITH {STAMPED_LINES_SQL},
f AS (
  SELECT log_file, day,
         regexp_extract(value, {_FULL_LINE_SQL}, ['h','i','u','d','m','y','hh','mi','ss','z','me','p','pr','st','b']) AS x,
         regexp_full_match(value, {_FULL_LINE_SQL}) AS shape
  FROM lines),
g AS (
  SELECT log_file, day,
         shape AND coalesce(list_position({_MONTHS_SQL}, x.m), 0) > 0
           AND try_cast(x.hh AS INTEGER) <= 23 AND try_cast(x.mi AS INTEGER) <= 59 AND try_cast(x.ss AS INTEGER) <= 59
           AND try_cast(x.y || '-' || lpad(CAST(list_position({_MONTHS_SQL}, x.m) AS VARCHAR), 2, '0') || '-' || x.d AS DATE) IS NOT NULL
           AS ok
  FROM f)
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE coalesce(ok, false)) AS well_formed,
       count(*) - count(*) FILTER (WHERE coalesce(ok, false)) AS malformed, count(day) AS valid
FROM g GROUP BY log_file"""

# Typed requests of well-formed lines (the ingest table).
ACCESS_LOG_INGEST_SQL = f"""WITH f AS (
  SELECT log_file, value,
         regexp_extract(value, {_FULL_LINE_SQL}, ['h','i','u','d','m','y','hh','mi','ss','z','me','p','pr','st','b']) AS x
  FROM access_log WHERE regexp_full_match(value, {_FULL_LINE_SQL})),
t AS (
  SELECT log_file, x, CASE WHEN coalesce(list_position({_MONTHS_SQL}, x.m), 0) > 0
                          AND try_cast(x.hh AS INTEGER) <= 23 AND try_cast(x.mi AS INTEGER) <= 59
                          AND try_cast(x.ss AS INTEGER) <= 59
                          AND try_cast(x.y || '-' || lpad(CAST(list_position({_MONTHS_SQL}, x.m) AS VARCHAR), 2, '0') || '-' || x.d AS DATE) IS NOT NULL
                     THEN make_timestamp(CAST(x.y AS BIGINT), list_position({_MONTHS_SQL}, x.m), CAST(x.d AS BIGINT),
                                         CAST(x.hh AS BIGINT), CAST(x.mi AS BIGINT), CAST(x.ss AS DOUBLE)) END AS event_time
  FROM f)
SELECT log_file, x.h AS host, event_time, x.z AS zone, CAST(event_time AS DATE) AS day,
       CAST(hour(event_time) AS INTEGER) AS hour, x.me AS method, x.p AS path, NULLIF(x.pr, '') AS protocol,
       CAST(x.st AS INTEGER) AS status, CASE WHEN x.b <> '-' THEN try_cast(x.b AS BIGINT) END AS bytes
FROM t WHERE event_time IS NOT NULL"""

# Valid requests per one-hour window of the stamp as written.
HOURLY_WINDOW_COUNTS_SQL = f"""WITH {STAMPED_LINES_SQL}
SELECT CAST(day AS TIMESTAMP) + to_hours(hour) AS window_start,
       CAST(day AS TIMESTAMP) + to_hours(hour + 1) AS window_end, count(*) AS requests
FROM lines WHERE day IS NOT NULL GROUP BY day, hour"""

BROKEN_PAGES_REPORT_SQL = f"""WITH requests AS ({ACCESS_LOG_INGEST_SQL})
SELECT path, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found,
       count(DISTINCT host) FILTER (WHERE status = 404) AS hosts,
       min(event_time) FILTER (WHERE status = 404) AS first_not_found,
       max(event_time) FILTER (WHERE status = 404) AS last_not_found,
       max(event_time) FILTER (WHERE status IN (200, 304)) AS last_served
FROM requests GROUP BY path HAVING not_found > 0"""
