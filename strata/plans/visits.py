"""Visits rebuilt from the raw access log.

``visitor_sessions`` and ``page_flows`` take ``(spark, data_dir)``; ``run_visitor_sessions`` reads a raw
log and writes the visits beside the typed requests and the malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import visits as V
from strata.operators.weblog import parse_access_log
from strata.plans.weblog import ACCESS_LOG_INGEST_SQL, run_access_log_ingest
from strata.sources.tables import balance_partitions, read_table


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit: which host came when, how much it requested, and where it entered and left."""
    requests, _ = parse_access_log(balance_partitions(read_table(spark, data_dir, "access_log")))
    return V.visitor_sessions(requests)


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each HTML page, which page visitors open next and how often they leave."""
    requests, _ = parse_access_log(balance_partitions(read_table(spark, data_dir, "access_log")))
    return V.page_flows(requests)


def run_visitor_sessions(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet",
                         pause_seconds: int = 1800) -> dict:
    """Ingest a raw log, then write its visits to ``<output_dir>/visits``.

    The typed requests and the quarantine of malformed lines are written by
    ``run_access_log_ingest``, so lines are parsed by one rule, and visits are
    built from the stored requests. Returns the ingest's line counts.
    """
    counts = run_access_log_ingest(spark, input_path, output_dir, fmt)
    out = output_dir.rstrip("/")
    V.visitor_sessions(spark.read.parquet(f"{out}/requests"), pause_seconds).write.mode("overwrite").parquet(f"{out}/visits")
    return counts


# Every request with the number of its host's visit.
_NUMBERED_SQL = f"""requests AS ({ACCESS_LOG_INGEST_SQL}),
marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 1800 SECOND, true) AS starts
  FROM requests WINDOW w AS (PARTITION BY host ORDER BY event_time)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM marked)"""

VISITOR_SESSIONS_SQL = f"""WITH {_NUMBERED_SQL},
spans AS (SELECT *, min(event_time) OVER v AS first, max(event_time) OVER v AS last FROM numbered
          WINDOW v AS (PARTITION BY host, visit))
SELECT host, first AS visit_start, last AS visit_end, count(*) AS requests,
       count(*) FILTER (WHERE contains(path, '.html')) AS html_requests,
       min(path) FILTER (WHERE event_time = first) AS entry_path, max(path) FILTER (WHERE event_time = last) AS exit_path
FROM spans GROUP BY host, visit, first, last"""

PAGE_FLOWS_SQL = f"""WITH {_NUMBERED_SQL},
pages AS (SELECT path, coalesce(lead(path) OVER (PARTITION BY host, visit ORDER BY event_time, path), '(exit)') AS next_path
          FROM numbered WHERE contains(path, '.html'))
SELECT path, next_path, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY path) AS share
FROM pages WHERE path <> next_path GROUP BY path, next_path"""
