"""File-by-file ingest of access logs with a durable ledger of ingested files.

Each run takes the source files that are not yet in the ledger, parses
their lines (well-formed lines to the request table, the rest to the
quarantine) and writes them under a new run id. The run's ledger entry,
listing its files, is written last and is the commit point: the request
table is read through the ledger, so the output of a run that stopped
before committing is never visible and its files are simply taken again by
the next run. Every file therefore lands exactly once, however runs are
grouped, stopped or repeated.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators.weblog import REQUEST_COLUMNS, parse_access_log

_LEDGER = "log_file string, run string"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed ``(log_file, run)`` entries."""
    df = _read(spark, f"{table_dir.rstrip('/')}/ledger")
    return df.select("log_file", "run") if df is not None else spark.createDataFrame([], _LEDGER)


def ingest_new_files(spark: SparkSession, log: DataFrame, table_dir: str) -> dict:
    """Ingest every file of ``log`` (``value, log_file``) that is not yet committed.

    Returns the run id and the number of newly ingested files.
    """
    root = table_dir.rstrip("/")
    files = log.select("log_file").distinct()
    pending = files.join(ledger(spark, root).select("log_file"), "log_file", "left_anti").persist()
    try:
        n_files = pending.count()
        if n_files == 0:
            return {"run": None, "files": 0}
        run = f"r{time.strftime('%Y%m%d%H%M%S')}{uuid.uuid4().hex[:8]}"
        lines = log.join(pending, "log_file", "left_semi")
        requests, quarantine = parse_access_log(lines)
        requests.write.mode("overwrite").partitionBy("day").parquet(f"{root}/requests/run={run}")
        quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
        # Commit point: the ledger entry makes the run's output visible.
        # One file holds it, so it appears whole or not at all.
        pending.coalesce(1).write.mode("overwrite").parquet(f"{root}/ledger/run={run}")
        return {"run": run, "files": n_files}
    finally:
        pending.unpersist()


def ingested_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request table: of each run, only the files that its ledger entry names."""
    root = table_dir.rstrip("/")
    data = _read(spark, f"{root}/requests")
    if data is None:
        return parse_access_log(spark.createDataFrame([], "value string, log_file string"))[0]
    return data.join(ledger(spark, root), ["run", "log_file"], "left_semi").select(*REQUEST_COLUMNS)
