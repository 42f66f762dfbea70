"""Streaming and incremental jobs run over a data folder.

Each query function streams (or ingests run by run) the folder's table into
a fresh work folder under the session's checkpoint root, runs to the end of
the available input, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.trees import train_boosted
from strata.session import new_work_dir
from strata.sources.tables import read_table, table_path
from strata.streaming import event_scoring, incremental, log_streams, ratings_upsert


def _run_log_stream(spark: SparkSession, data_dir: str, start, table, name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    # One state partition per core: these key spaces (slots, hours, files of one site) are modest.
    query = start(spark, table_path(data_dir, "access_log"), f"{work}/sink", f"{work}/checkpoint",
                  state_partitions=spark.sparkContext.defaultParallelism)
    query.awaitTermination()
    return table(spark, f"{work}/sink")


def access_log_stream_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_log_stream(spark, data_dir, log_streams.start_slot_counts, log_streams.slot_counts_table,
                           "slot-counts")


def access_log_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_log_stream(spark, data_dir, log_streams.start_hourly_counts, log_streams.hourly_counts_table,
                           "hourly-counts")


def access_log_stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_log_stream(spark, data_dir, log_streams.start_page_counts, log_streams.page_counts_table,
                           "page-counts")


def ratings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ratings-stream")
    query = ratings_upsert.start_ratings_upsert_stream(spark, table_path(data_dir, "ratings"), f"{work}/table",
                                                       f"{work}/checkpoint")
    query.awaitTermination()
    return ratings_upsert.current_ratings(spark, f"{work}/table")


def ratings_upsert_batches(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the ratings as ``batches`` hash-split batches, out of order and one twice."""
    work = new_work_dir(spark, "ratings-upsert")
    raw = read_table(spark, data_dir, "ratings")
    part = F.pmod(F.xxhash64("userId", "movieId", "rating", "timestamp"), F.lit(batches))
    order = list(range(batches))[::-1] + [0]
    for b in order:
        ratings_upsert.merge_batch(raw.filter(part == b), f"{work}/table", b)
    return ratings_upsert.current_ratings(spark, f"{work}/table")


def access_log_incremental_ingest(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Ingest the log's files in ``runs`` arrivals, each run re-offering the files seen before."""
    work = new_work_dir(spark, "log-ingest")
    log = read_table(spark, data_dir, "access_log")
    arrival = F.pmod(F.xxhash64("log_file"), F.lit(runs))
    for r in range(runs):
        incremental.ingest_new_files(spark, log.filter(arrival <= r), f"{work}/table")
    return incremental.ingested_requests(spark, f"{work}/table")


def collisions_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted trees once, then score all events with the saved model as a stream."""
    work = new_work_dir(spark, "event-scoring")
    train_boosted(read_table(spark, data_dir, "collisions")).save(f"{work}/model")
    event_scoring.start_event_scoring(spark, table_path(data_dir, "collisions"), f"{work}/model", f"{work}/events",
                                      f"{work}/checkpoint").awaitTermination()
    return event_scoring.scored_events(spark, f"{work}/events")
