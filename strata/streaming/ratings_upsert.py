"""A keyed current-ratings table maintained by batch merges or a stream.

The table holds one row per (userId, movieId): the latest valid rating, and of several at
that time the highest. This rule gives the same table when batches are merged twice, in any
order, or again after a stop. Invalid rows go to ``<table>/quarantine/batch=<id>``, which a
repeated batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators.ratings import clean_ratings, quarantined_ratings
from strata.sources.tables import RATINGS_SCHEMA, stream_source_path
from strata.streaming.keyed_table import merge_rows, read_rows

_ROW = "userId bigint, movieId bigint, rating double, timestamp bigint"


def merge_batch(batch: DataFrame, table_dir: str, batch_id: str | int) -> None:
    """Merge one batch of raw ratings into the table; merging it again changes nothing."""
    root = table_dir.rstrip("/")
    quarantined_ratings(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
    merge_rows(clean_ratings(batch), root, ["userId", "movieId"], _ROW, clean_ratings)


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: one row per (userId, movieId), the latest valid rating across all merged batches."""
    return read_rows(spark, table_dir, _ROW)


def start_ratings_upsert_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                                available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert ratings arriving as a stream of files into the keyed table, one merge per micro-batch."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(source))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, table_dir, f"s{bid}"))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
