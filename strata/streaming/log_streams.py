"""Running web-log counts with Structured Streaming.

Lines are read as a stream of files (``readStream``), parsed with the same
column expressions as the batch reports, and counted by a stateful
streaming aggregation in update mode. The state store holds one running
total per key (6 slots, one per hour window, one per HTML file) and is
checkpointed with the source offsets; each micro-batch's updated totals are
merged into a table with one row per key. Totals only grow, so the largest is the
latest, and a repeated micro-batch changes nothing.

No watermark is set, so a line counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.logs import SLOTS, add_html_file, add_stamp, slot_label
from strata.sources.tables import ACCESS_LOG_SCHEMA, stream_source_path
from strata.streaming.keyed_table import merge_rows, read_rows

SLOT_TOTALS = "slot string, requests bigint"
HOUR_TOTALS = "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint"
PAGE_TOTALS = "file string, requests bigint"


def _merge_totals(sink_dir: str, schema: str, buckets: int):
    """A ``foreachBatch`` function that merges running totals, the last column, by all other columns."""
    *keys, total = [field.split()[0] for field in schema.split(", ")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, sink_dir, keys, schema, lambda rows: rows.groupBy(*keys).agg(F.max(total).alias(total)), buckets)

    return merge


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def _start(counts: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool, name: str, schema: str,
           state_partitions: int | None = None, buckets: int = 1) -> StreamingQuery:
    """Start the update-mode query; ``state_partitions`` fixes its number of state-store partitions.

    The state partitioning of a streaming aggregation is taken from the
    session's shuffle setting when the query first starts and kept in its
    checkpoint; a small key space (six slots) wants few partitions, a large
    one (every HTML file) many.
    """
    writer = (counts.writeStream.outputMode("update").foreachBatch(_merge_totals(sink_dir, schema, buckets))
              .option("checkpointLocation", checkpoint_dir).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return writer.start()
    spark = counts.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_slot_counts(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Running valid-request totals per four-hour slot."""
    lines = read_log_stream(spark, source, max_files_per_trigger)
    hours = add_stamp(lines.select("value")).select("hour").filter(F.col("hour").isNotNull())
    counts = hours.groupBy(slot_label(F.col("hour")).alias("slot")).agg(F.count(F.lit(1)).alias("requests"))
    return _start(counts, sink_dir, checkpoint_dir, available_now, f"slot_counts_{abs(hash(sink_dir))}",
                  SLOT_TOTALS, state_partitions)


def start_hourly_counts(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running valid-request totals per one-hour event-time window of the line's own stamp."""
    lines = read_log_stream(spark, source, max_files_per_trigger)
    stamped = add_stamp(lines.select("value")).select("day", "hour")
    stamped = stamped.filter(F.col("day").isNotNull()).select(
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"),
                             F.lit(0), F.lit(0)).alias("event_time"))
    counts = stamped.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
    return _start(counts, sink_dir, checkpoint_dir, available_now, f"hourly_counts_{abs(hash(sink_dir))}",
                  HOUR_TOTALS, state_partitions)


def start_page_counts(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Running request totals per HTML file name."""
    lines = read_log_stream(spark, source, max_files_per_trigger)
    files = add_html_file(lines.select("value")).select("file").filter(F.col("file").isNotNull())
    counts = files.groupBy("file").agg(F.count(F.lit(1)).alias("requests"))
    return _start(counts, sink_dir, checkpoint_dir, available_now, f"page_counts_{abs(hash(sink_dir))}",
                  PAGE_TOTALS, state_partitions, 16)


def slot_counts_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current slot totals, always six rows (0 for a slot not seen yet)."""
    latest = read_rows(spark, sink_dir, SLOT_TOTALS)
    slots = spark.createDataFrame([(label,) for label, _, _ in SLOTS], "slot string")
    return slots.join(latest, "slot", "left").select(
        "slot", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"))


def hourly_counts_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_rows(spark, sink_dir, HOUR_TOTALS)


def page_counts_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_rows(spark, sink_dir, PAGE_TOTALS)
