"""Score collision events with a saved classifier as they arrive."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources.tables import COLLISION_FEATURES, COLLISIONS_SCHEMA, stream_source_path

SCORED = "label double, " + ", ".join(f"{c} double" for c in COLLISION_FEATURES) + ", signal_probability double, predicted double"


def score_events(raw: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Add the probability of a signal and the predicted class to raw events, named and ordered as in SCORED.

    ``quarantined`` marks events with a feature that is null, NaN or infinite; they get no
    score. The label is passed through and never read. Works on streams and on tables.
    """
    finite = [F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in COLLISION_FEATURES]
    usable = F.least(*finite)
    # The model accepts no missing value, so events without a score are given zeros.
    features = F.array(*[F.when(ok, F.col(c)).otherwise(0.0) for ok, c in zip(finite, COLLISION_FEATURES)])
    scored = model.transform(raw.withColumn("features", array_to_vector(features)))
    probability = F.when(usable, vector_to_array("probability")[1])
    return scored.select(F.col("_c0").alias("label"), *COLLISION_FEATURES, probability.alias("signal_probability"),
                         F.when(probability > 0.5, 1.0).when(usable, 0.0).alias("predicted"), (~usable).alias("quarantined"))


def start_event_scoring(spark: SparkSession, source: str, model_dir: str, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score events of a growing folder with the model saved in ``model_dir``.

    The file sink lists each finished micro-batch once, and the checkpoint remembers which files
    were read. So a restarted stream neither loses nor doubles an event.
    """
    reader = spark.readStream.schema(COLLISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scored = score_events(reader.parquet(stream_source_path(source)), GBTClassificationModel.load(model_dir))
    writer = (scored.writeStream.format("parquet").partitionBy("quarantined").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read(spark: SparkSession, output_dir: str, quarantined: bool) -> DataFrame:
    rows = spark.read.schema(f"{SCORED}, quarantined boolean").parquet(output_dir)
    return rows.filter(F.col("quarantined") == quarantined).drop("quarantined")


def scored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """All events scored so far."""
    return _read(spark, output_dir, False)


def quarantined_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """All events without a score so far, as they came."""
    return _read(spark, output_dir, True).drop("signal_probability", "predicted")
