"""Summary statistics and regression error metrics as single aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_metrics(df: DataFrame, label: str, prediction: str,
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """``rows``, ``rmse``, ``mae`` and ``mse`` of ``prediction`` against ``label``.

    All four come from one aggregate (one pass), unlike separate evaluator
    calls. With no rows the errors are NULL.
    """
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    ]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def column_summary(df: DataFrame, columns: Sequence[str], name_col: str = "feature",
                   extra: Sequence[tuple[str, Column]] = (), keep: Sequence[str] = ()) -> DataFrame:
    """One row per column: count, mean, sample stddev, min, max (plus ``extra`` aggregates).

    The columns are unpivoted into ``(name, value)`` pairs and aggregated by
    name: a single scan whose partial aggregate leaves one row per column and
    task before the shuffle, and a small generated aggregate (a wide
    aggregate over every column would be too large for code generation).
    ``extra`` aggregates are functions of the value column ``v`` and may use
    the ``keep`` columns carried along. A table without rows still gives one
    row per column, with count 0.
    """
    long = df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("v")) for c in columns])))
    aggs = [F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
            F.min("v").alias("min"), F.max("v").alias("max")]
    aggs += [make(F.col("v")).alias(name) for name, make in extra]
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias(name_col))
    return (names.join(F.broadcast(long.groupBy(name_col).agg(*aggs)), name_col, "left")
            .withColumn("count", F.coalesce("count", F.lit(0).cast("long"))))
