"""Labelled collision events: validation, clean events and per-feature summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.splits import assign_part, keyed_sample, number_copies
from strata.operators.stats import column_summary
from strata.sources.tables import COLLISION_FEATURES

EVENT_REASONS = ["bad_label", "null_feature", "non_finite", "kept"]
EVENT_COLUMNS = ["label"] + COLLISION_FEATURES


def event_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a raw event, or ``'kept'``."""
    feats = [F.col(c) for c in COLLISION_FEATURES]
    any_null = F.greatest(*[c.isNull() for c in feats])
    non_finite = F.greatest(*[F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False)) for c in feats])
    label_ok = F.coalesce(F.col("_c0").isin(0.0, 1.0), F.lit(False))
    reason = (F.when(~label_ok, F.lit("bad_label"))
              .when(any_null, F.lit("null_feature"))
              .when(non_finite, F.lit("non_finite"))
              .otherwise(F.lit("kept")))
    return raw.withColumn("reason", reason)


def clean_events(raw: DataFrame) -> DataFrame:
    """Kept events with ``_c0`` named ``label``; repeated rows stay repeated.

    The checks form one conjunction so the NULL tests reach the Parquet scan.
    """
    cond = F.col("_c0").isin(0.0, 1.0)
    for c in COLLISION_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    return raw.filter(cond).select(F.col("_c0").alias("label"), *COLLISION_FEATURES)


def quarantined_events(raw: DataFrame) -> DataFrame:
    return event_reason(raw).filter(F.col("reason") != "kept")


def validation_report(raw: DataFrame) -> DataFrame:
    """Events per outcome, always four rows."""
    tagged = event_reason(raw)
    wide = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in EVENT_REASONS])
    rows = [F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows")) for r in EVENT_REASONS]
    return wide.select(F.inline(F.array(*rows)))


def feature_summary(clean: DataFrame) -> DataFrame:
    """Per feature: count, mean, sample stddev, min, max and the mean per class."""
    extra = [
        ("mean_signal", lambda v: F.avg(F.when(F.col("label") == 1.0, v))),
        ("mean_background", lambda v: F.avg(F.when(F.col("label") == 0.0, v))),
    ]
    return column_summary(clean, COLLISION_FEATURES, "feature", extra, keep=["label"])


def split_events(clean: DataFrame, seed: int = 20, weights=(0.7, 0.3)) -> DataFrame:
    """Clean events with ``part`` 'train'/'test' and a ``copy`` number among identical rows."""
    numbered = number_copies(clean, EVENT_COLUMNS)
    return assign_part(numbered, EVENT_COLUMNS + ["copy"], seed, weights, ("train", "test"), salt="split")


def tuning_sample(split: DataFrame, fraction: float = 0.05, seed: int = 10) -> DataFrame:
    """Bernoulli sample of the training part only (keeps the ``copy`` key)."""
    train = split.filter(F.col("part") == "train")
    return keyed_sample(train, EVENT_COLUMNS + ["copy"], fraction, seed, salt="sample")
