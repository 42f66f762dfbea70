"""Collision-event jobs: ingest, validation, feature summaries, ROC screens and splits.

Query functions take ``(spark, data_dir)`` and read the ``collisions``
table (header-less layout: ``_c0`` label, ``_c1``..``_c28`` features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import events as E
from strata.operators.auc import exact_auc, sketched_feature_auc
from strata.sources.tables import COLLISION_FEATURES, COLLISIONS_SCHEMA, read_table, read_with_schema

SPLIT_SEED = 20
SAMPLE_SEED = 10


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clean_events(read_table(spark, data_dir, "collisions"))


def collisions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_events(spark, data_dir)


def collisions_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.validation_report(read_table(spark, data_dir, "collisions"))


def collisions_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.feature_summary(load_clean_events(spark, data_dir))


def _feature_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f,) for f in COLLISION_FEATURES], "feature string")


def _screen(spark: SparkSession, per_feature: DataFrame, clean: DataFrame) -> DataFrame:
    totals = clean.agg(F.count_if(F.col("label") == 1.0).alias("signal"),
                       F.count_if(F.col("label") == 0.0).alias("background"))
    return (_feature_rows(spark).join(per_feature, "feature", "left").crossJoin(F.broadcast(totals))
            .select("feature", F.when((F.col("signal") > 0) & (F.col("background") > 0), F.col("auc")).alias("auc"),
                    "signal", "background"))


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each feature used alone as the score."""
    clean = load_clean_events(spark, data_dir)
    long = clean.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in COLLISION_FEATURES])))
    return _screen(spark, exact_auc(long, "score", "label", "feature").select(F.col("g").alias("feature"), "auc"), clean)


def approx_feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each feature from quantile sketches of bounded size, for very large event tables."""
    clean = load_clean_events(spark, data_dir)
    return _screen(spark, sketched_feature_auc(clean, COLLISION_FEATURES, "label"), clean)


def split_clean_events(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return E.split_events(load_clean_events(spark, data_dir), seed)


def collisions_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean event once, with its part ('train' 70%, 'test' 30%, seed 20)."""
    return split_clean_events(spark, data_dir).select(*E.EVENT_COLUMNS, "part")


def collisions_tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5% tuning sample (seed 10) of the training events."""
    return E.tuning_sample(split_clean_events(spark, data_dir), 0.05, SAMPLE_SEED).select(*E.EVENT_COLUMNS)


def run_collisions_ingest(spark: SparkSession, input_path: str, output_dir: str) -> dict:
    """Read events with an explicit 29-column schema; write clean events and the quarantine."""
    raw = read_with_schema(spark, input_path, COLLISIONS_SCHEMA, header=False)
    out = output_dir.rstrip("/")
    E.clean_events(raw).write.mode("overwrite").parquet(f"{out}/events")
    E.quarantined_events(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/events").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"read": raw.count(), "kept": kept, "quarantined": quarantined}


# --------------------------------------------------------------- SQL oracles

_FEATS = ", ".join(COLLISION_FEATURES)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in COLLISION_FEATURES)
_ANY_NON_FINITE = " OR ".join(f"NOT isfinite({c})" for c in COLLISION_FEATURES)

# Clean events: label 0 or 1, no NULL, NaN or infinite feature.
CLEAN_EVENTS_SQL = f"""
clean_events AS (
  SELECT _c0 AS label, {_FEATS} FROM collisions
  WHERE _c0 IN (0.0, 1.0) AND NOT ({_ANY_NULL}) AND NOT ({_ANY_NON_FINITE})
)"""

COLLISIONS_INGEST_SQL = f"WITH {CLEAN_EVENTS_SQL} SELECT * FROM clean_events"

COLLISIONS_VALIDATION_REPORT_SQL = f"""WITH tagged AS (
  SELECT CASE WHEN _c0 IS NULL OR _c0 NOT IN (0.0, 1.0) THEN 'bad_label'
              WHEN {_ANY_NULL} THEN 'null_feature'
              WHEN {_ANY_NON_FINITE} THEN 'non_finite' ELSE 'kept' END AS reason FROM collisions),
names AS (SELECT * FROM (VALUES ('bad_label'), ('null_feature'), ('non_finite'), ('kept')) t(reason))
SELECT n.reason, CAST(count(t.reason) AS BIGINT) AS rows FROM names n LEFT JOIN tagged t USING (reason) GROUP BY n.reason"""

COLLISIONS_FEATURE_SUMMARY_SQL = f"""WITH {CLEAN_EVENTS_SQL},
long AS (UNPIVOT clean_events ON {_FEATS} INTO NAME feature VALUE v)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       avg(v) FILTER (WHERE label = 1.0) AS mean_signal, avg(v) FILTER (WHERE label = 0.0) AS mean_background
FROM long GROUP BY feature"""

FEATURE_AUC_SCREEN_SQL = f"""WITH {CLEAN_EVENTS_SQL},
long AS (UNPIVOT clean_events ON {_FEATS} INTO NAME feature VALUE score),
c AS (SELECT feature, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM long GROUP BY feature, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT feature, sum(pos * (below + 0.5 * neg)) AS num, sum(pos) AS p, sum(neg) AS n FROM r GROUP BY feature),
t AS (SELECT count(*) FILTER (WHERE label = 1.0) AS signal, count(*) FILTER (WHERE label = 0.0) AS background FROM clean_events),
names AS (SELECT '_c' || CAST(range AS VARCHAR) AS feature FROM range(1, 29))
SELECT names.feature, CASE WHEN t.signal > 0 AND t.background > 0 THEN CAST(a.num AS DOUBLE) / (a.p * a.n) END AS auc,
       t.signal, t.background
FROM names LEFT JOIN a USING (feature), t"""
