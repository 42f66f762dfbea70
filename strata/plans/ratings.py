"""Rating jobs: validation, clean ratings, per-movie statistics and folds.

Query functions take ``(spark, data_dir)`` and read the ``ratings`` table.
``run_ratings_ingest`` is the batch entry point that writes clean ratings
and the quarantine. SQL constants state the same results over a table named
``ratings`` for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import ratings as R
from strata.operators.splits import assign_folds
from strata.sources.tables import RATINGS_SCHEMA, read_table, read_with_schema


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_ratings(read_table(spark, data_dir, "ratings"))


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings: the latest valid rating per user and movie."""
    return load_clean_ratings(spark, data_dir)


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validation_report(read_table(spark, data_dir, "ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_rating_stats(load_clean_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_rated_movies(load_clean_ratings(spark, data_dir), 20)


def movie_mean_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_mean_baseline_error(load_clean_ratings(spark, data_dir))


def folded_ratings(clean: DataFrame, seed: int) -> DataFrame:
    """Clean ratings with fold 0, 1 or 2 (probabilities 0.33, 0.33, 0.34) keyed by the pair."""
    return assign_folds(clean, ["userId", "movieId"], seed, (0.33, 0.33, 0.34))


DEFAULT_SEED = 42


def ratings_fold_assignment(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return folded_ratings(load_clean_ratings(spark, data_dir), seed)


def run_ratings_ingest(spark: SparkSession, input_path: str, output_dir: str) -> dict:
    """Read raw ratings with an explicit schema; write clean ratings and the quarantine.

    Writes ``<output_dir>/clean`` and ``<output_dir>/quarantine`` (rows plus
    ``reason``); returns read, quarantined and kept counts.
    """
    raw = read_with_schema(spark, input_path, RATINGS_SCHEMA)
    out = output_dir.rstrip("/")
    R.clean_ratings(raw).write.mode("overwrite").parquet(f"{out}/clean")
    R.quarantined_ratings(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/clean").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"read": raw.count(), "quarantined": quarantined, "kept": kept}


# --------------------------------------------------------------- SQL oracles

# Valid rows reduced to the latest rating per (userId, movieId).
CLEAN_RATINGS_SQL = """
valid_ratings AS (
  SELECT userId, movieId, rating, timestamp FROM ratings
  WHERE coalesce(userId > 0 AND movieId > 0, false) AND timestamp IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), clean_ratings AS (
  SELECT userId, movieId, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
    FROM valid_ratings) WHERE rn = 1
)"""

RATINGS_INGEST_SQL = f"WITH {CLEAN_RATINGS_SQL} SELECT * FROM clean_ratings"

RATINGS_VALIDATION_REPORT_SQL = f"""WITH {CLEAN_RATINGS_SQL},
tagged AS (
  SELECT CASE WHEN NOT coalesce(userId > 0 AND movieId > 0, false) THEN 'bad_id'
              WHEN timestamp IS NULL THEN 'null_timestamp'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating' END AS reason
  FROM ratings),
counts AS (
  SELECT reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'kept', (SELECT count(*) FROM clean_ratings)
  UNION ALL SELECT 'superseded', (SELECT count(*) FROM valid_ratings) - (SELECT count(*) FROM clean_ratings)),
names AS (SELECT * FROM (VALUES ('bad_id'), ('null_timestamp'), ('null_rating'), ('bad_rating'), ('superseded'), ('kept')) t(reason))
SELECT names.reason, CAST(coalesce(sum(counts.n), 0) AS BIGINT) AS rows
FROM names LEFT JOIN counts ON names.reason = counts.reason GROUP BY names.reason"""

MOVIE_RATING_STATS_SQL = f"""WITH {CLEAN_RATINGS_SQL}
SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM clean_ratings GROUP BY movieId"""

MOST_RATED_MOVIES_SQL = f"""WITH {CLEAN_RATINGS_SQL},
c AS (SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating FROM clean_ratings GROUP BY movieId),
r AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movieId) AS INTEGER) AS movie_rank, * FROM c)
SELECT movie_rank, movieId, ratings, mean_rating FROM r WHERE movie_rank <= 20"""

MOVIE_MEAN_BASELINE_ERROR_SQL = f"""WITH {CLEAN_RATINGS_SQL},
m AS (SELECT movieId, avg(rating) AS mean FROM clean_ratings GROUP BY movieId),
e AS (SELECT c.rating - m.mean AS err FROM clean_ratings c JOIN m USING (movieId))
SELECT count(*) AS rows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae, avg(err * err) AS mse FROM e"""
