"""Tag-genome jobs: clean tag scores, top tags per movie and tag profiles of movie groups.

Query functions take ``(spark, data_dir)``; ``run_tag_genome_ingest`` writes
clean scores, tag names and the quarantine. SQL constants restate the
deterministic results over tables named ``ratings``, ``tag_scores`` and
``tags``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import genome as G
from strata.operators import ratings as R
from strata.operators.similarity import most_similar
from strata.plans.ratings import CLEAN_RATINGS_SQL, load_clean_ratings
from strata.sources.tables import TAG_SCORES_SCHEMA, TAGS_SCHEMA, read_table, read_with_schema


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tags")


def load_clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.clean_tag_scores(read_table(spark, data_dir, "tag_scores"), load_tags(spark, data_dir))


def tag_genome_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tag scores: valid rows, one per (movieId, tagId)."""
    return load_clean_scores(spark, data_dir)


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_tags_per_movie(load_clean_scores(spark, data_dir), load_tags(spark, data_dir), 3)


def popular_movie_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 tags by summed relevance over the 20 most-rated movies."""
    group = R.most_rated_movies(load_clean_ratings(spark, data_dir), 20)
    return G.group_tag_profile(group, load_clean_scores(spark, data_dir), load_tags(spark, data_dir), 10)


def movies_missing_tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.movies_missing_tag_scores(load_clean_ratings(spark, data_dir), load_clean_scores(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most like each scored movie by their whole tag profile."""
    scores = load_clean_scores(spark, data_dir)
    found = most_similar(scores.select(F.col("movieId").alias("item"), F.col("tagId").alias("feature"), F.col("relevance").alias("value")))
    return found.select(F.col("item").alias("movieId"), F.col("rank").alias("similar_rank"),
                        F.col("neighbour").alias("similar_movieId"), "similarity")


def run_tag_genome_ingest(spark: SparkSession, scores_path: str, tags_path: str, output_dir: str) -> dict:
    """Read both tables with explicit schemas; write clean scores, tag names and the quarantine."""
    scores = read_with_schema(spark, scores_path, TAG_SCORES_SCHEMA)
    tags = read_with_schema(spark, tags_path, TAGS_SCHEMA)
    out = output_dir.rstrip("/")
    G.clean_tag_scores(scores, tags).write.mode("overwrite").parquet(f"{out}/tag_scores")
    G.quarantined_scores(scores, tags).write.mode("overwrite").parquet(f"{out}/quarantine")
    tags.write.mode("overwrite").parquet(f"{out}/tags")
    kept = spark.read.parquet(f"{out}/tag_scores").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"read": scores.count(), "quarantined": quarantined, "kept": kept}


# --------------------------------------------------------------- SQL oracles

# Valid score rows reduced to one per (movieId, tagId), the largest relevance kept.
CLEAN_SCORES_SQL = """
clean_scores AS (
  SELECT movieId, tagId, max(relevance) AS relevance FROM tag_scores
  WHERE coalesce(movieId > 0, false) AND relevance IS NOT NULL AND NOT isnan(relevance)
    AND relevance >= 0 AND relevance <= 1 AND tagId IN (SELECT tagId FROM tags)
  GROUP BY movieId, tagId
)"""

TAG_GENOME_INGEST_SQL = f"WITH {CLEAN_SCORES_SQL} SELECT * FROM clean_scores"

TOP_TAGS_PER_MOVIE_SQL = f"""WITH {CLEAN_SCORES_SQL},
r AS (SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY relevance DESC, tagId) AS INTEGER) AS tag_rank,
             tagId, relevance FROM clean_scores)
SELECT r.movieId, r.tag_rank, r.tagId, t.tag, r.relevance
FROM r LEFT JOIN tags t USING (tagId) WHERE r.tag_rank <= 3"""

POPULAR_MOVIE_TAG_PROFILE_SQL = f"""WITH {CLEAN_RATINGS_SQL}, {CLEAN_SCORES_SQL},
c AS (SELECT movieId, count(*) AS ratings FROM clean_ratings GROUP BY movieId),
g AS (SELECT movieId FROM (SELECT movieId, row_number() OVER (ORDER BY ratings DESC, movieId) AS rk FROM c) WHERE rk <= 20),
p AS (SELECT tagId, sum(CAST(round(relevance * 100000) AS BIGINT)) / 100000.0 AS relevance_sum, count(*) AS items
      FROM clean_scores WHERE movieId IN (SELECT movieId FROM g) GROUP BY tagId),
r AS (SELECT CAST(row_number() OVER (ORDER BY relevance_sum DESC, tagId) AS INTEGER) AS tag_rank, * FROM p)
SELECT r.tag_rank, r.tagId, t.tag, CAST(r.relevance_sum AS DOUBLE) AS relevance_sum, r.items,
       (SELECT count(*) FROM g) AS movies
FROM r LEFT JOIN tags t USING (tagId) WHERE r.tag_rank <= 10"""

MOVIES_MISSING_TAG_SCORES_SQL = f"""WITH {CLEAN_RATINGS_SQL}, {CLEAN_SCORES_SQL}
SELECT movieId, count(*) AS ratings FROM clean_ratings
WHERE movieId NOT IN (SELECT movieId FROM clean_scores) GROUP BY movieId"""

SIMILAR_MOVIES_SQL = f"""WITH {CLEAN_SCORES_SQL},
n AS (SELECT movieId, sqrt(sum(relevance * relevance)) AS length FROM clean_scores GROUP BY movieId HAVING max(relevance) > 0),
d AS (SELECT a.movieId AS a, b.movieId AS b, sum(a.relevance * b.relevance) AS product
      FROM clean_scores a JOIN clean_scores b USING (tagId) GROUP BY a.movieId, b.movieId),
s AS (SELECT x.movieId, y.movieId AS other, round(coalesce(product, 0) / (x.length * y.length), 6) AS similarity
      FROM n x JOIN n y ON x.movieId <> y.movieId LEFT JOIN d ON d.a = x.movieId AND d.b = y.movieId),
r AS (SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, other) AS INTEGER) AS similar_rank,
             other AS similar_movieId, similarity FROM s)
SELECT * FROM r WHERE similar_rank <= 10"""
