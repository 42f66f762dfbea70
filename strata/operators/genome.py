"""Tag-genome operators: clean tag scores, tag rankings and group tag profiles.

Relevances carry five decimals; sums are taken exactly as integers of
1e-5 units and converted back to double once, so a profile does not depend
on the order in which a distributed sum adds its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k, top_k_per_group

SCORE_REASONS = ["bad_movie", "null_relevance", "out_of_range", "unknown_tag"]


def relevance_units(col: Column) -> Column:
    """Relevance as an exact count of 1e-5 units."""
    return F.round(col * 100000).cast("long")


def units_to_relevance(col: Column) -> Column:
    return col.cast("double") / F.lit(100000.0)


def score_reason(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed check) to each score row; NULL when valid.

    Only the distinct ids of the tags are joined; Spark broadcasts them while they are small.
    """
    known = tags.select(F.col("tagId").alias("_tag")).distinct()
    joined = scores.join(known, scores["tagId"] == known["_tag"], "left")
    reason = (F.when(~F.coalesce(F.col("movieId") > 0, F.lit(False)), F.lit("bad_movie"))
              .when(F.col("relevance").isNull(), F.lit("null_relevance"))
              .when((F.col("relevance") < 0) | (F.col("relevance") > 1) | F.isnan("relevance"), F.lit("out_of_range"))
              .when(F.col("_tag").isNull(), F.lit("unknown_tag")))
    return joined.withColumn("reason", reason).drop("_tag")


def clean_tag_scores(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """One valid score per (movieId, tagId); the largest when a pair disagrees.

    The range checks are a plain conjunction (pushed to the Parquet scan);
    known tag ids are kept by a semi-join with the tags.
    """
    in_range = ((F.col("movieId") > 0) & (F.col("relevance") >= 0) & (F.col("relevance") <= 1)
                & ~F.isnan("relevance"))
    known = tags.select("tagId").distinct()
    valid = scores.filter(in_range).join(known, "tagId", "left_semi")
    return valid.groupBy("movieId", "tagId").agg(F.max("relevance").alias("relevance"))


def quarantined_scores(scores: DataFrame, tags: DataFrame) -> DataFrame:
    return score_reason(scores, tags).filter(F.col("reason").isNotNull())


def with_tag_names(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Attach ``tag`` names as written (NULL for an unknown id)."""
    names = tags.select("tagId", "tag").dropDuplicates(["tagId"])
    return df.join(names, "tagId", "left")


def top_tags_per_movie(clean_scores: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """The k most relevant tags of each scored movie, ties to the smaller tag id."""
    ranked = top_k_per_group(clean_scores, ["movieId"], k,
                             [F.desc("relevance"), F.asc("tagId")], "tag_rank")
    return with_tag_names(ranked, tags).select("movieId", "tag_rank", "tagId", "tag", "relevance")


def group_tag_profile(group: DataFrame, clean_scores: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """Tags with the highest summed relevance over a bounded group of movies.

    ``group`` holds ``movieId`` for a small, size-bounded set (a top-k
    selection), so it is broadcast into the semi-join.
    """
    movies = group.agg(F.count(F.lit(1)).alias("movies"))
    scored = clean_scores.join(F.broadcast(group.select("movieId")), "movieId", "left_semi")
    per_tag = scored.groupBy("tagId").agg(
        F.sum(relevance_units(F.col("relevance"))).alias("_units"),
        F.count(F.lit(1)).alias("items"))
    per_tag = per_tag.select("tagId", units_to_relevance(F.col("_units")).alias("relevance_sum"), "items")
    ranked = top_k(per_tag, k, [F.desc("relevance_sum"), F.asc("tagId")], "tag_rank")
    return (with_tag_names(ranked, tags).crossJoin(F.broadcast(movies))
            .select("tag_rank", "tagId", "tag", "relevance_sum", "items", "movies"))


def movies_missing_tag_scores(clean_ratings: DataFrame, clean_scores: DataFrame) -> DataFrame:
    """Rated movies with no clean tag score, with their clean rating counts."""
    counts = clean_ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    scored = clean_scores.select("movieId").distinct()
    return counts.join(scored, "movieId", "left_anti").select("movieId", "ratings")


def cluster_tag_relevance(members: DataFrame, clean_scores: DataFrame) -> DataFrame:
    """Per cluster and tag: cluster size, summed relevance and scored-movie count.

    ``members`` is ``(movieId, cluster)``, one row per movie. Its size grows
    with the catalogue, so the join strategy is left to adaptive execution
    (broadcast when the measured side is small, sort-merge otherwise).
    """
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    joined = clean_scores.join(members, "movieId")
    per_tag = joined.groupBy("cluster", "tagId").agg(
        F.sum(relevance_units(F.col("relevance"))).alias("_units"),
        F.count(F.lit(1)).alias("items"))
    # At most k clusters: a bounded broadcast.
    return (per_tag.join(F.broadcast(sizes), "cluster")
            .select("cluster", "size", "tagId", units_to_relevance(F.col("_units")).alias("relevance"), "items"))
