"""Rating validation, the clean-ratings reduction and per-movie statistics.

A rating row is valid when both ids are positive, the timestamp is present
and the rating is one of the ten half-star values. Clean ratings keep, per
(userId, movieId), the valid row with the latest timestamp and then the
highest rating. The reduction is a hash aggregate of the latest timestamp
of each star value per pair, so exact repeats and re-ratings collapse
map-side and no sort of the table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k

# The ten valid star values.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

REASONS = ["bad_id", "null_timestamp", "null_rating", "bad_rating", "superseded", "kept"]


def rating_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL for a valid row."""
    ids_ok = F.coalesce((F.col("userId") > 0) & (F.col("movieId") > 0), F.lit(False))
    reason = (F.when(~ids_ok, F.lit("bad_id"))
              .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
              .when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~F.col("rating").isin(*STAR_VALUES), F.lit("bad_rating")))
    return df.withColumn("reason", reason)


def valid_rating():
    """The validity rule as a plain conjunction, so Parquet scans can skip row groups with it."""
    return ((F.col("userId") > 0) & (F.col("movieId") > 0) & F.col("timestamp").isNotNull()
            & F.col("rating").isin(*STAR_VALUES))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Latest valid rating per (userId, movieId); ties on time go to the higher rating."""
    stars = list(enumerate(STAR_VALUES))
    latest = [F.max(F.when(F.col("rating") == v, F.col("timestamp"))).alias(f"t{i}") for i, v in stars]
    pairs = ratings.filter(valid_rating()).groupBy("userId", "movieId").agg(*latest)
    last = F.greatest(*[F.col(f"t{i}") for i, _ in stars])
    rating = F.coalesce(*[F.when(F.col(f"t{i}") == last, F.lit(v)) for i, v in reversed(stars)])
    return pairs.select("userId", "movieId", rating.alias("rating"), last.alias("timestamp"))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows with their reason."""
    return rating_reason(ratings).filter(F.col("reason").isNotNull())


def validation_report(ratings: DataFrame) -> DataFrame:
    """Rows per outcome: four rejection reasons, superseded and kept; always six rows."""
    tagged = rating_reason(ratings)
    pair = F.when(F.col("reason").isNull(), F.struct("userId", "movieId"))
    wide = tagged.agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS[:4]],
        F.count_if(F.col("reason").isNull()).alias("_valid"),
        F.count_distinct(pair).alias("kept"),
    )
    wide = wide.withColumn("superseded", F.col("_valid") - F.col("kept"))
    rows = [F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows")) for r in REASONS]
    return wide.select(F.inline(F.array(*rows)))


def movie_rating_stats(clean: DataFrame) -> DataFrame:
    """Per movie: count, mean, sample stddev, min, max rating and first/last timestamp."""
    return clean.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def movie_rating_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"),
                                        F.avg("rating").alias("mean_rating"))


def most_rated_movies(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k movies with the most clean ratings, ties to the smaller id."""
    ranked = top_k(movie_rating_counts(clean), k, [F.desc("ratings"), F.asc("movieId")], "movie_rank")
    return ranked.select("movie_rank", "movieId", "ratings", "mean_rating")


def movie_mean_baseline_error(clean: DataFrame) -> DataFrame:
    """Error of predicting each rating by its movie's mean clean rating.

    Ratings take only ten values, so one aggregate per movie counting each
    value determines the movie's mean and every error exactly. The ratings
    are shuffled once (by movie, after map-side counting) and never joined
    back to their means, so a movie holding a large share of all ratings
    costs nothing extra.
    """
    counts = clean.groupBy("movieId").agg(
        *[F.count_if(F.col("rating") == v).alias(f"n{i}") for i, v in enumerate(STAR_VALUES)])
    n = sum((F.col(f"n{i}") for i in range(len(STAR_VALUES))), F.lit(0))
    total = sum((F.col(f"n{i}") * F.lit(v) for i, v in enumerate(STAR_VALUES)), F.lit(0.0))
    per_movie = counts.select(*[f"n{i}" for i in range(len(STAR_VALUES))], n.alias("n"),
                              (total / n).alias("mean"))
    abs_err = sum((F.col(f"n{i}") * F.abs(F.lit(v) - F.col("mean")) for i, v in enumerate(STAR_VALUES)),
                  F.lit(0.0))
    sq_err = sum((F.col(f"n{i}") * (F.lit(v) - F.col("mean")) * (F.lit(v) - F.col("mean"))
                  for i, v in enumerate(STAR_VALUES)), F.lit(0.0))
    agg = per_movie.agg(F.sum("n").alias("rows"), F.sum(abs_err).alias("abs"), F.sum(sq_err).alias("sq"))
    return agg.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.sqrt(F.try_divide(F.col("sq"), F.col("rows"))).alias("rmse"),
        F.try_divide(F.col("abs"), F.col("rows")).alias("mae"),
        F.try_divide(F.col("sq"), F.col("rows")).alias("mse"),
    )
