"""Recommendation workload: cross-validated ALS, factors, clusters and their tag profiles.

Query functions take ``(spark, data_dir)``; the ``run_*`` functions are
batch entry points that write their tables and record finished fits so a
restarted run skips them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import recommend as M
from strata.operators.genome import clean_tag_scores, cluster_tag_relevance
from strata.operators.ratings import clean_ratings
from strata.plans.genome import load_clean_scores, load_tags
from strata.plans.progress import run_identity
from strata.plans.ratings import DEFAULT_SEED, folded_ratings, load_clean_ratings
from strata.sources.tables import RATINGS_SCHEMA, TAG_SCORES_SCHEMA, TAGS_SCHEMA, read_with_schema


def _folded(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return folded_ratings(load_clean_ratings(spark, data_dir), seed)


def als_cross_validation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Nine rows: rmse, mae, scored and dropped for each ALS setting and fold."""
    return M.cross_validate_als(spark, _folded(spark, data_dir, seed), M.ALS_SETTINGS, seed)


def als_cv_summary(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return M.cv_summary(als_cross_validation(spark, data_dir, seed))


def als_holdout_predictions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold-0 ratings scored by ALS (10, 10, 0.1) trained on folds 1 and 2."""
    folded = _folded(spark, data_dir, seed)
    train, test = folded.filter(F.col("fold") != 0), folded.filter(F.col("fold") == 0)
    model = M.fit_als(train, 10, 10, 0.1, seed)
    return M.predict_pairs(model, test)


def _full_model(spark: SparkSession, data_dir: str, seed: int):
    return M.fit_als(load_clean_ratings(spark, data_dir), 10, 10, 0.1, seed)


def als_item_factors(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return M.item_factors(_full_model(spark, data_dir, seed))


def movie_factor_clusters(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    # ALS keeps its fitted factors cached, so clustering reads them without refitting.
    return M.cluster_items(M.item_factors(_full_model(spark, data_dir, seed)), 25, seed)


def factor_cluster_tag_relevance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    members = movie_factor_clusters(spark, data_dir, seed)
    return cluster_tag_relevance(members, load_clean_scores(spark, data_dir))


def recommend_movies_per_user(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return M.recommend_top_k(_full_model(spark, data_dir, seed), 10)


def cluster_folds(folded: DataFrame, seed: int, folds=(0, 1, 2)) -> dict[int, DataFrame]:
    """For each fold the taste clusters (movieId, cluster) learned from the other folds.

    The folds are independent, so their fits run as concurrent Spark jobs.
    """
    folded = folded.persist()

    def one(fold: int) -> DataFrame:
        model = M.fit_als(folded.filter(F.col("fold") != fold), 10, 10, 0.1, seed)
        return M.cluster_items(M.item_factors(model), 25, seed)

    try:
        with ThreadPoolExecutor(max_workers=len(folds)) as pool:
            return dict(zip(folds, pool.map(one, folds)))
    finally:
        folded.unpersist()


def profile_folds(folded: DataFrame, clean_scores: DataFrame, tags: DataFrame, seed: int) -> DataFrame:
    """For each fold, the top tags of its three largest taste clusters."""
    parts = [M.describe_clusters(members, clean_scores, tags).withColumn("fold", F.lit(fold))
             for fold, members in cluster_folds(folded, seed).items()]
    return reduce(DataFrame.unionByName, parts).select(
        "fold", "cluster_rank", "size", "tag_rank", "tagId", "tag", "relevance", "items")


def als_cluster_stability(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each ordered pair of folds, how far their taste clusters agree."""
    members = {fold: found.persist() for fold, found in cluster_folds(_folded(spark, data_dir, seed), seed).items()}
    parts = [M.cluster_agreement(members[a], members[b]).select(F.lit(a).alias("fold_a"), F.lit(b).alias("fold_b"), "*")
             for a in members for b in members if a != b]
    return reduce(DataFrame.unionAll, parts)


def recommendation_ranking_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether top-ten lists hold the movie that each user rated last: the factor model against the most-rated movies."""
    train, held = M.hold_out_last(load_clean_ratings(spark, data_dir).persist())
    return M.ranking_report(train, held, M.fit_als(train, 10, 10, 0.1, seed))


def cluster_tag_profile(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return profile_folds(_folded(spark, data_dir, seed), load_clean_scores(spark, data_dir),
                         load_tags(spark, data_dir), seed)


# ---------------------------------------------------------------- entry points

def _read_rows(spark: SparkSession, path: str):
    """Rows of every recorded one-row table below ``path`` (none when nothing is recorded)."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path).collect()
    except Exception as exc:  # missing folder: nothing recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise


def run_als_cross_validation(spark: SparkSession, ratings_path: str, output_dir: str,
                             seed: int = DEFAULT_SEED) -> dict:
    """Cross-validate the three ALS settings and write the fold metrics and their summary.

    Each finished fit is written at once as a one-row table under
    ``<output_dir>/fits``, in a folder for these ratings and this seed; a
    restarted run reads those and fits only the rest.
    """
    out = output_dir.rstrip("/")
    clean = clean_ratings(read_with_schema(spark, ratings_path, RATINGS_SCHEMA))
    fits = f"{out}/fits/{run_identity(clean, seed)}"
    done = {(r["rank"], r["max_iter"], float(r["reg_param"]), r["fold"]): r.asDict()
            for r in _read_rows(spark, fits)}

    fitted = []

    def record(row: dict) -> None:
        fitted.append(row)
        # Folder names avoid '=' so they are not read back as partition columns.
        name = f"fit-rank{row['rank']}-iter{row['max_iter']}-reg{row['reg_param']}-fold{row['fold']}"
        spark.createDataFrame([tuple(row[c] for c in ["rank", "max_iter", "reg_param", "fold", "rmse", "mae",
                                                       "scored", "dropped"])], M.CV_SCHEMA) \
            .coalesce(1).write.mode("overwrite").parquet(f"{fits}/{name}")

    metrics = M.cross_validate_als(spark, folded_ratings(clean, seed), M.ALS_SETTINGS, seed, done=done,
                                   on_result=record)
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{out}/fold_metrics")
    M.cv_summary(spark.read.parquet(f"{out}/fold_metrics")).coalesce(1).write.mode("overwrite").parquet(f"{out}/summary")
    return {"fold_metrics": f"{out}/fold_metrics", "summary": f"{out}/summary", "fits_run": len(fitted)}


def run_cluster_tag_profile(spark: SparkSession, ratings_path: str, scores_path: str, tags_path: str,
                            output_dir: str, seed: int = DEFAULT_SEED) -> str:
    """Write the per-fold cluster tag profiles from raw ratings, tag scores and tag names."""
    clean = clean_ratings(read_with_schema(spark, ratings_path, RATINGS_SCHEMA))
    tags = read_with_schema(spark, tags_path, TAGS_SCHEMA)
    scores = clean_tag_scores(read_with_schema(spark, scores_path, TAG_SCORES_SCHEMA), tags)
    out = f"{output_dir.rstrip('/')}/cluster_tag_profile"
    profile_folds(folded_ratings(clean, seed), scores, tags, seed).write.mode("overwrite").parquet(out)
    return out


def run_recommendations(spark: SparkSession, ratings_path: str, output_dir: str, seed: int = DEFAULT_SEED) -> str:
    """Write each user's ten best-scored movies from ALS on all clean ratings."""
    clean = clean_ratings(read_with_schema(spark, ratings_path, RATINGS_SCHEMA))
    out = f"{output_dir.rstrip('/')}/recommendations"
    M.recommend_top_k(M.fit_als(clean, 10, 10, 0.1, seed), 10).write.mode("overwrite").parquet(out)
    return out
