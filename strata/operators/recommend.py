"""Matrix-factorisation recommendation: ALS fits, fold scoring, factors, clusters.

ALS, k-means and the all-users recommender are MLlib's distributed
implementations; these functions fix their settings, keep ids typed, and
compute every metric in one aggregate per fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.factor_scores import count_better, top_items
from strata.operators.genome import cluster_tag_relevance, with_tag_names
from strata.operators.layout import materialize, sized_partitions
from strata.operators.ranking import top_k_per_group
from strata.operators.splits import fold_train_test
from strata.operators.stats import error_metrics

# (rank, iterations, regularisation) of the three compared ALS settings.
ALS_SETTINGS = [(10, 10, 0.1), (5, 5, 0.1), (15, 5, 0.3)]

RATINGS_PER_BLOCK = 1_000_000


def als_blocks(ratings: int) -> int:
    """Blocks of users and of movies for so many ratings: MLlib's ten, and more for each further million."""
    return max(10, -(-ratings // RATINGS_PER_BLOCK))


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 42):
    """Explicit-feedback ALS with unconstrained factors; ids must fit in 32 bits.

    The number of blocks, and so of tasks, follows the number of ratings.
    """
    from pyspark.ml.recommendation import ALS

    data = train.select(F.col("userId").cast("int").alias("userId"),
                        F.col("movieId").cast("int").alias("movieId"), "rating").persist()
    try:
        blocks = als_blocks(data.count())
        return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="userId", itemCol="movieId",
                   ratingCol="rating", nonnegative=False, implicitPrefs=False, coldStartStrategy="drop",
                   numUserBlocks=blocks, numItemBlocks=blocks).fit(data)
    finally:
        data.unpersist()


def predict_pairs(model, pairs: DataFrame) -> DataFrame:
    """Unclipped predictions for pairs whose user and movie were both trained; others dropped."""
    typed = pairs.select(F.col("userId").cast("int").alias("userId"),
                         F.col("movieId").cast("int").alias("movieId"), "rating")
    scored = model.transform(typed)
    return scored.select(F.col("userId").cast("bigint").alias("userId"),
                         F.col("movieId").cast("bigint").alias("movieId"), "rating", "prediction")


def evaluate_fold(folded: DataFrame, fold: int, setting: tuple[int, int, float], seed: int) -> dict:
    """Fit one setting on the other folds and score fold ``fold``: rmse, mae, scored, dropped."""
    rank, max_iter, reg = setting
    train, test = fold_train_test(folded, fold)
    model = fit_als(train, rank, max_iter, reg, seed)
    preds = predict_pairs(model, test)
    m = error_metrics(preds, "rating", "prediction").first()
    size = test.count()
    return {"rank": rank, "max_iter": max_iter, "reg_param": float(reg), "fold": fold,
            "rmse": m["rmse"], "mae": m["mae"], "scored": int(m["rows"]), "dropped": int(size - m["rows"])}


CV_SCHEMA = ("rank int, max_iter int, reg_param double, fold int, rmse double, mae double, "
             "scored bigint, dropped bigint")


def cross_validate_als(spark: SparkSession, folded: DataFrame, settings: Sequence = ALS_SETTINGS,
                       seed: int = 42, folds: Iterable[int] = (0, 1, 2), done: dict | None = None,
                       on_result=None, parallelism: int = 3) -> DataFrame:
    """Fold metrics of every setting on shared folds: one row per (setting, fold).

    ``done`` maps ``(rank, max_iter, reg, fold)`` to already finished rows,
    which are not refitted; ``on_result`` is called with each new row so a
    caller can record it durably. Independent fits run as concurrent Spark
    jobs (``parallelism`` at a time).
    """
    done = dict(done or {})
    folded = folded.persist()
    try:
        todo = [(s, f) for s in settings for f in folds if (s[0], s[1], float(s[2]), f) not in done]

        def run(item):
            setting, fold = item
            row = evaluate_fold(folded, fold, setting, seed)
            if on_result is not None:
                on_result(row)
            return row

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(done.values()) + list(pool.map(run, todo))
    finally:
        folded.unpersist()
    cols = ["rank", "max_iter", "reg_param", "fold", "rmse", "mae", "scored", "dropped"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CV_SCHEMA)


def cv_summary(metrics: DataFrame) -> DataFrame:
    """Per setting and metric: fold count, mean, sample stddev, min and max."""
    long = metrics.select("rank", "max_iter", "reg_param", F.inline(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("v")),
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("v")))))
    return long.groupBy("rank", "max_iter", "reg_param", "metric").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def item_factors(model) -> DataFrame:
    """``(movieId bigint, features array<float>)``, one row per trained movie."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("movieId"), "features")


def cluster_items(factors: DataFrame, k: int = 25, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """k-means (Euclidean) on unscaled factors: ``(movieId, cluster)``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = factors.select("movieId", array_to_vector("features").alias("vec"))
    # Placed and ordered by movie so the seeded initialisation does not depend on upstream partitioning.
    vecs = materialize(sized_partitions(vecs, order_col="movieId"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="vec", predictionCol="cluster",
                   distanceMeasure="euclidean").fit(vecs)
    members = model.transform(vecs).select("movieId", F.col("cluster").cast("int").alias("cluster"))
    vecs.unpersist()
    return members


def largest_clusters(members: DataFrame, n: int = 3) -> DataFrame:
    """The n largest clusters (ties to the smaller number) with ``cluster_rank`` and ``size``."""
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    from strata.operators.ranking import top_k
    return top_k(sizes, n, [F.desc("size"), F.asc("cluster")], "cluster_rank")


def describe_clusters(members: DataFrame, clean_scores: DataFrame, tags: DataFrame,
                      clusters: int = 3, top_tags: int = 3) -> DataFrame:
    """Top tags of the largest clusters: cluster_rank, size, tag_rank, tagId, tag, relevance, items."""
    largest = largest_clusters(members, clusters)
    # At most ``clusters`` rows: a bounded broadcast.
    chosen = members.join(F.broadcast(largest.select("cluster", "cluster_rank")), "cluster")
    rel = cluster_tag_relevance(chosen.select("movieId", "cluster"), clean_scores)
    rel = rel.join(F.broadcast(largest.select("cluster", "cluster_rank")), "cluster")
    ranked = top_k_per_group(rel, ["cluster"], top_tags, [F.desc("relevance"), F.asc("tagId")], "tag_rank")
    named = with_tag_names(ranked, tags)
    return named.select("cluster_rank", F.col("size").cast("bigint").alias("size"), "tag_rank",
                        "tagId", "tag", "relevance", F.col("items").cast("bigint").alias("items"))


def recommend_top_k(model, k: int = 10) -> DataFrame:
    """Each user's k best-scored movies (rated ones included), ties to the smaller movie id."""
    best = top_items(model.userFactors.select(F.col("id").alias("user"), "features"),
                     item_factors(model).withColumnRenamed("movieId", "item"), k)
    return best.select(F.col("user").cast("bigint").alias("userId"), F.col("rank").alias("rec_rank"),
                       F.col("item").alias("movieId"), F.col("score").alias("prediction"))


def hold_out_last(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each user's latest rating (ties to the larger movie), for users with at least two, and all other ratings."""
    last = clean.groupBy("userId").agg(F.max(F.struct("timestamp", "movieId")).alias("last"), F.count("*").alias("ratings"))
    held = last.filter("ratings > 1").select("userId", F.col("last.movieId").alias("movieId"))
    return clean.join(held, ["userId", "movieId"], "left_anti"), held


def ranking_report(train: DataFrame, held: DataFrame, model, k: int = 10) -> DataFrame:
    """How often, and how high, a held-out movie stands among its user's first k.

    One row for the model's predictions and one for the number of training ratings as
    the same ranking for all. Movies that the user rated in training are passed over, and a
    movie without training ratings is no hit. The position is one more than the number of
    movies that come before, so no user's whole ranking is ever built.
    """
    known = train.groupBy("userId").agg(F.collect_list("movieId").alias("known"))
    users = held.join(known, "userId").withColumnRenamed("movieId", "wanted")
    counts = train.groupBy(F.col("movieId").alias("item")).agg(F.array(F.count("*").cast("double")).alias("features"))
    factors = model.userFactors.select(F.col("id").cast("bigint").alias("userId"), "features")
    rankings = {"als": (users.join(factors, "userId"), item_factors(model).withColumnRenamed("movieId", "item")),
                "most_rated": (users.withColumn("features", F.array(F.lit(1.0))), counts)}
    size = held.agg(F.count("*").alias("held"))
    rows = []
    for name, (ranked, items) in rankings.items():
        wanted = items.select(F.col("item").alias("wanted"), F.col("features").alias("wanted_features"))
        found = count_better(ranked.join(wanted, "wanted"), items).select((F.col("better") + 1).alias("position"))
        hits = found.filter(F.col("position") <= k).agg(F.count("*").alias("hits"), F.sum(1 / F.col("position")).alias("gain"))
        rows.append(size.crossJoin(hits).select(
            F.lit(name).alias("ranking"), F.col("held").alias("users"), "hits",
            F.try_divide(F.col("hits").cast("double"), "held").alias("hit_rate"),
            F.try_divide(F.coalesce("gain", F.lit(0.0)), "held").alias("mrr")))
    return rows[0].unionAll(rows[1])


def cluster_agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """How far two clusterings (movieId, cluster) agree: movies, pairs, kept, agreement and chance.

    Pairs are counted from the sizes of the clusters' overlaps, never listed. Only movies of
    both clusterings count. ``pairs`` share a cluster in the first, ``kept`` in both, ``agreement``
    is their ratio, and ``chance`` is the share of all pairs that share a cluster in the second.
    """
    def pairs(n: str):
        return F.coalesce(F.expr(f"sum({n} * ({n} - 1) div 2)"), F.lit(0)).cast("bigint")

    overlap = (first.join(second.select("movieId", F.col("cluster").alias("other")), "movieId")
               .groupBy("cluster", "other").agg(F.count("*").alias("n")))
    # At most clusters x clusters rows reach these aggregates; each gives one row.
    both = overlap.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("movies"), pairs("n").alias("kept"))
    one = overlap.groupBy("cluster").agg(F.sum("n").alias("n")).agg(pairs("n").alias("pairs"))
    two = overlap.groupBy("other").agg(F.sum("n").alias("n")).agg(pairs("n").alias("other_pairs"))
    return both.crossJoin(one).crossJoin(two).select(
        "movies", "pairs", "kept", F.try_divide(F.col("kept").cast("double"), "pairs").alias("agreement"),
        F.try_divide(F.col("other_pairs").cast("double"), F.expr("movies * (movies - 1) div 2")).alias("chance"))
