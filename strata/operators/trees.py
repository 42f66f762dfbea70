"""Tree classifiers: grid search by cross-validated ROC area, refits and importances.

Fits are MLlib's distributed random forests and gradient-boosted trees.
The grid search keys its folds by row content (so it is repeatable however
the sample is partitioned), runs independent fits as concurrent Spark jobs,
and scores all held-out folds of a grid point in one exact-AUC job.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.auc import exact_auc
from strata.operators.layout import materialize, sized_partitions
from strata.operators.splits import assign_folds

# Grids in the order they are listed; ties in mean AUC go to the earliest point.
FOREST_GRID = {"max_depth": [5, 6, 7], "num_trees": [3, 4, 5], "max_bins": [32, 16, 48]}
BOOSTED_GRID = {"max_iter": [10, 5, 3], "step_size": [0.01, 0.1, 0.3], "max_depth": [5, 6, 7]}


def grid_points(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def forest(params: dict, seed: int, label: str = "label"):
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=int(params["num_trees"]),
                                  maxDepth=int(params["max_depth"]), maxBins=int(params["max_bins"]),
                                  impurity="gini", bootstrap=True, seed=seed)


def boosted(params: dict, seed: int, label: str = "label"):
    from pyspark.ml.classification import GBTClassifier

    return GBTClassifier(labelCol=label, featuresCol="features", maxIter=int(params["max_iter"]),
                         stepSize=float(params["step_size"]), maxDepth=int(params["max_depth"]),
                         maxBins=int(params.get("max_bins", 32)), lossType="logistic", seed=seed)


def positive_score(predictions: DataFrame) -> F.Column:
    """Raw score of the positive class (monotone in its probability)."""
    return vector_to_array(predictions["rawPrediction"])[1]


def _fold_scores(data: DataFrame, make_model: Callable, params: dict, seed: int, fold: int,
                 label: str, group: int) -> DataFrame:
    """Fit one grid point on the complement of ``fold``; held-out scores tagged ``group``."""
    model = make_model(params, seed, label).fit(data.filter(F.col("cv_fold") != fold))
    preds = model.transform(data.filter(F.col("cv_fold") == fold))
    return preds.select(F.lit(group).alias("grp"), positive_score(preds).alias("score"), F.col(label).alias("y"))


def boosted_prefix_scores(model, df: DataFrame, iterations: Sequence[int]) -> DataFrame:
    """Margins of the first m trees of a boosted model, for each m in ``iterations``.

    A boosted model with m iterations is the first m trees of one fitted
    with more (the trees are built one after another from the same
    residuals when no subsampling is used), so one fit serves every
    iteration count of a grid. Adds ``margin_<m>`` columns.
    """
    trees, weights = model.trees, model.treeWeights
    out = df
    for i, tree in enumerate(trees[:max(iterations)]):
        out = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(out)
    for m in iterations:
        margin = F.lit(0.0)
        for i in range(m):
            margin = margin + F.lit(float(weights[i])) * F.col(f"_t{i}")
        out = out.withColumn(f"margin_{m}", margin)
    return out.drop(*[f"_t{i}" for i in range(max(iterations))])


def _boosted_fold_scores(data: DataFrame, params: dict, iters: Sequence[int], seed: int, fold: int,
                         label: str, groups: dict) -> DataFrame:
    """One boosted fit with the most iterations; held-out margins for every iteration count."""
    model = boosted(dict(params, max_iter=max(iters)), seed, label).fit(data.filter(F.col("cv_fold") != fold))
    scored = boosted_prefix_scores(model, data.filter(F.col("cv_fold") == fold), iters)
    parts = [scored.select(F.lit(groups[m]).alias("grp"), F.col(f"margin_{m}").alias("score"),
                           F.col(label).alias("y")) for m in iters]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def grid_search(spark: SparkSession, sample: DataFrame, features: Sequence[str], key_cols: Sequence[str],
                grid: dict, make_model: Callable, seed: int, folds: int = 3, label: str = "label",
                done: dict | None = None, on_result=None, parallelism: int = 8) -> list[dict]:
    """Mean cross-validated AUC for every grid point; the first best point is marked ``best``.

    Grid points run side by side; each fits all folds and then scores them in
    one exact-AUC job. For boosted trees the points differing only in
    ``max_iter`` share one fit per fold (see ``boosted_prefix_scores``).
    ``done`` maps a grid point (a tuple of its
    values) to a finished mean AUC, reused instead of refitting;
    ``on_result(point, auc)`` is called by the thread that finished a point, so a
    caller can record it durably even when another point fails.
    """
    keyed = assign_folds(sample, key_cols, seed, tuple([1.0] * folds), salt="cv", fold_col="cv_fold")
    keyed = keyed.withColumn("_row_key", F.xxhash64(*[F.col(c) for c in key_cols]))
    data = assemble(keyed, features).select("features", label, "cv_fold", "_row_key")
    data = materialize(sized_partitions(data, order_col="_row_key"))
    results = dict(done or {})
    points = grid_points(grid)
    todo = [i for i, p in enumerate(points) if tuple(p.values()) not in results]
    shared_iters = make_model is boosted and "max_iter" in grid
    together: dict[tuple, list[int]] = {}
    for i in todo:
        fit = tuple(v for k, v in points[i].items() if not (shared_iters and k == "max_iter"))
        together.setdefault(fit, []).append(i)

    def score(ids: list[int]) -> dict[int, float | None]:
        parts = []
        for f in range(folds):
            if shared_iters:
                groups = {points[i]["max_iter"]: i * folds + f for i in ids}
                parts.append(_boosted_fold_scores(data, points[ids[0]], sorted(groups), seed, f, label, groups))
            else:
                parts.append(_fold_scores(data, make_model, points[ids[0]], seed, f, label, ids[0] * folds + f))
        areas = {r["g"]: r["auc"] for r in exact_auc(reduce(DataFrame.unionByName, parts), "score", "y", "grp").collect()}
        found = {i: [areas[g] for g in range(i * folds, (i + 1) * folds) if areas.get(g) is not None] for i in ids}
        return {i: sum(values) / len(values) if values else None for i, values in found.items()}

    def finish(ids: list[int]) -> None:
        for i, auc in score(ids).items():
            results[tuple(points[i].values())] = auc
            if on_result is not None:
                on_result(points[i], auc)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            try:
                for job in as_completed([pool.submit(finish, ids) for ids in together.values()]):
                    job.result()
            except BaseException:
                # Fits that run still end and are recorded; those that wait are not started.
                pool.shutdown(cancel_futures=True)
                raise
    finally:
        data.unpersist()
    aucs = [results[tuple(p.values())] for p in points]
    best_i = max(range(len(points)), key=lambda i: (aucs[i] if aucs[i] is not None else -1.0, -i))
    return [dict(p, mean_auc=a, best=(i == best_i)) for i, (p, a) in enumerate(zip(points, aucs))]


def fit_and_score(train: DataFrame, test: DataFrame, features: Sequence[str], make_model: Callable,
                  params: dict, seed: int, label: str = "label"):
    """Fit on ``train``; return the model, exact test AUC and test accuracy (threshold 0.5)."""
    model = make_model(params, seed, label).fit(assemble(train, features))
    preds = model.transform(assemble(test, features))
    prob = vector_to_array(preds["probability"])[1]
    scored = preds.select(positive_score(preds).alias("score"), F.col(label).alias("y"),
                          F.when(prob > 0.5, 1.0).otherwise(0.0).alias("pred"))
    auc = exact_auc(scored, "score", "y").first()["auc"]
    acc = scored.agg(F.avg((F.col("pred") == F.col("y")).cast("double")).alias("a")).first()["a"]
    return model, auc, acc


def top_importances(model, features: Sequence[str], k: int = 3) -> list[tuple[int, int, str, float]]:
    """``(rank, position, feature, importance)`` of the k largest importances; positions are 1-based.

    Importances (already normalised to sum to 1) are a model attribute of
    one value per feature, so ranking them is a small local step.
    """
    imp = model.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:k]
    return [(r + 1, i + 1, features[i], float(imp[i])) for r, i in enumerate(order)]
