"""Classification workload: tune forests and boosted trees, train on all events, rank features.

Clean events are split 70/30 (seed 20) before anything else; the 5% tuning
sample (seed 10) is drawn from the training part only, so tuning rows never
reach the test part. Query functions take ``(spark, data_dir)``; the
``run_*`` entry points write their tables and models and record finished
grid points so a restarted run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import events as E
from strata.operators import trees as T
from strata.plans.progress import run_identity
from strata.sources.tables import COLLISION_FEATURES, COLLISIONS_SCHEMA, read_table, read_with_schema

SPLIT_SEED = 20
SAMPLE_SEED = 10
MODEL_SEED = 42
KEY = E.EVENT_COLUMNS + ["copy"]

# Settings of the full-data fits.
FULL_FOREST = {"num_trees": 5, "max_depth": 7, "max_bins": 48}
FULL_BOOSTED = {"max_iter": 10, "max_depth": 7, "step_size": 0.3}

FOREST_COLUMNS = "max_depth int, num_trees int, max_bins int, mean_auc double, best boolean"
BOOSTED_COLUMNS = "max_iter int, step_size double, max_depth int, mean_auc double, best boolean"


def _split(raw: DataFrame, split_seed: int) -> DataFrame:
    """Clean events with their part, copy number and a per-row key for reproducible fits."""
    split = E.split_events(E.clean_events(raw), split_seed)
    return split.withColumn("_row_key", F.xxhash64(*[F.col(c) for c in KEY]))


def _grid_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def _search(spark, sample, family: str, seed: int, done=None, on_result=None) -> list[dict]:
    grid = T.FOREST_GRID if family == "random_forest" else T.BOOSTED_GRID
    make = T.forest if family == "random_forest" else T.boosted
    return T.grid_search(spark, sample, COLLISION_FEATURES, KEY, grid, make, seed, 3,
                         done=done, on_result=on_result)


def _sample(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(read_table(spark, data_dir, "collisions"), SPLIT_SEED)
    return E.tuning_sample(split, 0.05, SAMPLE_SEED)


def random_forest_grid_search(spark: SparkSession, data_dir: str, seed: int = MODEL_SEED) -> DataFrame:
    rows = _search(spark, _sample(spark, data_dir), "random_forest", seed)
    return _grid_frame(spark, rows, FOREST_COLUMNS)


def boosted_trees_grid_search(spark: SparkSession, data_dir: str, seed: int = MODEL_SEED) -> DataFrame:
    rows = _search(spark, _sample(spark, data_dir), "boosted_trees", seed)
    return _grid_frame(spark, rows, BOOSTED_COLUMNS)


TUNING_COLUMNS = ("model string, max_depth int, num_trees int, max_bins int, max_iter int, step_size double, "
                  "cv_auc double, test_auc double")


def tune_and_refit(spark: SparkSession, raw: DataFrame, split_seed: int = SPLIT_SEED,
                   sample_seed: int = SAMPLE_SEED, seed: int = MODEL_SEED, progress=None) -> DataFrame:
    """Both grid searches on the tuning sample; each winner refitted on the sample and tested."""
    from concurrent.futures import ThreadPoolExecutor

    split = T.materialize(T.sized_partitions(_split(raw, split_seed), order_col="_row_key"))
    try:
        sample = T.materialize(E.tuning_sample(split, 0.05, sample_seed).sortWithinPartitions("_row_key"))
        test = split.filter(F.col("part") == "test")

        def tune(spec):
            family, make = spec
            done, record = progress(family) if progress else (None, None)
            grid = _search(spark, sample, family, seed, done, record)
            best = next(r for r in grid if r["best"])
            _, test_auc, _ = T.fit_and_score(sample, test, COLLISION_FEATURES, make, best, seed)
            return (family, best.get("max_depth"), best.get("num_trees"), best.get("max_bins"),
                    best.get("max_iter"), best.get("step_size"), best["mean_auc"], test_auc)

        # The two families are independent: their searches run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            rows = list(pool.map(tune, [("random_forest", T.forest), ("boosted_trees", T.boosted)]))
        sample.unpersist()
    finally:
        split.unpersist()
    return spark.createDataFrame(rows, TUNING_COLUMNS)


def tree_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_and_refit(spark, read_table(spark, data_dir, "collisions"))


FULL_COLUMNS = "model string, train_rows bigint, test_rows bigint, test_auc double, accuracy double"
IMPORTANCE_COLUMNS = "model string, rank int, position int, feature string, importance double"


def train_full(spark: SparkSession, raw: DataFrame, split_seed: int = SPLIT_SEED, seed: int = MODEL_SEED):
    """Fit the fixed forest and boosted trees on the whole training part; score the test part.

    Returns the metrics DataFrame, the importance DataFrame and the models.
    """
    from concurrent.futures import ThreadPoolExecutor

    # Sized by rows: tree fits make one pass per level, so near-empty tasks only add overhead.
    split = T.materialize(T.sized_partitions(_split(raw, split_seed), order_col="_row_key"))
    try:
        train = split.filter(F.col("part") == "train")
        test = split.filter(F.col("part") == "test")
        n_train, n_test = train.count(), test.count()
        specs = [("random_forest", T.forest, FULL_FOREST), ("boosted_trees", T.boosted, FULL_BOOSTED)]
        # The two families are independent fits: run them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            fitted = list(pool.map(lambda spec: T.fit_and_score(train, test, COLLISION_FEATURES, spec[1], spec[2], seed),
                                   specs))
        metrics, importances, models = [], [], {}
        for (family, _, _), (model, auc, acc) in zip(specs, fitted):
            models[family] = model
            metrics.append((family, n_train, n_test, auc, acc))
            importances += [(family, *t) for t in T.top_importances(model, COLLISION_FEATURES, 3)]
    finally:
        split.unpersist()
    return (spark.createDataFrame(metrics, FULL_COLUMNS), spark.createDataFrame(importances, IMPORTANCE_COLUMNS),
            models)


def train_boosted(raw: DataFrame, split_seed: int = SPLIT_SEED, seed: int = MODEL_SEED):
    """The boosted trees of ``train_full`` alone."""
    split = T.materialize(T.sized_partitions(_split(raw, split_seed), order_col="_row_key"))
    try:
        return T.boosted(FULL_BOOSTED, seed).fit(T.assemble(split.filter(F.col("part") == "train"), COLLISION_FEATURES))
    finally:
        split.unpersist()


def tree_models_full_data(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics, _, _ = train_full(spark, read_table(spark, data_dir, "collisions"))
    return metrics


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, importances, _ = train_full(spark, read_table(spark, data_dir, "collisions"))
    return importances


# ---------------------------------------------------------------- entry points

def _recorded_points(spark: SparkSession, folder: str, family: str, fitted: list):
    """The finished grid points of one family below ``folder``, and a function that records another."""
    grid = T.FOREST_GRID if family == "random_forest" else T.BOOSTED_GRID
    found = {}
    try:
        for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/{family}").collect():
            found[tuple(r["point"])] = r["mean_auc"]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise

    def record(point, auc):
        fitted.append(point)
        # Folder names avoid '=' so they are not read back as partition columns.
        name = "point-" + "-".join(f"{k}{v}" for k, v in point.items())
        spark.createDataFrame([([float(v) for v in point.values()], auc)], "point array<double>, mean_auc double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/{family}/{name}")

    points = [tuple(p.values()) for p in T.grid_points(grid)]
    return {p: found[tuple(map(float, p))] for p in points if tuple(map(float, p)) in found}, record


def run_tree_model_tuning(spark: SparkSession, events_path: str, output_dir: str, split_seed: int = SPLIT_SEED,
                          sample_seed: int = SAMPLE_SEED, seed: int = MODEL_SEED) -> dict:
    """Tune both families and write the tuning report.

    Every finished grid point is written at once below ``<output_dir>/grid``,
    in a folder for these events and seeds; a restarted run reads those back
    and fits only the remaining points.
    """
    out = output_dir.rstrip("/")
    raw = read_with_schema(spark, events_path, COLLISIONS_SCHEMA, header=False)
    folder = f"{out}/grid/{run_identity(raw, split_seed, sample_seed, seed)}"
    fitted: list = []
    report = tune_and_refit(spark, raw, split_seed, sample_seed, seed,
                            lambda family: _recorded_points(spark, folder, family, fitted))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/tuning_report")
    return {"tuning_report": f"{out}/tuning_report", "points_fitted": len(fitted)}


def run_grid_search(spark: SparkSession, events_path: str, output_dir: str, family: str, split_seed: int = SPLIT_SEED,
                    sample_seed: int = SAMPLE_SEED, seed: int = MODEL_SEED) -> dict:
    """Tune one family, ``random_forest`` or ``boosted_trees``, and write its grid with the best point marked.

    Finished points are recorded and reused as in ``run_tree_model_tuning``.
    """
    out = output_dir.rstrip("/")
    raw = read_with_schema(spark, events_path, COLLISIONS_SCHEMA, header=False)
    folder = f"{out}/grid/{run_identity(raw, split_seed, sample_seed, seed)}"
    fitted: list = []
    sample = E.tuning_sample(_split(raw, split_seed), 0.05, sample_seed)
    rows = _search(spark, sample, family, seed, *_recorded_points(spark, folder, family, fitted))
    columns = FOREST_COLUMNS if family == "random_forest" else BOOSTED_COLUMNS
    _grid_frame(spark, rows, columns).coalesce(1).write.mode("overwrite").parquet(f"{out}/{family}_grid")
    return {"grid": f"{out}/{family}_grid", "points_fitted": len(fitted)}


def run_tree_models_full_data(spark: SparkSession, events_path: str, output_dir: str,
                              split_seed: int = SPLIT_SEED, seed: int = MODEL_SEED) -> dict[str, str]:
    """Train both models on all training events; save models, metrics and feature importances."""
    out = output_dir.rstrip("/")
    raw = read_with_schema(spark, events_path, COLLISIONS_SCHEMA, header=False)
    metrics, importances, models = train_full(spark, raw, split_seed, seed)
    for family, model in models.items():
        model.write().overwrite().save(f"{out}/models/{family}")
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    importances.coalesce(1).write.mode("overwrite").parquet(f"{out}/feature_importance")
    return {"metrics": f"{out}/metrics", "feature_importance": f"{out}/feature_importance",
            "models": f"{out}/models"}
