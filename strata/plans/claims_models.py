"""Claims model jobs: linear scoring, two-stage scoring, their reports and the comparison.

Complete claims are split 70/30 by Row_ID (seed 40); indexes are fitted on
the training part. Query functions take ``(spark, data_dir)``;
``run_claims_model_comparison`` is the end-to-end entry point that saves the
fitted models and writes the comparison table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import claim_models as CM
from strata.operators.claims import complete_claims, split_claims
from strata.sources.tables import CLAIMS_SCHEMA, read_table, read_with_schema

SPLIT_SEED = 40


def _prepared(raw: DataFrame, seed: int, persist: bool = False):
    return CM.prepare_train_test(split_claims(complete_claims(raw), seed), persist)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def _fit(raw: DataFrame, seed: int, *fitters):
    """Fit models on the persisted training part (released afterwards); return them and the test part.

    Iterative solvers pass over the training rows once per iteration, so
    the prepared rows are cached for the fits instead of being re-derived
    from the raw table each time.
    """
    _, train, test = _prepared(raw, seed)
    train = train.persist()
    try:
        return [fit(train) for fit in fitters], test
    finally:
        train.unpersist()


def claims_linear_scoring(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    (linear,), test = _fit(_raw(spark, data_dir), seed, CM.fit_linear)
    return CM.linear_scores(linear, test)


def _two_stage(raw: DataFrame, seed: int):
    (classifier, severity), test = _fit(raw, seed, CM.fit_claim_classifier, CM.fit_severity)
    return classifier, severity, None, test


def claims_two_stage_scoring(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    classifier, severity, _, test = _two_stage(_raw(spark, data_dir), seed)
    return CM.two_stage_scores(classifier, severity, test).drop("label")


def claims_claim_classifier_report(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    (classifier,), test = _fit(_raw(spark, data_dir), seed, CM.fit_claim_classifier)
    staged = classifier.transform(test).select(
        "label", CM.vector_to_array("probability")[1].alias("claim_probability"))
    staged = staged.withColumn("has_claim", F.col("claim_probability") > 0.5)
    return CM.classifier_report(staged)


def claims_weighted_classifier_report(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Held-out confusion counts and ROC area of the claim classifier trained with class weights.

    Same split, features and solver as the unweighted first stage, but each
    training row carries the prepared weight (0.99 for a claim, 0.01
    otherwise), which trades false positives for recall on the rare class.
    """
    (classifier,), test = _fit(_raw(spark, data_dir), seed,
                               lambda train: CM.fit_claim_classifier(train, weight_col="weight"))
    staged = classifier.transform(test).select(
        "label", CM.vector_to_array("probability")[1].alias("claim_probability"))
    staged = staged.withColumn("has_claim", F.col("claim_probability") > 0.5)
    return CM.classifier_report(staged)


def claims_severity_error(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    (severity,), test = _fit(_raw(spark, data_dir), seed, CM.fit_severity)
    return CM.severity_error(severity, test)


def compare_models(raw: DataFrame, seed: int = SPLIT_SEED, persist: bool = False):
    """Fit all three models on one prepared split; return the comparison, the models and the parts.

    The training part is cached during the fits and released; with
    ``persist`` the test part stays cached for the caller to release.
    """
    indexer, train, test = _prepared(raw, seed, persist)
    train = train.persist()
    try:
        linear = CM.fit_linear(train)
        classifier = CM.fit_claim_classifier(train)
        severity = CM.fit_severity(train)
    finally:
        train.unpersist()
    table = CM.model_comparison(linear, classifier, severity, test)
    return table, {"indexer": indexer, "linear": linear, "classifier": classifier, "severity": severity}, (train, test)


def claims_model_comparison(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    table, _, _ = compare_models(_raw(spark, data_dir), seed)
    return table


def run_claims_model_comparison(spark: SparkSession, claims_path: str, output_dir: str,
                                seed: int = SPLIT_SEED) -> dict[str, str]:
    """Read and validate claims, fit the three models, save them and write the comparison."""
    out = output_dir.rstrip("/")
    raw = read_with_schema(spark, claims_path, CLAIMS_SCHEMA)
    table, models, parts = compare_models(raw, seed, persist=True)
    try:
        for name, model in models.items():
            model.write().overwrite().save(f"{out}/models/{name}")
        table.coalesce(1).write.mode("overwrite").parquet(f"{out}/comparison")
    finally:
        for part in parts:
            part.unpersist()
    return {"comparison": f"{out}/comparison", "models": f"{out}/models"}


def run_claims_two_stage_scoring(spark: SparkSession, claims_path: str, output_dir: str,
                                 seed: int = SPLIT_SEED) -> str:
    """Fit both stages on the training claims and write every test claim's two-stage score."""
    raw = read_with_schema(spark, claims_path, CLAIMS_SCHEMA)
    _, train, test = _prepared(raw, seed, persist=True)
    try:
        classifier = CM.fit_claim_classifier(train)
        severity = CM.fit_severity(train)
        out = f"{output_dir.rstrip('/')}/two_stage_scores"
        CM.two_stage_scores(classifier, severity, test).drop("label").write.mode("overwrite").parquet(out)
        return out
    finally:
        train.unpersist()
        test.unpersist()
