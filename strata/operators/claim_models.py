"""Claims models: elastic-net linear regression and a two-stage frequency/severity model.

Category indexes are fitted on training rows only (a value unseen in
training gets the next index after the last), and the 32 features never
include the amount, its label or its weight. Stage 1 is a logistic
regression of whether a claim occurs; stage 2 a gamma regression of the
amount over training rows with a positive amount.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.auc import exact_auc
from strata.operators.claims import FEATURE_COLUMNS, claim_label, fit_category_indexer
from strata.operators.stats import error_metrics


def model_rows(indexer_model, complete: DataFrame) -> DataFrame:
    """``Row_ID, features (vector of 32), Claim_Amount, label`` for complete claims."""
    indexed = indexer_model.transform(complete)
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(indexed)
    label = claim_label(F.col("Claim_Amount"))
    return assembled.select("Row_ID", "features", "Claim_Amount", label.alias("label"),
                            F.when(label == 1.0, F.lit(0.99)).otherwise(F.lit(0.01)).alias("weight"))


def prepare_train_test(split: DataFrame, persist: bool = False):
    """Index on training rows, then build model rows for both parts.

    With ``persist`` the two parts are cached for several fits; the caller
    releases them with ``unpersist`` when done.
    """
    train_raw = split.filter(F.col("part") == "train")
    test_raw = split.filter(F.col("part") == "test")
    indexer = fit_category_indexer(train_raw, handle_invalid="keep")
    train = model_rows(indexer, train_raw)
    test = model_rows(indexer, test_raw)
    if persist:
        train, test = train.persist(), test.persist()
    return indexer, train, test


def fit_linear(train: DataFrame, max_iter: int = 50, reg: float = 0.5, l1_ratio: float = 0.01):
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="features", labelCol="Claim_Amount", maxIter=max_iter, regParam=reg,
                            elasticNetParam=l1_ratio, fitIntercept=True, standardization=True).fit(train)


def fit_claim_classifier(train: DataFrame, max_iter: int = 50, weight_col: str | None = None):
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(train)


def fit_severity(train: DataFrame, link: str = "inverse"):
    """Gamma GLM of the amount on training rows with a positive amount."""
    from pyspark.ml.regression import GeneralizedLinearRegression

    positive = train.filter(F.col("Claim_Amount") > 0)
    if positive.limit(1).count() == 0:
        raise ValueError("cannot fit the claim-size model: no training claim has an amount above 0")
    return GeneralizedLinearRegression(featuresCol="features", labelCol="Claim_Amount", family="gamma",
                                       link=link, regParam=0.0).fit(positive)


def linear_scores(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("Row_ID", "Claim_Amount", F.col("prediction").cast("double").alias("prediction"))


def two_stage_scores(classifier, severity, test: DataFrame, *others: str) -> DataFrame:
    """Probability of a claim, the class at 0.5, and the severity amount where a claim is predicted.

    ``others`` names further columns of ``test`` to keep.
    """
    staged = classifier.transform(test).select(
        "Row_ID", "features", "Claim_Amount", "label", *others,
        vector_to_array("probability")[1].alias("claim_probability"))
    staged = severity.setPredictionCol("severity").transform(staged)
    has_claim = F.col("claim_probability") > 0.5
    return staged.select("Row_ID", "Claim_Amount", "label", *others, "claim_probability", has_claim.alias("has_claim"),
                         F.when(has_claim, F.col("severity")).otherwise(F.lit(0.0)).alias("predicted_amount"))


def classifier_report(scored: DataFrame) -> DataFrame:
    """Confusion counts at 0.5 and the exact ROC area of the claim probability."""
    counts = scored.agg(
        F.count_if((F.col("label") == 1.0) & F.col("has_claim")).alias("true_pos"),
        F.count_if((F.col("label") == 0.0) & F.col("has_claim")).alias("false_pos"),
        F.count_if((F.col("label") == 0.0) & ~F.col("has_claim")).alias("true_neg"),
        F.count_if((F.col("label") == 1.0) & ~F.col("has_claim")).alias("false_neg"))
    auc = exact_auc(scored, "claim_probability", "label").select("auc")
    empty_auc = scored.sparkSession.createDataFrame([(None,)], "auc double")
    auc = auc.unionByName(empty_auc).agg(F.max("auc").alias("auc"))
    return counts.crossJoin(auc)


def severity_error(severity, test: DataFrame) -> DataFrame:
    """Error of the gamma amount on test rows whose true amount is above 0."""
    positive = test.filter(F.col("Claim_Amount") > 0)
    preds = severity.setPredictionCol("severity").transform(positive)
    m = error_metrics(preds, "Claim_Amount", "severity")
    mean = positive.agg(F.avg("Claim_Amount").alias("mean_amount"))
    return m.crossJoin(mean).select("rows", "mae", "mse", "mean_amount")


def model_comparison(linear, classifier, severity, test: DataFrame) -> DataFrame:
    """Three rows: linear over all test rows; two-stage over all and over predicted positives.

    All models score a row in the same pass, and one aggregate adds up the errors.
    """
    scored = linear.setPredictionCol("linear_amount").transform(test).select("Row_ID", "features", "Claim_Amount", "label", "linear_amount")
    both = two_stage_scores(classifier, severity, scored, "linear_amount")
    populations = [("linear", "all", "linear_amount", F.lit(True)), ("two_stage", "all", "predicted_amount", F.lit(True)),
                   ("two_stage", "predicted_positive", "predicted_amount", F.col("has_claim"))]
    sums = []
    for i, (_, _, prediction, counted) in enumerate(populations):
        error = F.when(counted, F.col(prediction) - F.col("Claim_Amount"))
        sums += [F.count_if(counted).alias(f"rows{i}"), F.avg(F.abs(error)).alias(f"mae{i}"), F.avg(error * error).alias(f"mse{i}")]
    return both.agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(population).alias("population"), F.col(f"rows{i}").alias("rows"),
                 F.col(f"mae{i}").alias("mae"), F.col(f"mse{i}").alias("mse"))
        for i, (model, population, _, _) in enumerate(populations)])))
