"""Insurance-claims preparation: completeness checks, profiles, duplicates, indexes and features.

The export holds 35 text columns. A record is *complete* when none of the 33
columns other than the two ids is NULL or exactly ``'?'`` and the 13 numeric
columns parse as decimal numbers; complete records are typed (numbers as
doubles, categories unchanged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k_per_group
from strata.operators.splits import assign_part
from strata.sources.tables import CLAIMS_CATEGORICAL, CLAIMS_COLUMNS, CLAIMS_CONTINUOUS, CLAIMS_NUMERIC

ID_COLUMNS = ["Row_ID", "Household_ID"]
CHECKED_COLUMNS = [c for c in CLAIMS_COLUMNS if c not in ID_COLUMNS]
# Feature order: the 20 category indexes, then the 12 continuous attributes.
FEATURE_COLUMNS = [f"{c}_idx" for c in CLAIMS_CATEGORICAL] + CLAIMS_CONTINUOUS

# Plain decimal text, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def complete_flag(raw: DataFrame):
    """Boolean column: the record has no missing field and its numbers parse."""
    present = [F.col(c).isNotNull() & (F.col(c) != "?") for c in CHECKED_COLUMNS]
    parses = [F.coalesce(F.col(c).rlike(DECIMAL_TEXT), F.lit(False)) for c in CLAIMS_NUMERIC]
    flag = present[0]
    for cond in present[1:] + parses:
        flag = flag & cond
    return F.coalesce(flag, F.lit(False))


def complete_claims(raw: DataFrame) -> DataFrame:
    """Complete records, typed: categories as text, the 13 numeric columns as doubles."""
    kept = raw.filter(complete_flag(raw))
    return kept.select(*[F.col(c).cast("double").alias(c) if c in CLAIMS_NUMERIC else F.col(c)
                         for c in CLAIMS_COLUMNS])


def incomplete_claims(raw: DataFrame) -> DataFrame:
    return raw.filter(~complete_flag(raw))


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """NULL and exact '?' counts per column, plus a '*' row for records with any in 33 columns."""
    aggs = []
    for c in CLAIMS_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.count_if(F.col(c) == "?").alias(f"{c}__q")]
    any_null = F.greatest(*[F.col(c).isNull() for c in CHECKED_COLUMNS])
    any_q = F.greatest(*[F.coalesce(F.col(c) == "?", F.lit(False)) for c in CHECKED_COLUMNS])
    aggs += [F.count_if(any_null).alias("*__n"), F.count_if(any_q).alias("*__q"), F.count(F.lit(1)).alias("_rows")]
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__n`").cast("bigint").alias("nulls"),
                     F.col(f"`{c}__q`").cast("bigint").alias("question_marks"))
            for c in CLAIMS_COLUMNS + ["*"]]
    return wide.select(F.inline(F.array(*rows)), F.col("_rows").cast("bigint").alias("rows"))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Groups of records identical in all columns but ``Row_ID`` (NULL equals NULL).

    The group key is all 34 other columns; partial aggregation collapses
    copies map-side. Row ids are listed in ascending numeric order.
    """
    others = [c for c in CLAIMS_COLUMNS if c != "Row_ID"]
    ids = F.struct(F.col("Row_ID").cast("decimal(38,0)").alias("n"), F.col("Row_ID").alias("id"))
    groups = raw.groupBy(*others).agg(F.count(F.lit(1)).alias("copies"), F.collect_list(ids).alias("_ids"))
    dup = groups.filter(F.col("copies") >= 2)
    row_ids = F.transform(F.array_sort("_ids"), lambda x: x["id"])
    return dup.select(row_ids.alias("row_ids"), "copies").select(
        F.col("row_ids")[0].alias("first_row_id"), F.col("copies").cast("bigint").alias("copies"), "row_ids")


def category_index(complete: DataFrame) -> DataFrame:
    """Frequency-ordered index of every value of the 20 categorical columns.

    Per column: idx 0 for the most frequent value, ties by value in
    code-point order. One unpivot and one aggregate for all 20 columns.
    """
    long = complete.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CLAIMS_CATEGORICAL])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k_per_group(counts, ["column_name"], 2**31 - 1, [F.desc("rows"), F.asc("value")], "_rank")
    return ranked.select("column_name", "value", "rows", (F.col("_rank") - 1).cast("double").alias("idx"))


def rating_factors(complete: DataFrame) -> DataFrame:
    """One-way pricing tables: claims per value of every categorical column.

    ``frequency`` is claims per record, ``severity`` the mean amount of a claim (NULL
    without one) and ``cost`` the amount per record. Reversals count as claims and lower the amount.
    One scan and one aggregate serve all columns.
    """
    long = complete.select("Claim_Amount", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CLAIMS_CATEGORICAL])))
    totals = long.groupBy("column_name", "value").agg(
        F.count("*").alias("records"), F.count_if(F.col("Claim_Amount") != 0).alias("claims"),
        F.sum("Claim_Amount").alias("claim_amount"))
    return totals.select("*", (F.col("claims") / F.col("records")).alias("frequency"),
                         F.try_divide("claim_amount", "claims").alias("severity"),
                         (F.col("claim_amount") / F.col("records")).alias("cost"))


def household_claim_history(raw: DataFrame) -> DataFrame:
    """How often households claim in a year, by whether they did in the year before.

    Takes every record with a four-digit year and a decimal amount, whatever else is
    missing. A household's vehicles are pooled, and it counts in a year
    only if it is also insured in the next. Each household and year is copied to the
    year before, so that the two years meet in one aggregate without a join.
    """
    usable = (F.col("Household_ID").isNotNull() & F.col("Calendar_Year").rlike("^[0-9]{4}$")
              & F.col("Claim_Amount").rlike(DECIMAL_TEXT))
    rows = raw.filter(usable).select("Household_ID", F.col("Calendar_Year").cast("int").alias("year"),
                                     (F.col("Claim_Amount").cast("double") != 0).alias("claimed"))
    meeting = rows.select("Household_ID", F.inline(F.array(
        F.struct(F.col("year").alias("calendar_year"), F.col("claimed").alias("now"), F.lit(None).cast("boolean").alias("next")),
        F.struct((F.col("year") - 1).alias("calendar_year"), F.lit(None).cast("boolean").alias("now"), F.col("claimed").alias("next")))))
    years = meeting.groupBy("Household_ID", "calendar_year").agg(F.max("now").alias("had_claim"), F.max("next").alias("next"))
    return (years.filter("had_claim is not null and next is not null").groupBy("calendar_year", "had_claim")
            .agg(F.count("*").alias("households"), F.count_if("next").alias("claimed_next"))
            .withColumn("next_frequency", F.col("claimed_next") / F.col("households")))


def claim_label(amount) -> F.Column:
    """1.0 when a claim was paid (any non-zero amount, reversals included), else 0.0."""
    return F.when(amount != 0, F.lit(1.0)).otherwise(F.lit(0.0))


def fit_category_indexer(train: DataFrame, handle_invalid: str = "keep"):
    """One multi-column StringIndexer (frequency order, ties alphabetical) fitted in a single pass."""
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(inputCols=CLAIMS_CATEGORICAL, outputCols=[f"{c}_idx" for c in CLAIMS_CATEGORICAL],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    return indexer.fit(train)


def prepared_features(complete: DataFrame, indexer_model=None) -> DataFrame:
    """Model-ready rows: Row_ID, 32 feature doubles, amount, label and weight.

    The weight (0.99 for claims, 0.01 otherwise) is derived from the target,
    so it stays out of the features.
    """
    model = indexer_model or fit_category_indexer(complete)
    indexed = model.transform(complete)
    label = claim_label(F.col("Claim_Amount"))
    return indexed.select(
        "Row_ID",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        "Claim_Amount",
        label.alias("label"),
        F.when(label == 1.0, F.lit(0.99)).otherwise(F.lit(0.01)).alias("weight"),
    )


def split_claims(complete: DataFrame, seed: int = 40, weights=(0.7, 0.3)) -> DataFrame:
    """Complete claims with ``part`` 'train'/'test', keyed by Row_ID."""
    return assign_part(complete, ["Row_ID"], seed, weights, ("train", "test"), salt="split")
