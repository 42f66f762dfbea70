"""Claims preparation against SQL, plus hand-made completeness cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import claims as C
from strata.plans import claims as P
from strata.sources.tables import CLAIMS_COLUMNS, CLAIMS_SCHEMA
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = [
    (P.claims_ingest, P.CLAIMS_INGEST_SQL),
    (P.claims_missing_value_profile, P.CLAIMS_MISSING_VALUE_PROFILE_SQL),
    (P.claims_duplicate_records, P.CLAIMS_DUPLICATE_RECORDS_SQL),
    (P.claims_category_index, P.CLAIMS_CATEGORY_INDEX_SQL),
    (P.claims_rating_factor_report, P.CLAIMS_RATING_FACTOR_REPORT_SQL),
    (P.household_claim_history, P.HOUSEHOLD_CLAIM_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same_rows(query(spark, d).collect(), duck_rows(sql, d))


def base_row(**overrides):
    row = {c: "A" for c in CLAIMS_COLUMNS}
    row.update({c: "1.5" for c in CLAIMS_COLUMNS if c.startswith(("Var", "NVVar"))})
    row.update(Row_ID="1", Household_ID="9", Claim_Amount="0")
    row.update(overrides)
    return tuple(row[c] for c in CLAIMS_COLUMNS)


def test_completeness_rules(spark):
    rows = [
        base_row(Row_ID="1"),
        base_row(Row_ID="2", Cat1=None),
        base_row(Row_ID="3", Cat1="?"),
        base_row(Row_ID="4", Cat1="??"),      # an ordinary value
        base_row(Row_ID="5", Cat1=" ?"),      # an ordinary value
        base_row(Row_ID="6", Var1="abc"),
        base_row(Row_ID="7", Household_ID=None),  # ids are not checked
    ]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    got = sorted(r.Row_ID for r in C.complete_claims(df).collect())
    assert got == ["1", "4", "5", "7"]
    assert C.complete_claims(df).schema["Var1"].dataType.typeName() == "double"


def test_labels_and_weights(spark):
    rows = [base_row(Row_ID=str(i), Claim_Amount=a) for i, a in enumerate(["0", "5", "-5", "0.0"])]
    df = C.complete_claims(spark.createDataFrame(rows, CLAIMS_SCHEMA))
    got = {r.Row_ID: (r.label, r.weight) for r in C.prepared_features(df).collect()}
    assert got == {"0": (0.0, 0.01), "1": (1.0, 0.99), "2": (1.0, 0.99), "3": (0.0, 0.01)}


def test_prepared_features_agree_with_category_index(spark):
    d = sf_dir("sf0.01")
    prepared = P.claims_prepared_features(spark, d)
    index = {(r.column_name, r.value): r.idx for r in P.claims_category_index(spark, d).collect()}
    complete = {r.Row_ID: r for r in P.claims_ingest(spark, d).collect()}
    for r in prepared.limit(200).collect():
        src = complete[r.Row_ID]
        assert len(r.features) == 32
        for i, c in enumerate(C.CLAIMS_CATEGORICAL):
            assert r.features[i] == index[(c, src[c])]
        assert r.label == (1.0 if src.Claim_Amount != 0 else 0.0)


def test_index_order_and_unseen_value(spark):
    from strata.sources.tables import CLAIMS_CATEGORICAL
    vals = ["b", "a", "c", "c", "10", "9"]
    rows = [base_row(Row_ID=str(i), Vehicle=v) for i, v in enumerate(vals)]
    df = C.complete_claims(spark.createDataFrame(rows, CLAIMS_SCHEMA))
    idx = {r.value: r.idx for r in C.category_index(df).filter(F.col("column_name") == "Vehicle").collect()}
    assert idx == {"c": 0.0, "10": 1.0, "9": 2.0, "a": 3.0, "b": 4.0}
    model = C.fit_category_indexer(df)
    unseen = C.complete_claims(spark.createDataFrame([base_row(Row_ID="99", Vehicle="zz")], CLAIMS_SCHEMA))
    assert model.transform(unseen).first()["Vehicle_idx"] == 5.0


def test_split_partition_independent(spark):
    d = sf_dir("sf0.1")
    a = P.claims_train_test_split(spark, d)
    b = C.split_claims(P.load_complete_claims(spark, d).repartition(13), 40).select("Row_ID", "part")
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.filter(F.col("part") == "train").count() / n
    assert n >= 10000 and abs(share - 0.7) < 0.01


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_prepared_features_match_sql(spark, sf):
    d = sf_dir(sf)
    assert_same_rows(P.claims_prepared_features(spark, d).collect(), duck_rows(P.CLAIMS_PREPARED_FEATURES_SQL, d))


def test_household_counts_only_if_insured_in_both_years(spark):
    rows = [
        base_row(Household_ID="a", Calendar_Year="2005", Claim_Amount="10"),
        base_row(Household_ID="a", Calendar_Year="2005", Claim_Amount="0", Cat1=None),
        base_row(Household_ID="a", Calendar_Year="2006", Claim_Amount="-3"),   # a reversal is a claim
        base_row(Household_ID="b", Calendar_Year="2005"),
        base_row(Household_ID="b", Calendar_Year="2006"),
        base_row(Household_ID="c", Calendar_Year="2005"),
        base_row(Household_ID="c", Calendar_Year="2007", Claim_Amount="5"),    # a year without insurance between
        base_row(Household_ID="d", Calendar_Year="2005", Claim_Amount="?"),
        base_row(Household_ID="d", Calendar_Year="2006", Claim_Amount="5"),
    ]
    found = C.household_claim_history(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()
    assert sorted(tuple(row) for row in found) == [(2005, False, 1, 0, 0.0), (2005, True, 1, 1, 1.0)]
