"""Claims jobs: ingest, missing-value profile, duplicates, category indexes and features.

Query functions take ``(spark, data_dir)`` and read the ``claims`` table.
Model jobs live in ``strata.plans.claims_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import claims as C
from strata.sources.tables import CLAIMS_COLUMNS, CLAIMS_NUMERIC, CLAIMS_SCHEMA, read_table, read_with_schema

SPLIT_SEED = 40


def load_complete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.complete_claims(read_table(spark, data_dir, "claims"))


def claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_complete_claims(spark, data_dir)


def claims_missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_value_profile(read_table(spark, data_dir, "claims"))


def claims_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_records(read_table(spark, data_dir, "claims"))


def claims_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_index(load_complete_claims(spark, data_dir))


def claims_rating_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency, claim size and cost per record for every value of every rating factor."""
    return C.rating_factors(load_complete_claims(spark, data_dir))


def household_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a household's claim in one year foretells one in the next."""
    return C.household_claim_history(read_table(spark, data_dir, "claims"))


def claims_prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.prepared_features(load_complete_claims(spark, data_dir))


def claims_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return C.split_claims(load_complete_claims(spark, data_dir), seed).select("Row_ID", "part")


def run_claims_ingest(spark: SparkSession, input_path: str, output_dir: str) -> dict:
    """Read all 35 columns as text with an explicit schema; write complete claims and the quarantine."""
    raw = read_with_schema(spark, input_path, CLAIMS_SCHEMA)
    out = output_dir.rstrip("/")
    C.complete_claims(raw).write.mode("overwrite").parquet(f"{out}/claims")
    C.incomplete_claims(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/claims").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"read": raw.count(), "kept": kept, "quarantined": quarantined}


def run_prepare_claims(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """The preparation job: complete claims to model-ready rows, written as Parquet."""
    raw = read_with_schema(spark, input_path, CLAIMS_SCHEMA)
    out = f"{output_dir.rstrip('/')}/prepared"
    C.prepared_features(C.complete_claims(raw)).write.mode("overwrite").parquet(out)
    return out


# --------------------------------------------------------------- SQL oracles

_CHECKED = [c for c in CLAIMS_COLUMNS if c not in ("Row_ID", "Household_ID")]
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND {c} <> '?'" for c in _CHECKED)
_PARSES = " AND ".join(f"regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
                       for c in CLAIMS_NUMERIC)
_TYPED = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c in CLAIMS_NUMERIC else c for c in CLAIMS_COLUMNS)

# Complete claims, typed.
COMPLETE_CLAIMS_SQL = f"""
complete_claims AS (
  SELECT {_TYPED} FROM claims WHERE {_PRESENT} AND {_PARSES}
)"""

CLAIMS_INGEST_SQL = f"WITH {COMPLETE_CLAIMS_SQL} SELECT * FROM complete_claims"

_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '?') AS question_marks, count(*) AS rows FROM claims"
    for c in CLAIMS_COLUMNS)
CLAIMS_MISSING_VALUE_PROFILE_SQL = (
    _PROFILE_ROWS + " UNION ALL SELECT '*', count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _CHECKED)
    + "), count(*) FILTER (WHERE " + " OR ".join(f"{c} = '?'" for c in _CHECKED) + "), count(*) FROM claims")

_OTHERS = ", ".join(c for c in CLAIMS_COLUMNS if c != "Row_ID")
CLAIMS_DUPLICATE_RECORDS_SQL = f"""
SELECT ids[1] AS first_row_id, copies, ids AS row_ids FROM (
  SELECT count(*) AS copies, list(Row_ID ORDER BY CAST(Row_ID AS DECIMAL(38,0)), Row_ID) AS ids
  FROM claims GROUP BY {_OTHERS} HAVING count(*) >= 2)"""

_CATS = ", ".join(["Vehicle", "Calendar_Year", "Model_Year", "Blind_Make", "Blind_Model", "Blind_Submodel"]
                  + [f"Cat{i}" for i in range(1, 13)] + ["OrdCat", "NVCat"])
CLAIMS_CATEGORY_INDEX_SQL = f"""WITH {COMPLETE_CLAIMS_SQL},
long AS (UNPIVOT (SELECT {_CATS} FROM complete_claims) ON {_CATS} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx
FROM c"""

CLAIMS_RATING_FACTOR_REPORT_SQL = f"""WITH {COMPLETE_CLAIMS_SQL},
long AS (UNPIVOT (SELECT Claim_Amount, {_CATS} FROM complete_claims) ON {_CATS} INTO NAME column_name VALUE value)
SELECT column_name, value, count(*) AS records, count(*) FILTER (WHERE Claim_Amount <> 0) AS claims,
       sum(Claim_Amount) AS claim_amount, count(*) FILTER (WHERE Claim_Amount <> 0) / count(*) AS frequency,
       sum(Claim_Amount) / nullif(count(*) FILTER (WHERE Claim_Amount <> 0), 0) AS severity, avg(Claim_Amount) AS cost
FROM long GROUP BY column_name, value"""

HOUSEHOLD_CLAIM_HISTORY_SQL = """WITH years AS (
  SELECT Household_ID, CAST(Calendar_Year AS INTEGER) AS year, bool_or(CAST(Claim_Amount AS DOUBLE) <> 0) AS claimed
  FROM claims WHERE regexp_full_match(Calendar_Year, '[0-9]{4}')
    AND regexp_full_match(Claim_Amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  GROUP BY Household_ID, year)
SELECT a.year AS calendar_year, a.claimed AS had_claim, count(*) AS households,
       count(*) FILTER (WHERE b.claimed) AS claimed_next, count(*) FILTER (WHERE b.claimed) / count(*) AS next_frequency
FROM years a JOIN years b ON a.Household_ID = b.Household_ID AND b.year = a.year + 1 GROUP BY a.year, a.claimed"""

_CONTINUOUS = [f"Var{i}" for i in range(1, 9)] + [f"NVVar{i}" for i in range(1, 5)]
_CAT_LIST = [c.strip() for c in _CATS.split(",")]
_JOINS = "\n".join(
    f"LEFT JOIN idx AS i{n} ON i{n}.column_name = '{c}' AND i{n}.value = cc.{c}" for n, c in enumerate(_CAT_LIST))
_FEATURE_LIST = ", ".join([f"i{n}.idx" for n in range(len(_CAT_LIST))] + [f"cc.{c}" for c in _CONTINUOUS])

# Model-ready rows with indexes fitted on all complete claims.
CLAIMS_PREPARED_FEATURES_SQL = f"""WITH {COMPLETE_CLAIMS_SQL},
long AS (UNPIVOT (SELECT {_CATS} FROM complete_claims) ON {_CATS} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value),
idx AS (SELECT column_name, value,
               CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM c)
SELECT cc.Row_ID, [{_FEATURE_LIST}] AS features, cc.Claim_Amount,
       CAST(CASE WHEN cc.Claim_Amount <> 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       CAST(CASE WHEN cc.Claim_Amount <> 0 THEN 0.99 ELSE 0.01 END AS DOUBLE) AS weight
FROM complete_claims cc
{_JOINS}"""
