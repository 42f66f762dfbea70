"""Readers: CSV exports (with and without header, plain and gzip) read back with explicit schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.stats import column_summary
from strata.plans import claims as C
from strata.plans import collisions as E
from strata.plans import ratings as R
from strata.sources.tables import CLAIMS_SCHEMA, COLLISIONS_SCHEMA, RATINGS_SCHEMA, read_with_schema
from tests.conftest import sf_dir


def test_headerless_event_csv_round_trip(spark, tmp_path):
    src = spark.read.parquet(f"{sf_dir('odd')}/collisions.parquet")
    out = str(tmp_path / "events")
    src.coalesce(1).write.option("header", "false").option("compression", "gzip").csv(out)
    gz = next(p for p in (tmp_path / "events").iterdir() if p.name.endswith(".csv.gz"))
    back = read_with_schema(spark, str(gz), COLLISIONS_SCHEMA, header=False)
    assert back.columns == [f"_c{i}" for i in range(29)]
    assert back.count() == src.count()
    counts = E.run_collisions_ingest(spark, str(gz), str(tmp_path / "clean"))
    want = E.collisions_ingest(spark, sf_dir("odd")).count()
    assert counts["kept"] == want and counts["read"] == src.count()


def test_claims_csv_keeps_text(spark, tmp_path):
    src = spark.read.parquet(f"{sf_dir('odd')}/claims.parquet")
    out = tmp_path / "claims"
    src.coalesce(1).write.option("header", "true").option("emptyValue", "").csv(str(out))
    csv = next(p for p in out.iterdir() if p.name.endswith(".csv"))
    back = read_with_schema(spark, str(csv), CLAIMS_SCHEMA)
    assert back.schema == CLAIMS_SCHEMA
    # '?' and values with spaces survive as text; NULL stays NULL.
    assert back.filter(F.col("Cat2") == "?").count() == src.filter(F.col("Cat2") == "?").count()
    assert back.filter(F.col("Cat2").isNull()).count() == src.filter(F.col("Cat2").isNull()).count()
    counts = C.run_claims_ingest(spark, str(csv), str(tmp_path / "out"))
    assert counts["kept"] == C.claims_ingest(spark, sf_dir("odd")).count()


def test_ratings_csv_with_header(spark, tmp_path):
    src = spark.read.parquet(f"{sf_dir('odd')}/ratings.parquet")
    out = tmp_path / "ratings"
    src.coalesce(1).write.option("header", "true").csv(str(out))
    csv = next(p for p in out.iterdir() if p.name.endswith(".csv"))
    back = read_with_schema(spark, str(csv), RATINGS_SCHEMA)
    assert back.columns == ["userId", "movieId", "rating", "timestamp"]
    counts = R.run_ratings_ingest(spark, str(csv), str(tmp_path / "clean"))
    assert counts["kept"] == R.ratings_ingest(spark, sf_dir("odd")).count()
    assert counts["read"] == src.count()


def test_csv_with_swapped_header_is_refused(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("movieId,userId,rating,timestamp\n1,2,3.5,1500000000\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_with_schema(spark, str(path), RATINGS_SCHEMA).collect()


def test_summary_of_no_rows_has_a_row_per_column(spark):
    found = column_summary(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [(r.feature, r["count"], r["mean"]) for r in found] == [("a", 0, None), ("b", 0, None)]
