"""Schemas and readers for the six raw tables.

Each table is read with an explicit schema, never by inference, so a change
in the export fails loudly instead of silently retyping a column. Parquet is
the default layout; CSV and plain or gzip text (the exports' original forms)
are accepted by extension, and ``read_log_lines`` reads raw text logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("log_file", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAG_SCORES_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("tagId", T.LongType()),
    T.StructField("relevance", T.DoubleType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("tagId", T.LongType()),
    T.StructField("tag", T.StringType()),
])

# Header-less event layout: _c0 is the label, _c1.._c28 the features.
COLLISION_FEATURES = [f"_c{i}" for i in range(1, 29)]
COLLISIONS_SCHEMA = T.StructType(
    [T.StructField("_c0", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in COLLISION_FEATURES]
)

# Claims export: 35 text columns in file order.
CLAIMS_CATEGORICAL = (
    ["Vehicle", "Calendar_Year", "Model_Year", "Blind_Make", "Blind_Model", "Blind_Submodel"]
    + [f"Cat{i}" for i in range(1, 13)]
    + ["OrdCat", "NVCat"]
)
CLAIMS_CONTINUOUS = [f"Var{i}" for i in range(1, 9)] + [f"NVVar{i}" for i in range(1, 5)]
CLAIMS_NUMERIC = CLAIMS_CONTINUOUS + ["Claim_Amount"]
CLAIMS_COLUMNS = (
    ["Row_ID", "Household_ID", "Vehicle", "Calendar_Year", "Model_Year",
     "Blind_Make", "Blind_Model", "Blind_Submodel"]
    + [f"Cat{i}" for i in range(1, 13)]
    + ["OrdCat"]
    + [f"Var{i}" for i in range(1, 9)]
    + ["NVCat"]
    + [f"NVVar{i}" for i in range(1, 5)]
    + ["Claim_Amount"]
)
CLAIMS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLAIMS_COLUMNS])

_SCHEMAS = {
    "access_log": ACCESS_LOG_SCHEMA,
    "access_log_archive": ACCESS_LOG_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "tag_scores": TAG_SCORES_SCHEMA,
    "tags": TAGS_SCHEMA,
    "collisions": COLLISIONS_SCHEMA,
    "claims": CLAIMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType,
                     header: bool = True) -> DataFrame:
    """Read Parquet, CSV or text at ``path`` with the given schema.

    CSV keeps empty fields as NULL and never infers types, and a header that
    does not name the schema's columns in order stops the job; gzip is handled by
    the codec. Reading a gzip file is a single task, so callers that train on
    it repartition afterwards.
    """
    lower = path.lower()
    if lower.endswith((".csv", ".csv.gz", ".csv.bz2")):
        return (spark.read.schema(schema).option("header", str(header).lower())
                .option("enforceSchema", str(not header).lower())
                .option("mode", "PERMISSIVE").csv(path))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables of a data folder with its explicit schema."""
    return read_with_schema(spark, table_path(data_dir, name), _SCHEMAS[name])


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw text log (plain or gzip) as ``(value, log_file)``, one row per line."""
    return (spark.read.text(path)
            .select("value", F.input_file_name().alias("log_file")))


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts for a folder or a single file.

    The streaming source lists a folder; a single Parquet file is turned into
    a one-file glob so that it can be streamed as well.
    """
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and "[" not in stripped:
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return stripped


def balance_partitions(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A small file with one row group is read by a single task; when the work
    per row is heavy (parsing log lines), a round-robin repartition to the
    default parallelism lets every core take part. A large input already
    splits into many tasks and is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
