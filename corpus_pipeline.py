"""From raw documents to shards for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns
documents again; the last one adds each document's shard and slot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.language import identify_languages, labelled_sample, train_language_model
from strata.llm.mixing import mix_documents
from strata.llm.ngram_join import similar_groups
from strata.llm.sharding import shard_documents
from strata.llm.storage import stored


def _filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The documents that ``keep`` holds for, once ``judge`` has added its columns to their ids and texts.

    All other columns travel in a struct, so that none is replaced by a column of ``judge``.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *[f"`{name}`" for name in others]).alias("_others"))
    columns = [F.col(name) if name in ("doc_id", "text") else F.col("_others").getField(name).alias(name) for name in docs.columns]
    return judge(packed).filter(keep).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or, if any document names its language, without a likely one."""
    model = train_language_model(labelled_sample(docs, F.lit(True)))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _filtered(docs, lambda texts: identify_languages(texts, model), "not rejected")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose five-word shingles agree to 80 percent, keep the one with the smallest id."""
    copies = similar_groups(docs, shingle_words=5, percent=80).filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _filtered(docs, lambda texts: find_benchmark_passages(texts, benchmark), "not contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
