"""Keyed random splits, samples and folds that survive re-partitioning.

Rows with a natural key use it. Rows without one (events, where identical
repeated rows are separate events) are first given a copy number 1..n
within each group of identical rows; ``(content, copy)`` is then a key, so
identical copies can land in different parts while the result as a
multiset stays independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.random import bucket_by_weights, keyed_uniform


#: Copies of one row that one task writes out.
COPIES_PER_TASK = 100_000


def number_copies(df: DataFrame, cols: Sequence[str], copy_col: str = "copy") -> DataFrame:
    """Add ``copy`` = 1..n over each group of rows identical in ``cols``.

    Identical rows are counted in one aggregate, whose map side already reduces a
    group with a large share of all rows to one row per task. Groups are then written
    out again; one of more than ``COPIES_PER_TASK`` rows is first dealt to
    several tasks. Every value comes back as it was: grouping takes -0.0
    for 0.0, so the sign of a zero is part of the key.
    """
    decimals = [name for name, kind in df.select(*cols).dtypes if kind in ("double", "float")]
    is_minus_zero = [(F.col(c) == 0) & (F.col(c).cast("string") == "-0.0") for c in decimals]
    signs = F.array(*is_minus_zero) if decimals else F.lit(0)
    groups = df.select(*cols, signs.alias("_signs")).groupBy(*cols, "_signs").agg(F.count("*").alias("_n"))
    groups = groups.withColumns({c: F.when(F.col("_signs")[i], F.lit(-0.0).cast(df.schema[c].dataType)).otherwise(F.col(c))
                                 for i, c in enumerate(decimals)})
    few = groups.filter(F.col("_n") <= COPIES_PER_TASK).withColumn("_first", F.lit(1).cast("long"))
    many = groups.filter(F.col("_n") > COPIES_PER_TASK).withColumn(
        "_first", F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(COPIES_PER_TASK).cast("long")))).repartition(*cols, "_first")
    last = F.least("_n", F.col("_first") + (COPIES_PER_TASK - 1))
    return few.unionByName(many).select(*cols, F.explode(F.sequence("_first", last)).alias(copy_col))


def assign_part(df: DataFrame, key_cols: Sequence[str], seed: int, weights=(0.7, 0.3),
                labels=("train", "test"), salt: str = "split", part_col: str = "part") -> DataFrame:
    """Label each row with a part drawn independently with the given weights."""
    u = keyed_uniform(salt, seed, *[F.col(c) for c in key_cols])
    return df.withColumn(part_col, bucket_by_weights(u, list(weights), list(labels)))


def keyed_sample(df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int,
                 salt: str = "sample") -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    return df.filter(keyed_uniform(salt, seed, *[F.col(c) for c in key_cols]) < F.lit(float(fraction)))


def assign_folds(df: DataFrame, key_cols: Sequence[str], seed: int,
                 weights=(0.33, 0.33, 0.34), salt: str = "fold", fold_col: str = "fold") -> DataFrame:
    """Integer fold 0..len(weights)-1 for each row, drawn independently per key."""
    u = keyed_uniform(salt, seed, *[F.col(c) for c in key_cols])
    labels = list(range(len(weights)))
    return df.withColumn(fold_col, bucket_by_weights(u, list(weights), labels).cast("int"))


def fold_train_test(folded: DataFrame, fold: int, fold_col: str = "fold") -> tuple[DataFrame, DataFrame]:
    """Training set (every other fold) and test set (fold ``fold``)."""
    return folded.filter(F.col(fold_col) != fold), folded.filter(F.col(fold_col) == fold)
