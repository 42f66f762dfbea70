"""Area under the ROC curve, exact or from a bounded number of bins.

Exact AUC is the probability that a random positive scores above a random
negative, ties counting one half. Per group it equals

    sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N)

which needs a running count of negatives in score order. Scores are first
reduced to one row per (group, score) by a partial aggregate; a global
``orderBy`` then range-partitions those rows (Spark samples the keys, so a
dense region is split across tasks), and each task sums its own rows with
pandas while carrying the running count. Only per-(group, task) totals are
combined at the end: a table of at most groups x tasks rows. No group is
gathered into a single task and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_auc(df: DataFrame, score: str | Column, label: str | Column,
              group: str | Column | None = None) -> DataFrame:
    """Exact ROC area per group: ``(g, auc, pos, neg)``; ``auc`` is NULL if a class is absent.

    ``label`` is 1 for positives and 0 for negatives; ``group`` is a single
    column (omit it for one overall row with ``g`` = 0).
    """
    score_c = F.col(score) if isinstance(score, str) else score
    label_c = F.col(label) if isinstance(label, str) else label
    group_c = F.lit(0) if group is None else (F.col(group) if isinstance(group, str) else group)
    rows = df.select(group_c.alias("g"), score_c.cast("double").alias("s"), label_c.cast("double").alias("y"))
    counts = rows.groupBy("g", "s").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).cast("long").alias("neg"))
    ordered = counts.orderBy("g", "s").withColumn("pid", F.spark_partition_id())
    g_type = ordered.schema["g"].dataType
    schema = T.StructType([
        T.StructField("pid", T.IntegerType()), T.StructField("g", g_type),
        T.StructField("pos", T.LongType()), T.StructField("neg", T.LongType()),
        T.StructField("within", T.DoubleType())])
    # Defined here so that it is shipped with the job rather than imported by workers.
    def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per task: for each group, positives, negatives and the within-task pair sum."""
        carry: dict = {}
        pid = None
        for b in batches:
            if b.empty:
                continue
            pid = int(b["pid"].iloc[0])
            neg_before = b.groupby("g", sort=False)["neg"].cumsum() - b["neg"]
            offset = b["g"].map({g: v[1] for g, v in carry.items()}).fillna(0).astype("float64")
            contrib = b["pos"] * (neg_before + offset + 0.5 * b["neg"])
            part = pd.DataFrame({"g": b["g"], "pos": b["pos"], "neg": b["neg"], "c": contrib})
            sums = part.groupby("g", sort=False).agg(pos=("pos", "sum"), neg=("neg", "sum"), c=("c", "sum"))
            for g, row in sums.iterrows():
                p0, n0, c0 = carry.get(g, (0, 0, 0.0))
                carry[g] = (p0 + int(row["pos"]), n0 + int(row["neg"]), c0 + float(row["c"]))
        if carry:
            yield pd.DataFrame({
                "pid": [pid] * len(carry),
                "g": list(carry.keys()),
                "pos": [v[0] for v in carry.values()],
                "neg": [v[1] for v in carry.values()],
                "within": [v[2] for v in carry.values()],
            })

    partial = ordered.select("pid", "g", "pos", "neg").mapInPandas(_partial_sums, schema)
    before = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    partial = partial.withColumn("neg_before", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    total = partial.groupBy("g").agg(
        F.sum(F.col("within") + F.col("pos") * F.col("neg_before")).alias("num"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    den = F.col("pos").cast("double") * F.col("neg").cast("double")
    return total.select("g", F.when(den > 0, F.col("num") / den).alias("auc"),
                        F.col("pos").cast("bigint").alias("pos"), F.col("neg").cast("bigint").alias("neg"))


def sketched_feature_auc(df: DataFrame, features: Sequence[str], label: str,
                         points: int = 1000, sketch_k: int = 2000) -> DataFrame:
    """Approximate ROC area of each feature alone, from one scan: ``(feature, auc)``.

    A KLL quantile sketch per feature and class holds a bounded number of
    values, however many rows there are. ``points`` evenly spaced quantiles of
    each class then stand for its rows in the exact formula, ties counting one half.
    The area is NULL if a class has no value.
    """
    sketches = df.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("_class")).agg(
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), sketch_k).alias(c) for c in features],
        *[F.count(c).alias(f"{c}__n") for c in features])
    long = sketches.select("_class", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.when(F.col(f"{c}__n") > 0, F.col(c)).alias("sketch")) for c in features])))
    # Written as text, since a thousand literals made one by one take longer than the scan.
    ranks = F.expr(f"array({', '.join(f'{(i + 0.5) / points}D' for i in range(points))})")
    values = long.filter("sketch is not null").select(
        "feature", "_class", F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value"))
    counts = values.groupBy("feature", "value").agg(F.count_if(F.col("_class") == 1).alias("pos"), F.count_if(F.col("_class") == 0).alias("neg"))
    up_to = F.sum("neg").over(Window.partitionBy("feature").orderBy("value"))
    won = counts.withColumn("won", F.col("pos") * (up_to - F.col("neg") / 2))
    return won.groupBy("feature").agg(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("auc"))
