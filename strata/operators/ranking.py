"""Top-k selections with deterministic tie-breaking.

Global top-k uses ``orderBy().limit()``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps only its own k best rows, so no
full sort or single-task gather of the input happens. Per-group top-k uses a
``row_number`` window with a filter, which Spark turns into a
``WindowGroupLimit`` that trims each group to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a gap-free 1-based rank column.

    ``order`` must end with a unique key so that ties are broken the same way
    on every run.
    """
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine here.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], k: int,
                    order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k without gaps."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
