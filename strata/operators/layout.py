"""Physical layout helpers for iterative model fits."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 200_000


def sized_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION,
                     order_col: str | None = None) -> DataFrame:
    """Repartition to about ``rows_per_partition`` rows per task.

    Tree fits make one pass per tree level; on a small tuning sample, many
    near-empty tasks cost more than the work, while a large sample still
    spreads over many tasks. With ``order_col`` (a per-row key) rows are
    placed by that key and sorted by it inside each task, so a seeded fit
    sees the same rows in the same order however the input was partitioned
    (bootstrap and subsampling draws follow row order).
    """
    n = max(1, -(-df.count() // rows_per_partition))
    if order_col is None:
        return df.repartition(n)
    return df.repartition(n, order_col).sortWithinPartitions(order_col)


def materialize(df: DataFrame) -> DataFrame:
    """Persist and fill the cache now, so concurrent fits share one computation."""
    df = df.persist()
    df.count()
    return df
