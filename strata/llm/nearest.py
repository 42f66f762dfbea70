"""Exact nearest neighbours by inner product with a block matrix join.

Query and candidate vectors are packed into tiles, and every tile of queries
meets every tile of candidates in a task of its own. Vectors are rounded to int8
with one scale each. The product of two int8 tiles, with a bound on its
rounding error, tells which pairs can be among the nearest; only those are
computed again in double precision. Heaps keep the best of each tile, and the
tiles' lists are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_TILE = 2048
CANDIDATES_PER_TILE = 16384


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (held as floats, in which their products are exact), scales, and lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    values = np.rint(vectors / scale[:, None])
    return values.astype(np.float32), scale, np.linalg.norm(vectors - values * scale[:, None], axis=1)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """The k nearest candidates of each query, as (query, candidate, product), without the query itself."""
    found = []
    q8, q_scale, q_error = _rounded(queries)
    c8, c_scale, c_error = _rounded(vectors)
    q_length, c_length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        product = (q8[part] @ c8.T) * q_scale[part, None] * c_scale
        bound = (np.outer(q_error[part], c_length) + np.outer(q_length[part] + q_error[part], c_error)) * 1.001 + 1e-9
        for row, query in enumerate(range(start, min(start + 256, len(queries)))):
            other = ids != query_ids[query]
            low = np.where(other, product[row] - bound[row], -np.inf)
            least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
            left = np.flatnonzero(other & (product[row] + bound[row] >= least))
            exact = (vectors[left] * queries[query]).sum(axis=1)
            best = heapq.nsmallest(k, zip(-exact, ids[left]))
            found += [(int(query_ids[query]), int(i), -float(negative)) for negative, i in best]
    return found


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the largest inner product for each query, as (query_id, rank, vec_id, score).

    Both tables have (vec_id, embedding); a query never finds its own vec_id.
    Ties go to the smaller vec_id. Vectors that are null, empty, zero or hold a null
    or non-finite component take no part, and only vectors of equal length meet.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(vector, lambda x: x != 0))

    def packed(table: DataFrame, per_tile: int) -> tuple[DataFrame, int]:
        table = table.select("vec_id", vector.alias("vector"), F.size("embedding").alias("length")).filter(
            F.col("embedding").isNotNull() & usable)
        tiles = max(1, -(-table.count() // per_tile))
        return table.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")), tiles

    left, left_tiles = packed(queries, QUERIES_PER_TILE)
    right, right_tiles = packed(candidates, CANDIDATES_PER_TILE)
    left = left.withColumnRenamed("tile", "left_tile").withColumn(
        "right_tile", F.explode(F.sequence(F.lit(0), F.lit(right_tiles - 1))))
    right = right.withColumnRenamed("tile", "right_tile").withColumn(
        "left_tile", F.explode(F.sequence(F.lit(0), F.lit(left_tiles - 1))))
    cell = ["length", "left_tile", "right_tile"]

    def join(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = tile_nearest(queries["vec_id"].to_numpy(), np.stack(queries["vector"]),
                                 candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    tops = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(join, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tops.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)
