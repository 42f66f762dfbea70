"""Exact nearest neighbours among all pairs of items with a sparse profile each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k_per_group

#: A task compares two tiles, so each profile is sent about once per tile. A fixed number of tiles keeps that in proportion to the input.
TILES = 12
#: Fewer items than this need no tile of their own.
ITEMS_PER_TILE = 512
#: More items than this do not fit one tile; only beyond that are there more tiles.
MOST_ITEMS_PER_TILE = 1 << 15
#: Items of a tile whose profiles are laid out as a matrix at a time.
ITEMS_AT_ONCE = 2048
DECIMALS = 6


def _nearest(cosine: np.ndarray, rows: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each row its k largest values as (row id, column id, value), ties to the smaller column id."""
    order = np.argsort(columns)
    # One number holds the rounded value and then the place by id, so equal values are told apart.
    key = np.where(np.isnan(cosine), -2 * 10**DECIMALS, np.rint(cosine * 10**DECIMALS)).astype(np.int64)[:, order] * len(columns)
    key += np.arange(len(columns))[::-1]
    best = np.argpartition(key, -k, axis=1)[:, -k:] if len(columns) > k else np.broadcast_to(np.arange(len(columns)), key.shape)
    value = np.take_along_axis(key, best, axis=1) // len(columns)
    found = value > -2 * 10**DECIMALS
    return np.repeat(rows, found.sum(axis=1)), columns[order][best[found]], value[found] / 10**DECIMALS


def _first_k(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of all neighbours found, each item's k most similar."""
    item, neighbour, value = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((neighbour, -value, item))
    start = np.flatnonzero(np.append(True, np.diff(item[order]) != 0)[:len(order)])
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    order = order[rank < k]
    return item[order], neighbour[order], value[order]


def _compare_tiles(table: pa.Table, k: int, at_once: int, schema: pa.Schema) -> pa.Table:
    """Neighbours that the items of two tiles, or of one, have in each other."""
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    size = features.value_lengths().to_numpy().astype(np.int64)
    start, feature, value = np.cumsum(size) - size, features.flatten().to_numpy(), values.flatten().to_numpy()
    item, tile = table["item"].to_numpy(), table["tile"].to_numpy()

    def profiles(rows: np.ndarray) -> tuple[np.ndarray, ...]:
        own = size[rows]
        at = np.arange(own.sum()) + np.repeat(start[rows] - np.cumsum(own) + own, own)
        number = np.repeat(np.arange(len(rows)), own)
        return number, feature[at], value[at], np.sqrt(np.bincount(number, value[at] ** 2, len(rows)))

    low, high = ([rows[i:i + at_once] for i in range(0, len(rows), at_once)]
                 for rows in (np.flatnonzero(tile == table[name][0].as_py()) for name in ("low", "high")))
    one_tile = table["low"][0].as_py() == table["high"][0].as_py()
    best = [tuple(np.empty(0, field.type.to_pandas_dtype()) for field in schema)]
    for i, rows in enumerate(low):
        number, own, weight, length = profiles(rows)
        known, place = np.unique(own, return_inverse=True)
        first = np.zeros((len(rows), len(known)))
        first[number, place] = weight
        for j, others in enumerate(high[:i + 1] if one_tile else high):
            number, own, weight, other_length = profiles(others)
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            # What no item of the first matrix has adds nothing to a product.
            both = known[place] == own
            second = np.zeros((len(others), len(known)))
            second[number[both], place[both]] = weight[both]
            cosine = first @ second.T / (length[:, None] * other_length)
            if one_tile and i == j:
                cosine = np.tril(cosine, -1) + np.tril(cosine, -1).T
                np.fill_diagonal(cosine, np.nan)
            else:
                best.append(_nearest(cosine.T, item[others], item[rows], k))
            best.append(_nearest(cosine, item[rows], item[others], k))
        best = [_first_k(best, k)]
    return pa.Table.from_arrays([pa.array(column) for column in best[0]], schema=schema)


def tile_count(items: int) -> int:
    return max(1, min(TILES, -(-items // ITEMS_PER_TILE)), -(-items // MOST_ITEMS_PER_TILE))


def most_similar(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the most similar profile for every item: (item, rank, neighbour, similarity).

    ``profiles`` has one row per (item long, feature long) with a value; what is
    missing counts 0, and items without a value other than 0 take no part. The
    similarity is the cosine, rounded to six decimals; ties go to the smaller id.

    Every pair is compared once: items are dealt into tiles, each pair of tiles is one
    block of a matrix product in a task of its own, and a task returns k
    neighbours per item at most.
    """
    # Features in order are alike from item to item, which compresses well.
    items = (profiles.filter("value <> 0").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("profile"))
             .select("item", F.col("profile.feature").alias("features"), F.col("profile.value").alias("values")))
    tiles, at_once = tile_count(profiles.select("item").distinct().count()), ITEMS_AT_ONCE
    tiled = items.withColumn("tile", F.pmod(F.xxhash64("item"), F.lit(tiles)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    schema = pa.schema([("item", pa.int64()), ("neighbour", pa.int64()), ("similarity", pa.float64())])
    pairs = (tiled.select("item", "features", "values", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
             .groupBy("low", "high").applyInArrow(lambda cell: _compare_tiles(cell, k, at_once, schema),
                                                  "item long, neighbour long, similarity double"))
    return top_k_per_group(pairs, ["item"], k, [F.desc("similarity"), F.asc("neighbour")]).select(
        "item", "rank", "neighbour", "similarity")
