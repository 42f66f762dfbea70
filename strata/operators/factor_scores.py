"""Score all users against all items of a factor model, block by block.

Item factors are cut into tiles of fixed size. Each tile is broadcast, and the users
pass it in place: a task multiplies a batch of users with the tile and keeps only a
short list, or one count, per user. So no user is shuffled, the whole matrix never
exists, and scores that are equal keep their order by item id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_TILE = 1 << 17
#: Scores that a task holds at a time.
SCORES_PER_BATCH = 1 << 22

Step = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict[str, pa.Array]]


def _pass_tiles(users: DataFrame, items: DataFrame, step: Step) -> DataFrame:
    """Let users (features, other columns) pass every tile of items (item, features).

    ``step`` gets a batch of users, the item ids of the tile in ascending order and the scores,
    and returns new values for some of the users' columns.
    """
    spark, names = users.sparkSession, users.columns
    tiles = max(1, -(-items.count() // ITEMS_PER_TILE))

    def meet(tile):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, factors = tile.value
            rows = max(1, SCORES_PER_BATCH // max(1, len(ids)))
            for batch in batches:
                for start in range(0, len(batch), rows):
                    part = batch.slice(start, rows)
                    features = np.stack(part.column("features").to_numpy(zero_copy_only=False))
                    # Products are summed in double precision and rounded to the factors' own type.
                    scores = (features.astype(np.float64) @ factors.astype(np.float64).T).astype(factors.dtype)
                    new = step(part, ids, scores)
                    yield pa.RecordBatch.from_arrays([new.get(name, part.column(name)) for name in names], names=names)

        return run

    for number in range(tiles):
        tile = items.filter(F.pmod(F.xxhash64("item"), F.lit(tiles)) == number).select("item", "features").orderBy("item").toPandas()
        if len(tile):
            shared = spark.sparkContext.broadcast((tile["item"].to_numpy(), np.stack(tile["features"])))
            users = users.mapInArrow(meet(shared), users.schema)
    return users


def top_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k items with the highest score for each user: (user, rank, item, score), ties to the smaller item.

    ``users`` is (user, features) and ``items`` is (item long, features).
    """
    def keep_best(part: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray) -> dict[str, pa.Array]:
        if len(ids) > k:
            # Ascending items and a stable choice among equal scores: a number that holds both decides.
            bits = np.ascontiguousarray(scores, np.float64) + 0.0
            order = bits.view(np.int64)
            order ^= (order >> 63) & np.int64(0x7FFFFFFFFFFFFFFF)
            least = np.partition(order, -k, axis=1)[:, -k:].min(axis=1)[:, None]
            above, equal = order > least, order == least
            kept = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1)[:, None]))
            place = np.nonzero(kept)[1].reshape(len(scores), k)
        else:
            place = np.broadcast_to(np.arange(len(ids)), scores.shape)
        score, item = np.take_along_axis(scores, place, axis=1).astype(np.float64), ids[place]
        best = []
        for old, new_scores, new_items in zip(part.column("best").to_pylist(), (-score).tolist(), item.tolist()):
            best.append([{"minus": s, "item": i} for s, i in sorted([*((x["minus"], x["item"]) for x in old), *zip(new_scores, new_items)])[:k]])
        return {"best": pa.array(best, part.schema.field("best").type)}

    empty = F.array().cast("array<struct<minus: double, item: long>>").alias("best")
    kind = items.schema["features"].dataType.elementType
    found = _pass_tiles(users.select("user", "features", empty), items, keep_best)
    return found.select("user", F.posexplode("best").alias("_place", "_best")).select(
        "user", (F.col("_place") + 1).cast("int").alias("rank"), F.col("_best.item").alias("item"),
        (-F.col("_best.minus")).cast(kind).alias("score"))


def count_better(users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``better`` to users (features, wanted, wanted_features, known, other columns).

    It counts the items that come before the item ``wanted`` in the user's ranking
    by score, ties to the smaller item, without those that the array ``known`` lists.
    """
    def count(part: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray) -> dict[str, pa.Array]:
        features = np.stack(part.column("features").to_numpy(zero_copy_only=False)).astype(np.float64)
        wanted_features = np.stack(part.column("wanted_features").to_numpy(zero_copy_only=False)).astype(np.float64)
        wanted = part.column("wanted").to_numpy()[:, None]
        own = (features * wanted_features).sum(axis=1).astype(scores.dtype)[:, None]
        better = ((scores > own) | ((scores == own) & (ids < wanted))) & (ids != wanted)
        known = part.column("known")
        row = np.repeat(np.arange(len(part)), known.value_lengths().to_numpy())
        item = known.flatten().to_numpy()
        place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
        here = ids[place] == item
        better[row[here], place[here]] = False
        return {"better": pa.array(part.column("better").to_numpy() + better.sum(axis=1), pa.int64())}

    return _pass_tiles(users.withColumn("better", F.lit(0).cast("long")), items, count)

