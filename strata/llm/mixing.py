"""Mix sources to target weights by Pareto order sampling.

The targets share out all words of the corpus by weight, but no source is used
more than ``most_copies`` times. A target asks for so many copies of each of its
source's texts. Whole copies are certain. The fraction left is a sample, in which a
text's probability is in proportion to its words: texts are ranked by their random
odds over their odds of inclusion, and the first ones that fit fill the words that
the source still lacks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.random import keyed_uniform
from strata.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Texts of one source that are ranked one by one at a time; cells that fit whole are decided by counts.
TEXTS_PER_CELL = 1000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, other columns): each source's words in the mix.

    Sources take the weights in turn, ordered by code point with null last. What
    a source cannot take goes to the others by weight. So every target is its
    weight times one common level, or its limit. The level is found by
    ordering the sources by the level at which they reach their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    limit = F.col("source_size") * float(most_copies)
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    first = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest_words = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(first), F.lit(0.0))
    rest_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(first), F.lit(0.0))
    reached = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    level = F.min(reached).over(whole)["level"]
    return (ranked.withColumn("level", rest_words / rest_weight).withColumn("common", level)
            .withColumn("target", F.least(limit, F.col("weight") * F.coalesce("common", F.lit(0.0))))
            .select(*sizes.columns, "target"))


def _fill(texts: pd.DataFrame) -> pd.DataFrame:
    """Take texts in rank order, passing over those that no longer fit; ``room`` becomes the room left."""
    texts = texts.sort_values(["rank", "doc_id"], kind="stable")
    taken, room = np.zeros(len(texts), bool), float(texts["room"].iloc[0])
    for i, words in enumerate(texts["size"].to_numpy()):
        if words <= room:
            room -= words
            taken[i] = True
    return texts.assign(taken=taken, room=room)[["source", "cell", "doc_id", "size", "taken", "room"]]


def _swap(texts: pd.DataFrame) -> pd.DataFrame:
    """The texts taken, after the one swap that comes closest to the room left."""
    texts = texts.sort_values(["cell", "doc_id"], kind="stable")
    size, taken, room = texts["size"].to_numpy(), texts["taken"].to_numpy(copy=True), float(texts["room"].iloc[0])
    gone, new = np.append(np.flatnonzero(taken), -1), np.append(np.flatnonzero(~taken), -1)
    change = np.append(size[new[:-1]], 0)[:, None] - np.append(size[gone[:-1]], 0)
    j, i = np.unravel_index(np.abs(room - change).argmin(), change.shape)
    taken[gone[i]] &= gone[i] < 0
    taken[new[j]] |= new[j] >= 0
    return pd.DataFrame({"doc_id": texts["doc_id"].to_numpy()[taken]}, dtype="int64")


def _fill_sources(ranked: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill each source's room with its texts in rank order: the runs of cells that fit whole, and texts taken one by one.

    A run ends at the cell that no longer fits whole, whose texts are taken one by
    one. The next run goes on behind it with the texts that fit the room left,
    until no source has any.
    """
    runs, singles = [], []
    while True:
        left = ranked.join(rooms, F.col("source").eqNullSafe(F.col("_source"))).filter("cell > after and size <= longest")
        cells = (left.groupBy("source", "cell", "after", "longest", "room").agg(F.sum("size").alias("words"))
                 .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("cell"))))
        edge = F.min(F.when(F.col("upto") > F.col("room"), F.struct("cell", (F.col("room") - F.col("upto") + F.col("words")).alias("room"))))
        runs.append(stored(cells.groupBy(F.col("source").alias("_source"), "after", "longest")
                           .agg(edge.alias("edge"), F.min(F.col("room") - F.col("upto")).alias("rest"))
                           .select("_source", "after", "longest", F.col("edge.cell").alias("edge"),
                                   F.coalesce("edge.room", "rest").alias("room")), "mix-runs"))
        at_edge = (ranked.join(runs[-1], F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("edge")))
                   .filter("size > 0 and size <= longest and room > 0").select("source", "cell", "doc_id", "size", "rank", "room"))
        singles.append(stored(at_edge.groupBy("source").applyInPandas(
            _fill, "source string, cell long, doc_id long, size long, taken boolean, room double"), "mix-singles"))
        rooms = (singles[-1].groupBy(F.col("source").alias("_source"), F.col("cell").alias("after")).agg(F.min("room").alias("room"))
                 .withColumn("longest", F.col("room")).filter("room >= 1"))
        if rooms.isEmpty():
            return reduce(DataFrame.union, runs), reduce(DataFrame.union, singles)


def copies_for_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                   seed: int = 0) -> DataFrame:
    """How often the mix takes each text: (doc_id, source, size, source_size, target, copies).

    Sizes are counted in words; a null text has none and is taken only as often
    as is certain. The draw depends on ids and the seed, not on partitions.
    """
    u = keyed_uniform("mix", seed, "doc_id")
    sized = stored(documents.select("doc_id", "source", word_count().alias("size"), u.alias("u")), "mix-sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                                F.sum(F.col("size").cast("double") ** 2).alias("squares"),
                                                                F.count("*").alias("n")), weights, most_copies), "mix-sources")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(rate + 1e-9)
    share = F.greatest(rate - F.col("certain"), F.lit(0.0))
    plan = (sources.withColumn("certain", certain).withColumn("share", share)
            .withColumn("lacking", F.col("target") - F.col("certain") * F.col("source_size"))
            .withColumn("cells", F.ceil(F.col("n") / TEXTS_PER_CELL)).withColumnRenamed("source", "_source"))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Probabilities in proportion to the words add up to the words that the source lacks.
    chance = F.try_divide(F.col("share") * F.col("size") * F.col("source_size"), F.col("squares"))
    chance = F.least(F.greatest(F.coalesce(chance, F.lit(0.0)), F.lit(1e-12)), F.lit(1 - 1e-12))
    rank = (F.col("u") / (1 - F.col("u"))) * ((1 - chance) / chance)
    position = F.col("rank") * F.col("share") / (1 - F.col("share") + F.col("rank") * F.col("share"))
    ranked = joined.withColumn("rank", rank).withColumn("cell", F.floor(position * F.col("cells")))
    runs, singles = _fill_sources(ranked, plan.select("_source", F.lit(-1).alias("after"), F.lit(float("inf")).alias("longest"),
                                                      F.col("lacking").alias("room")))
    room_left = (runs.select("_source", "room").union(singles.select("source", "room"))
                 .groupBy("_source").agg(F.min("room").alias("room")))
    filled = (singles.drop("room").join(room_left, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source")
              .applyInPandas(_swap, "doc_id long").distinct().withColumn("fits", F.lit(1)))
    whole = runs.groupBy("_source").agg(F.collect_list(F.struct("after", "longest", "edge")).alias("runs"))
    in_run = F.exists("runs", lambda run: (F.col("cell") > run["after"]) & (F.col("size") <= run["longest"])
                      & (run["edge"].isNull() | (F.col("cell") < run["edge"])))
    placed = ranked.join(whole, F.col("source").eqNullSafe(F.col("_source"))).withColumn("all_fit", in_run)
    return (placed.join(filled, "doc_id", "left")
            .withColumn("copies", (F.col("certain") + F.when(F.col("all_fit"), 1).otherwise(F.coalesce("fits", F.lit(0))))
                        .cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus itself: every row as often as the mix takes it, with unchanged columns."""
    copies = copies_for_mix(documents, weights, most_copies, seed).select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return (documents.join(copies.filter("_copies > 0").distinct(), F.col("doc_id") == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = copies_for_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")
