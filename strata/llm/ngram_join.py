"""Similarity join of texts by the Jaccard similarity of their word n-grams.

The join is exact and runs in three steps:

1. Texts with equal n-gram sets collapse to the one with the smallest id.
2. All n-grams have one global order: those with small hashes come first, and
   among them those of the fewest texts. If a set may lack d of its n-grams in a
   similar set, the first common n-gram of both is among the first d + 1 of
   either. Only texts that share one of these are gathered into blocks. A text
   with more than d n-grams of its own among the small hashes is left out, so
   common passages alone gather few texts.
3. Inside a block the sets, in one global order, form a prefix tree. Texts that
   begin alike share one partial overlap with every other text, and a branch is
   left as soon as the remaining lengths cannot reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import stored
from strata.llm.words import mix, shingle_hashes, word_hashes

#: N-grams and texts of a tile. Larger blocks are cut into tiles, and a task compares the texts of two of them.
TILE_SHINGLES = 800_000
TILE_TEXTS = 4000

#: N-grams whose texts one task counts, about 12 MB.
KEYS_PER_TASK = 1_000_000

#: Bytes of text that a task hashes at a time.
PIECE_BYTES = 8 << 20

#: Short hashes of the ids in blocks go to every task, so that few other texts are shuffled; at most 2^20 of them.
FILTER_BITS = 20

_SIGN = 1 << 63


def small_hashes(percent: int) -> int:
    """Hashes below this number come first in the global order: twice the share in which similar sets may differ."""
    return min(2 * max(1, 100 - percent) * (1 << 64) // 100, (1 << 64) - 1)


def leading(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The small hashes of a set, or the whole set if a similar set could lack all of them."""
    small = int(np.searchsorted(shingles, np.uint64(small_hashes(percent))))
    return shingles[:small] if small > len(shingles) * (100 - percent) // 100 else shingles


DIGEST = "doc_id long, n_shingles long, low long, high long, n_small long"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _sets(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> Iterator[np.ndarray]:
    words, at = word_hashes(texts)
    return (shingle_hashes(words[at[i]:at[i + 1]], shingle_words) for i in range(len(texts)))


def _digests(shingle_words: int, percent: int):
    """Per text: its set's size, a 128-bit digest of the set, and how many small hashes it has."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.uint64(small_hashes(percent))
        for batch in _pieces(batches):
            rows = np.array([
                (len(found), found.sum(dtype=np.uint64).astype(np.int64), mix(found).sum(dtype=np.uint64).astype(np.int64),
                 np.searchsorted(found, small)) for found in _sets(batch.column("text"), shingle_words)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in rows.T)],
                names=["doc_id", "n_shingles", "low", "high", "n_small"])

    return digest


def _keys(texts: pa.Array, shingle_words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading n-grams of all texts, and how many each text has."""
    keys = [leading(found, percent) for found in _sets(texts, shingle_words)]
    return np.concatenate([np.empty(0, np.uint64), *keys]), np.array([len(k) for k in keys], np.int64)


def _signed(hashes: np.ndarray) -> np.ndarray:
    """The same numbers in the same order, as Spark's signed long."""
    return (hashes ^ np.uint64(_SIGN)).view(np.int64)


def _pack_keys(shingle_words: int, percent: int, tasks: int):
    """The distinct leading n-grams of a piece with their counts, in one row for each task that adds them up."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            keys, counts = np.unique(_keys(batch.column("text"), shingle_words, percent)[0], return_counts=True)
            task = (mix(keys) % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            keys, counts, task = keys[order], counts[order].astype(np.int32), task[order]
            cuts = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])[:len(task)]), len(task))
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(task[a]) for a, _ in spans], pa.int64()),
                 pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], names=["task", "keys", "counts"])

    return pack


def _add_up(packs: pd.DataFrame) -> pd.DataFrame:
    """The n-grams of more than one text, with the number of texts."""
    keys, place = np.unique(np.frombuffer(b"".join(packs["keys"]), np.uint64), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(packs["counts"]), np.int32), len(keys)).astype(np.int64)
    return pd.DataFrame({"key": _signed(keys[counts > 1]), "n": counts[counts > 1]})


def _list_keys(shingle_words: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            keys, sizes = _keys(batch.column("text"), shingle_words, percent)
            ids = np.repeat(batch.column("doc_id").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(_signed(keys))], names=["doc_id", "key"])

    return rows


def _first_shared(texts: DataFrame, digests: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, key) for the n-grams of each text through which a similar text must be found."""
    may_lack = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    n_keys = digests.agg(F.sum(F.when(F.col("n_small") > may_lack, F.col("n_small")).otherwise(F.col("n_shingles")))).first()[0]
    packs = texts.select("text").mapInArrow(
        _pack_keys(shingle_words, percent, 1 + (n_keys or 0) // KEYS_PER_TASK), "task long, keys binary, counts binary")
    holders = stored(packs.groupBy("task").applyInPandas(_add_up, "key long, n long"), "ngram-shared-keys")
    keys = texts.mapInArrow(_list_keys(shingle_words, percent), "doc_id long, key long")
    large = F.col("key") >= F.lit(small_hashes(percent) - _SIGN)
    shared = (keys.join(holders, "key").groupBy("doc_id")
              .agg(F.array_sort(F.collect_set(F.struct(large.alias("large"), "n", "key"))).alias("shared")))
    n_shared = F.size(F.filter("shared", lambda x: ~x["large"]))
    left = (may_lack + 1 - (F.col("n_small") - n_shared)).cast("int")  # small hashes of no other text come first
    return (shared.join(digests.select("doc_id", "n_shingles", "n_small"), "doc_id").filter(left > 0)
            .select("doc_id", F.explode(F.slice("shared", F.lit(1), left)).alias("first")).select("doc_id", "first.key"))


def tree_join(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, found in one walk over their prefix tree.

    Elements are numbered from the most to the least frequent, so that near
    copies share long beginnings. Of each set only links to texts that are not
    yet connected to it are returned: they join the same texts as all links do.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    by_count = np.argsort(-counts, kind="stable")
    rank[by_count] = np.arange(len(counts))
    codes = rank[codes]
    holders = owners[np.argsort(codes, kind="stable")]
    where = np.concatenate([[0], np.cumsum(counts[by_count])])
    ordered = [np.sort(part) for part in np.split(codes, np.cumsum(sizes)[:-1])]
    walk = sorted(range(n), key=lambda i: ordered[i].astype(">u4").tobytes())

    def overlap(elements: np.ndarray) -> np.ndarray:
        """How many of these elements each set of the block holds."""
        shared = elements[counts[by_count[elements]] > 1]
        if not len(shared):
            return np.zeros(n, np.int64)
        return np.bincount(np.concatenate([holders[where[e]:where[e + 1]] for e in shared]), minlength=n)

    common = []
    for a, b in zip(walk, walk[1:]):
        m = min(sizes[a], sizes[b])
        differs = np.flatnonzero(ordered[a][:m] != ordered[b][:m])
        common.append(int(differs[0]) if len(differs) else int(m))
    common.append(0)
    group = np.arange(n)
    links, path = [], [(0, np.zeros(n, np.int64))]
    skip_below = None
    for place, i in enumerate(walk):
        shared = common[place - 1] if place else 0
        if skip_below is not None and shared >= skip_below:
            continue
        skip_below = None
        while path[-1][0] > shared:
            path.pop()
        depth, held = path[-1]
        branch = common[place]
        if branch > depth:
            held = held + overlap(ordered[i][depth:branch])
            depth = branch
            path.append((depth, held))
            longest, last = sizes[i], place
            while last < n - 1 and common[last] >= branch:
                last += 1
                longest = max(longest, sizes[walk[last]])
            reach = held + np.minimum(longest - depth, sizes - held)
            union = np.maximum(sizes, depth)
            open_to = (100 * reach >= percent * union) & (group != group[i])
            if not open_to.any() and all(group[walk[k]] == group[i] for k in range(place, last + 1)):
                skip_below = branch
                continue
        held = held + overlap(ordered[i][depth:])
        similar = 100 * held >= percent * (sizes[i] + sizes - held)
        while True:
            fresh = np.flatnonzero(similar & (group != group[i]))
            if not len(fresh):
                break
            j = int(fresh[0])
            links.append((i, j))
            group[group == group[j]] = group[i]
    return links


def _block_links(shingle_words: int, percent: int):
    def link(texts: pa.Table) -> pa.Table:
        found = tree_join(list(_sets(texts.column("text"), shingle_words)), percent)
        ids = texts.column("doc_id").to_numpy()
        return pa.table({"a": pa.array(ids[[a for a, _ in found]], pa.int64()), "b": pa.array(ids[[b for _, b in found]], pa.int64())})

    return link


def similar_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row, its number of distinct n-grams and the group of texts that it is linked with.

    Reads ``doc_id`` (not null) and ``text``; returns (doc_id, n_shingles,
    component_id). Texts are linked when the shared n-grams are at least
    ``percent`` of all n-grams of both; component_id is the smallest doc_id
    that links lead to. A text with fewer words than an n-gram has one, made of
    all its words. Null texts and texts without words have none and stay alone.
    """
    documents = documents.select("doc_id", "text")
    digests = stored(documents.mapInArrow(_digests(shingle_words, percent), DIGEST), "ngram-digests")
    same = (digests.filter("n_shingles > 0").groupBy("n_shingles", "low", "high")
            .agg(F.min("doc_id").alias("first")))
    copies = stored(digests.select("doc_id", "n_shingles", "low", "high").join(same, ["n_shingles", "low", "high"])
                    .filter("doc_id <> first").select("doc_id"), "ngram-copies")
    singles = documents.join(copies, "doc_id", "left_anti")
    keys = stored(_first_shared(singles, digests, shingle_words, percent), "ngram-keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    candidates = stored(connected_components(
        keys.join(shared, "key").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b")), "ngram-blocks")
    candidates = candidates.join(digests.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    links = _links_in_blocks(documents, candidates, shingle_words, percent)
    groups = connected_components(links)
    whole = (same.join(groups, same["first"] == groups["node"], "left")
             .select("n_shingles", "low", "high", F.coalesce("component", "first").alias("component")))
    return (digests.select("doc_id", "n_shingles", "low", "high")
            .join(whole, ["n_shingles", "low", "high"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _links_in_blocks(documents: DataFrame, blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Join the texts of each block; a large block is joined tile by tile."""
    tiles = blocks.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / TILE_TEXTS)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    routes = (blocks.join(tiles, "component").select("node", "component", own.alias("own"), other.alias("other"))
              .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("tile"),
                      F.greatest("own", "other").alias("with_tile")))
    nearly = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("near")
    wanted = F.broadcast(routes.select(nearly).distinct())
    documents = documents.join(wanted, nearly == F.col("near"), "left_semi")
    return (documents.join(routes, "doc_id").groupBy("component", "tile", "with_tile")
            .applyInArrow(_block_links(shingle_words, percent), "a long, b long"))


def ngram_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 90)
