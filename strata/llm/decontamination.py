"""Find benchmark passages inside a corpus with a Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a search pattern; a
shorter item is one pattern. The search looks at a pair of words at a time. A
shift table says how far the window may move without missing a pattern, so most
words are never compared. Where the shift is zero, the pair selects a bucket of
patterns, and direct comparison confirms an occurrence.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark text that one pass over the corpus searches for. More text takes more passes.
PASS_BYTES = 16 << 20

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class PatternIndex:
    """Shift table and suffix buckets for patterns of equal length, in arrays of some 30 bytes a pattern.

    ``words`` holds the numbers of all benchmark words one after another, ``starts`` where
    each pattern begins there, and ``items`` which item it comes from. A pattern's sort key
    begins with the hash of its last pair of words, so equal suffixes form a bucket;
    the rest tells the patterns of a bucket apart.
    """

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray):
        self.length, self.words, self.seed = length, words, 0
        self.bits = min(32, max(8, int(8 * len(starts)).bit_length()))
        block = min(2, length)
        shifts = np.full(1 << self.bits, min(255, length - block + 1), np.uint8)
        for end in range(block, length + 1):
            # Later ends have smaller shifts, and the smallest stays.
            before = words[starts + end - 2] if block == 2 else np.zeros(len(starts), np.int32)
            shifts[self._slot(before.astype(np.uint64), words[starts + end - 1].astype(np.uint64))] = min(255, length - end)
        self.shifts = shifts.tobytes()
        while True:
            keys = self._keys([words[starts + k] for k in range(length)])
            order = np.argsort(keys, kind="stable")
            new = np.append(True, np.diff(keys[order]) != 0)
            first = starts[order][new]
            same = first[np.cumsum(new) - 1]
            if all((words[starts[order] + k] == words[same + k]).all() for k in range(length)):
                break
            self.seed += 1  # Two different patterns met in one key.
        self.keys, self.starts, self.items = keys[order][new], first, items[order]
        self.bounds = np.append(np.flatnonzero(new), len(order))

    def _slot(self, before, word):
        """Where the shift of two neighbouring words stands, for whole numbers and for arrays of them."""
        return ((before * 0x9E3779B1 + word * 0x85EBCA77) & 0xFFFFFFFF) >> (32 - self.bits)

    def _keys(self, columns: list[np.ndarray]) -> np.ndarray:
        """The sort keys of patterns, given as one column for each of their words."""
        columns = [column.astype(np.uint64) for column in columns]
        key = np.full(len(columns[0]), self.seed, np.uint64)
        for column in columns:
            key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        suffix = self._slot(columns[-2] if self.length > 1 else np.uint64(0), columns[-1])
        return (suffix << np.uint64(64 - self.bits)) | (key >> np.uint64(self.bits))

    def _possible(self, words: list[bytes], numbers: dict[bytes, int]) -> list[int]:
        """Starts of the windows whose last words end a pattern."""
        length, shifts, slot, number = self.length, self.shifts, self._slot, numbers.get
        end, last, found = length, len(words), []
        while end <= last:
            shift = shifts[slot(number(words[end - 2], 0) if length > 1 else 0, number(words[end - 1], 0))]
            if not shift:
                found.append(end - length)
            end += shift or 1
        return found

    def search(self, words: list[bytes], numbers: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where patterns start in a text, and the places of these patterns, in blocks."""
        possible = self._possible(words, numbers)
        for begin in range(0, len(possible), 1 << 16):
            starts = np.array(possible[begin:begin + (1 << 16)])
            windows = chain.from_iterable(words[start:start + self.length] for start in starts.tolist())
            # Words that the benchmark lacks share number 0, which no pattern has.
            numbered = np.fromiter(map(numbers.get, windows, repeat(0)), np.int32, len(starts) * self.length).reshape(-1, self.length)
            keys = self._keys(list(numbered.T))
            places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            likely = np.flatnonzero(self.keys[places] == keys)
            patterns = self.words[self.starts[places[likely]][:, None] + np.arange(self.length)]
            equal = likely[(numbered[likely] == patterns).all(axis=1)]
            yield starts[equal], places[equal]

    def items_of(self, places: np.ndarray) -> set[int]:
        """The items that have any of these patterns."""
        places = np.unique(places)
        begins, counts = self.bounds[places], self.bounds[places + 1] - self.bounds[places]
        rows = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return set(np.unique(self.items[rows]).tolist())


class BenchmarkSearch:
    """All patterns of a benchmark: numbers of its words, ids of its items, and an index per pattern length."""

    def __init__(self, benchmark: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [item for item, _ in benchmark]
        words, patterns = array("i"), defaultdict(list)
        for place, (_, text) in enumerate(benchmark):
            begin, found = len(words), split_words(text)
            words.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in found)
            length = min(window, len(found))
            if length:
                patterns[length].append((place, begin, len(found) - length + 1))
        numbered = np.array(words, np.int32)
        self.indexes = []
        for length, runs in sorted(patterns.items()):
            starts = np.concatenate([np.arange(begin, begin + count) for _, begin, count in runs])
            items = np.repeat(*np.array([(place, count) for place, _, count in runs]).T)
            self.indexes.append(PatternIndex(length, numbered, starts.astype(np.int32), items.astype(np.int32)))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that are patterns, and the ids of the items that have them."""
        spans, items = [], set()
        for index in self.indexes:
            for starts, places in index.search(words, self.numbers):
                spans += [(start, start + index.length) for start in starts.tolist()]
                items |= index.items_of(places)
        return spans, {self.names[item] for item in items} - {None}


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint spans as one flat list of starts and ends."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _scan(shared, names: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(texts, batch.column("hit_spans"), batch.column("items")):
                words = split_words(text.as_py())
                found, named = benchmark.search(words)
                held = named.union(old_items.as_py())
                flat = old_spans.as_py()
                counts.append(len(words))
                spans.append(_merged([*found, *zip(flat[::2], flat[1::2])]) if found else flat)
                items.append(sorted(held))
            new = {"n_words": pa.array(counts, pa.int64()), "hit_spans": pa.array(spans, pa.list_(pa.int64())),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names=names)

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Add what each text shares with the benchmark (item_id, text).

    New columns (of these names, old ones are replaced): n_words; hit_spans, the
    words inside any occurrence as a flat list of starts and ends; items, the
    item ids found, sorted as strings; n_hit; and contaminated, which holds when
    at least a twentieth of the words are hit. A null text has no words. Items
    without words are never found; one without an id marks words but is not
    named. Benchmarks of any size are searched in passes of bounded size.
    """
    added = {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<long>"),
             "items": F.array().cast("array<string>")}
    found = documents.drop("n_hit", "contaminated", *added).withColumns(added)
    benchmark = benchmark.filter("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    for k in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        patterns = BenchmarkSearch([(row[0], bytes(row[1])) for row in part.collect()], window)
        found = found.mapInArrow(_scan(documents.sparkSession.sparkContext.broadcast(patterns), found.columns), found.schema)
    hit = F.aggregate(F.sequence(F.lit(0), F.size("hit_spans") - 1), F.lit(0).cast("long"),
                      lambda total, i: total + F.when(i % 2 == 1, F.get("hit_spans", i)).otherwise(-F.get("hit_spans", i)))
    return (found.withColumn("n_hit", F.when(F.size("hit_spans") > 0, hit).otherwise(F.lit(0).cast("long")))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
