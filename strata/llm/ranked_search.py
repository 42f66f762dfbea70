"""Ranked lexical search of many queries in a corpus through a length-stratified index.

A document's length enters its score through a whole number m only. Documents with
equal m form a stratum, and a term's postings in a stratum are ordered by how often
the term occurs, so an impact is computed once per term, m and count. For each query, the
sum of a stratum's largest impacts bounds every score in it: strata are visited in
the order of their bounds until none can reach the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.storage import stored
from strata.llm.words import text_slices, word_hashes

#: Query text that one pass over the corpus looks for. More text takes more passes.
PASS_BYTES = 4 << 20
#: Postings that one task ranks at a time.
POSTINGS_PER_CELL = 2_000_000

#: Digits, ASCII letters and everything beyond ASCII form terms; the rest separates them.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    """For every text its number of terms, and which terms of the queries occur how often."""
    known = vocabulary.value
    for batch in batches:
        lengths, terms, counts = [], [], []
        for texts in text_slices(batch.column(1)):
            words, at = word_hashes(texts, SEPARATORS)
            place = np.searchsorted(known, words)
            place[place == len(known)] = 0
            found = np.flatnonzero(known[place] == words) if len(known) else np.empty(0, np.int64)
            row = np.searchsorted(at, found, "right") - 1
            pair = np.sort(row * len(known) + place[found])
            first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
            ends = np.searchsorted(pair[first], np.arange(len(texts) + 1) * len(known))
            term = (pair[first] % max(len(known), 1)).astype("<i4")
            count = np.diff(np.append(first, len(pair))).astype("<i4")
            lengths.append(np.diff(at))
            terms += [term[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            counts += [count[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        lengths = np.concatenate(lengths) if lengths else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                                          pa.array(counts, pa.binary())], names=["doc_id", "n", "terms", "counts"])


def _document_frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "documents"])


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    length = end - begin
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


class StratifiedIndex:
    """Postings of some documents by term, stratum and number of occurrences."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.ids = ids
        self.strata, stratum = np.unique(m, return_inverse=True)
        document = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((counts, stratum[document], terms))
        self.document, terms, counts = document[order], terms[order], counts[order].astype(np.int64)
        at = stratum[self.document]
        run = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (at[1:] != at[:-1]) | (counts[1:] != counts[:-1]))[:len(terms)])
        self.run = np.append(run, len(terms))
        self.impact = 1_000_000_000 * counts[run] // (1000 * counts[run] + 20 * self.strata[at[run]])
        # The last run of a term in a stratum has the largest impact there.
        group = np.flatnonzero(np.append(True, (terms[run][1:] != terms[run][:-1]) | (at[run][1:] != at[run][:-1]))[:len(run)])
        self.group = np.append(group, len(run))
        self.group_term, self.group_stratum = terms[run][group], at[run][group]
        self.group_impact = self.impact[self.group[1:] - 1]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents with a score above 0 and their scores; ties go to the smaller id."""
        begin, end = np.searchsorted(self.group_term, terms), np.searchsorted(self.group_term, terms, "right")
        groups, weight = _ranges(begin, end), np.repeat(weights, end - begin)
        bounds = np.bincount(self.group_stratum[groups], weight * self.group_impact[groups], len(self.strata))
        ids, scores, least, visited = np.empty(0, self.ids.dtype), np.empty(0), 0.0, 0
        by_bound, step = np.argsort(-bounds, kind="stable"), 1
        while visited < len(by_bound) and bounds[by_bound[visited]] > 0 and bounds[by_bound[visited]] >= least:
            here = np.zeros(len(self.strata), bool)
            here[by_bound[visited:visited + step]] = True
            part = here[self.group_stratum[groups]]
            runs = _ranges(self.group[groups[part]], self.group[groups[part] + 1])
            gain = np.repeat(weight[part], self.group[groups[part] + 1] - self.group[groups[part]]) * self.impact[runs]
            postings = _ranges(self.run[runs], self.run[runs + 1])
            # Sums of whole numbers below 2^53 are exact in doubles.
            score = np.bincount(self.document[postings], np.repeat(gain, self.run[runs + 1] - self.run[runs]), len(self.ids))
            good = np.flatnonzero(score >= max(least, 1))
            if len(good) > k:
                good = good[score[good] >= np.partition(score[good], len(good) - k)[len(good) - k]]
            ids, scores = np.concatenate([ids, self.ids[good]]), np.concatenate([scores, score[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = scores[-1] if len(scores) == k else 0.0
            visited, step = visited + step, step * 4
        return ids, scores


def _rank(table: pa.Table, queries: Broadcast, k: int, schema: pa.Schema) -> pa.Table:
    names, terms, weights = queries.value
    sizes = np.array([len(t) // 4 for t in table["terms"].to_pylist()], np.int64)
    index = StratifiedIndex(table["doc_id"].to_numpy(), table["m"].to_numpy(), sizes,
                            np.frombuffer(b"".join(table["terms"].to_pylist()), "<i4"),
                            np.frombuffer(b"".join(table["counts"].to_pylist()), "<i4"))
    found = [index.search(t, w, k) for t, w in zip(terms, weights)]
    items = np.repeat(np.arange(len(names)), [len(ids) for ids, _ in found])
    columns = [pa.array(names, schema.types[0]).take(pa.array(items)),
               pa.array(np.concatenate([ids for ids, _ in found]), schema.types[1]),
               pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64))]
    return pa.Table.from_arrays(columns, schema=schema)


def _search_pass(documents: DataFrame, queries: list[tuple], k: int, schema: pa.Schema, result: str) -> DataFrame:
    share, spark = documents.sparkSession.sparkContext.broadcast, documents.sparkSession
    terms: dict = {}
    for item, text in queries:
        terms[item] = np.union1d(terms.get(item, np.empty(0, np.uint64)), word_hashes(pa.array([text], pa.string()), SEPARATORS)[0])
    terms = {item: found for item, found in terms.items() if len(found)}
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *terms.values()]))
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_count_terms, vocabulary=share(known)), f"doc_id {kind}, n long, terms binary, counts binary"), "search-terms")
    frequency = np.zeros(len(known))
    for row in counted.select("terms").mapInArrow(partial(_document_frequencies, size=len(known)), "term long, documents long").groupBy(
            "term").agg(F.sum("documents").alias("documents")).collect():
        frequency[row.term] = row.documents
    total, words = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in frequency], np.float64)
    places = [np.searchsorted(known, found) for found in terms.values()]
    shared = share((list(terms), places, [weights[place] for place in places]))

    stratified = counted.filter("length(terms) > 0").withColumn("m", F.expr(f"50 + (50 * n * {total}) div {words or 1}"))
    band, postings = F.floor(F.log2("m") * 4).cast("int"), F.sum(F.octet_length("terms") / 4)
    # At most four bands for each doubling of m.
    bands = stratified.groupBy(band.alias("band")).agg(F.ceil(postings / POSTINGS_PER_CELL).alias("cells"))
    dealt = (stratified.withColumn("_band", band).join(F.broadcast(bands), F.col("_band") == F.col("band"))
             .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
             .select("band", "cell", "doc_id", "m", "terms", "counts"))
    return dealt.groupBy("band", "cell").applyInArrow(lambda cell: _rank(cell, shared, k, schema), result)


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents for each query (item_id, text), as (item_id, rank, doc_id, score).

    Terms are runs of letters, digits and characters beyond ASCII, A to Z in lower case. A
    rare term weighs more, and each further occurrence in a document or a longer
    document adds less. Only scores above 0 count; ties go to the smaller doc_id.

    Queries of equal item_id, null included, are one query with all their terms. Null
    texts have no terms, and a query without terms finds nothing. Repeated rows of
    documents are ranked one by one; other columns are ignored.
    """
    item, doc = queries.schema["item_id"].dataType, documents.schema["doc_id"].dataType
    result = f"item_id {item.simpleString()}, doc_id {doc.simpleString()}, score long"
    schema = pa.schema([("item_id", to_arrow_type(item)), ("doc_id", to_arrow_type(doc)), ("score", pa.int64())])
    queries = queries.filter("text is not null").select("item_id", "text")
    passes = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    found = None
    for number in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        best = _search_pass(documents, [tuple(row) for row in part], k, schema, result)
        found = best if found is None else found.unionAll(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def benchmark_sources(spark, data_dir: str) -> DataFrame:
    """The fifty documents that say most of what each benchmark item says."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
