"""Language identification with averaged subword embeddings.

Every run of two, three and four bytes of a text is hashed to an embedding;
their average goes through a linear softmax. Both layers are trained together
by stochastic gradient descent in numpy on a bounded sample of labelled rows.
A temperature and a rejection threshold are then set on labelled rows that the
training did not see. Since averaging is linear, prediction needs only one
score per subword and language, a small table that every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from strata.llm.words import LOWER, SLICE_BYTES, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
_PREDICTED = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("rejected", BooleanType())]


def _subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each subword size, the bucket of the subword that starts at each byte."""
    low = np.concatenate([LOWER[data], np.zeros(4, np.uint8)]).astype(np.uint32)
    n = len(data)
    code = low[:n] + 1
    for size in range(2, max(SIZES) + 1):
        code = (code << np.uint32(8)) ^ low[size - 1:n + size - 1]
        yield size, ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Languages, one score per language and subword bucket, bias, and the accepted score."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per language; an empty text gets the bias alone."""
        data, at = text_bytes(texts)
        sums = np.zeros((len(at) - 1, len(self.languages)))
        for lo in range(0, len(data), SLICE_BYTES):
            self._add(data, at, lo, min(len(data), lo + SLICE_BYTES), sums)
        length = np.diff(at)
        counted = sum(np.maximum(length - size + 1, 0) for size in SIZES)
        logits = sums / np.maximum(counted, 1)[:, None] + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _add(self, data, at, lo, hi, sums) -> None:
        """Add the scores of the subwords that start in ``data[lo:hi]`` to their texts."""
        texts = np.arange(np.searchsorted(at, lo, "right") - 1, np.searchsorted(at, hi, "left"))
        texts = texts[(at[texts + 1] > lo) & (at[texts + 1] > at[texts])]
        ends = at[texts + 1] - lo
        subwords = [(size, found[:hi - lo]) for size, found in _subwords(data[lo:hi + max(SIZES)])]
        for k in range(len(self.languages)):
            total = np.zeros(hi - lo)
            for size, found in subwords:
                part = self.scores[k][found]
                for back in range(1, size):
                    cut = ends - back
                    part[cut[(cut >= 0) & (cut < hi - lo)]] = 0
                total += part
            sums[texts, k] += np.add.reduceat(total, np.maximum(at[texts] - lo, 0))


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.concatenate([b[:max(0, len(data) - size + 1)] for size, b in _subwords(data)])
    ids, counts = np.unique(found, return_counts=True)
    return ids, (counts / max(1, len(found))).astype(np.float32)


def train_language_model(rows: list[tuple[str, str]], dimensions: int = 16, epochs: int = 6, rate: float = 20.0,
                         seed: int = 1, kept: float = 0.999) -> LanguageModel | None:
    """Fit on (text, language) rows; every fifth row is kept back to calibrate. None without rows.

    A snippet of each text is learned as well as the whole, since short texts
    occur. The threshold accepts the share ``kept`` of the rightly classified
    calibration rows, and every text of which one language is more likely than
    all others together.
    """
    languages = sorted({language for _, language in rows})
    if not languages:
        return None
    random = np.random.default_rng(seed)
    examples, held = [], []
    for i, (text, language) in enumerate(rows):
        target = languages.index(language)
        if i % 5 == 4:
            held.append((text, target))
            continue
        begin = int(random.integers(0, max(1, len(text) - 60)))
        examples += [(*_features(x), target) for x in (text, text[begin:begin + 60]) if len(x) > 1]
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in random.permutation(len(examples)):
            ids, shares, target = examples[i]
            hidden = shares @ embeddings[ids]
            logits = hidden @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target] -= 1
            back = weights @ error
            weights -= np.float32(0.1) * np.outer(hidden, error)
            bias -= np.float32(0.01) * error
            embeddings[ids] -= step * np.outer(shares, back)
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias, 0.0)
    if held:
        _calibrate(model, held, kept)
    return model


def _calibrate(model: LanguageModel, held: list[tuple[str, int]], kept: float) -> None:
    """Choose the temperature with the best likelihood, then the threshold."""
    found = np.log(np.maximum(model.probabilities(pa.array([text for text, _ in held])), 1e-30))
    target, rows = np.array([t for _, t in held]), np.arange(len(held))

    def scaled(heat: float) -> np.ndarray:
        odds = np.exp(found * heat - (found * heat).max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    heats = np.geomspace(0.1, 10, 41)
    best = max(heats, key=lambda heat: np.log(np.maximum(scaled(heat)[rows, target], 1e-9)).sum())
    model.scores, model.bias = (model.scores * best).astype(np.float32), model.bias * best
    right = scaled(best)[rows, target][scaled(best).argmax(axis=1) == target]
    if len(right):
        model.threshold = min(0.5, float(np.quantile(right, 1 - kept)))


def labelled_sample(documents: DataFrame, learned: Column, rows_per_language: int = 1000,
                    most_bytes: int = 30_000) -> list[tuple[str, str]]:
    """Up to ``rows_per_language`` rows of each language where ``learned`` holds, in a repeatable random order.

    Training runs on the driver, so the sample is bounded: of a text above
    ``most_bytes`` it has only the beginning.
    """
    usable = learned & F.col("lang").isNotNull() & (F.octet_length("text") >= 2)
    first = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (documents.filter(usable).select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
              .withColumn("place", F.row_number().over(first))
              .filter(F.col("place") <= rows_per_language).select("doc_id").distinct())
    # A character has at most four bytes.
    beginning = F.when(F.octet_length("text") > most_bytes, F.substring("text", 1, most_bytes // 4)).otherwise(F.col("text"))
    rows = documents.filter(usable).select("doc_id", beginning.alias("text"), "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
    return [(row.text, row.lang) for row in rows.orderBy(F.xxhash64("doc_id"), "doc_id").collect()]


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected`` to every row, read from ``text`` alone.

    A text that is null or has no letter gets ``und`` with score 0 and is
    rejected; so is every text without a model. Other texts keep their best
    language and are rejected below the model's threshold. Columns of these
    three names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    schema = documents.schema
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            found = model.probabilities(batch.column("text"))
            known = batch.column("_has_letter").to_numpy(zero_copy_only=False)
            best = np.where(known, found.max(axis=1, initial=0), 0.0)
            columns = [batch.column(name) for name in schema.names]
            columns += [pa.array(np.where(known, names[found.argmax(axis=1)], UNDETERMINED), pa.string()),
                        pa.array(best), pa.array(~known | (best < model.threshold))]
            yield pa.RecordBatch.from_arrays(columns, names=[*schema.names, "lang_pred", "score", "rejected"])

    result = StructType([*schema, *_PREDICTED])
    return documents.withColumn("_has_letter", has_letter).mapInArrow(predict, result)


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(labelled_sample(documents, ~held_out))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
