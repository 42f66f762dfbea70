"""Score texts with a hidden Markov language model.

Words are emitted by a few latent states, and every word of the training corpus has
its own probability in each state. Each round of Baum-Welch runs the forward-backward
recursion over whole texts and sums the expected counts over the whole training corpus.
Scoring runs the forward recursion, which gives the texts' exact likelihood.

Texts are stored once as blocks: the distinct words of thousands of texts, and
each token's place among them. What is counted per word stays distributed: the
vocabulary is dealt into parts, each part adds up what the blocks counted for its
words, and each block gets back the sums of its own words only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import shuffles_removed, stored, stored_for_now
from strata.llm.words import mix, text_slices, word_hashes

#: Words that training did not see fall into so many classes, all equally likely.
CLASSES = 1 << 14
#: A block ends with the text that brings it to this many words. Large blocks repeat fewer words of each other.
WORDS_PER_BLOCK = 1 << 23
#: Tokens of a block that the recursions hold at a time.
TOKENS_AT_ONCE = 1 << 20
#: Words of all blocks whose counts one task adds up.
WORDS_PER_PART = 1 << 20


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts have a token at each step, and each token's place when tokens are ordered by step, longest text first."""
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return active, (np.cumsum(active) - active)[step] + np.repeat(rank, lengths)


def _in_parts(texts: list[np.ndarray]) -> Iterator[list[int]]:
    """Numbers of texts, the longest first, in parts of bounded size; so few parts have many steps."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    part, held = [], 0
    for i in order:
        if part and held + len(texts[i]) > TOKENS_AT_ONCE:
            yield part
            part, held = [], 0
        part.append(i)
        held += len(texts[i])
    if part:
        yield part


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of state after state, and of token (row) by state."""

    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray

    def _forward(self, tokens: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of tokens ordered by step: emission by state, state given the text so far, and probability given the text before."""
        seen = np.stack([np.take(own, tokens) for own in np.ascontiguousarray(self.emits.T)])
        alpha, scale = np.empty_like(seen), np.empty(len(tokens), seen.dtype)
        # One type throughout: mixed ones would be converted at every step.
        start, steps = self.start.astype(seen.dtype)[:, None], np.ascontiguousarray(self.steps.T, seen.dtype)
        now, at = None, 0
        for n in active.tolist():
            here = slice(at, at + n)
            now = (start if now is None else steps @ now[:, :n]) * seen[:, here]
            total = np.add.reduce(now, 0, out=scale[here])
            now /= total
            alpha[:, here] = now
            at += n
        return seen, alpha, scale

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the probability of each token sequence."""
        found = np.empty(len(texts))
        for part in _in_parts(texts):
            found[part] = self._part_likelihoods([texts[i] for i in part])
        return found

    def _part_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        active, place = _side_by_side(lengths)
        tokens = np.empty(len(place), np.int64)
        tokens[place] = np.concatenate(texts)
        _, _, scale = self._forward(tokens, active)
        return np.add.reduceat(np.log10(scale)[place], np.cumsum(lengths) - lengths)

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Expected starts, steps and emissions of whole texts, by the forward-backward recursion."""
        return tuple(reduce(lambda total, more: [np.add(a, b, out=a) for a, b in zip(total, more)],
                            (self._part_counts([texts[i] for i in part]) for part in _in_parts(texts))))

    def _part_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        active, place = _side_by_side(np.array([len(text) for text in texts]))
        tokens = np.empty(len(place), np.int64)
        tokens[place] = np.concatenate(texts)
        seen, states, scale = self._forward(tokens, active)
        seen /= scale
        forth = np.ascontiguousarray(self.steps, seen.dtype)
        beta, steps = np.ones((len(forth), active[0]), seen.dtype), np.zeros(forth.shape)
        at = len(tokens) - int(active[-1])
        for n, before in zip(active[:0:-1].tolist(), active[-2::-1].tolist()):
            after = seen[:, at:at + n] * beta[:, :n]
            at -= before
            here = states[:, at:at + n]
            steps += here @ after.T
            beta[:, :n] = forth @ after
            here *= beta[:, :n]
        emits = np.empty(self.emits.shape, order="F")
        for k, own in enumerate(states):
            emits[:, k] = np.bincount(tokens, weights=own, minlength=len(emits))
        return states[:, :active[0]].sum(axis=1), steps * self.steps, emits


@dataclass
class StateTotals:
    """What all blocks counted together: distinct words, then by state words, first occurrences, starts, ends and steps."""

    distinct: float
    words: np.ndarray
    fresh: np.ndarray
    start: np.ndarray
    ends: np.ndarray
    steps: np.ndarray

    @classmethod
    def from_row(cls, row: np.ndarray, states: int) -> StateTotals:
        words, fresh, start, ends, *steps = row[1:].reshape(-1, states)
        return cls(row[0], words, fresh, start, ends, np.array(steps))

    def model(self, counts: np.ndarray, known: np.ndarray, kind: type = np.float64) -> HiddenMarkovModel:
        """The model of a block, given its words' counts by state in the whole training corpus; its last token is a text's end.

        Each word counts once more than it occurs, spread over the states by their
        size. A new word is as likely in a state as one was while the state was counted.
        """
        share = (self.words + self.ends + 1e-3) / (self.words + self.ends + 1e-3).sum()
        fresh = self.fresh + share
        size = self.words + self.ends + (self.distinct + 1) * share + fresh
        emits = np.empty((len(counts) + 1, len(share)), kind, order="F")
        for k in range(len(share)):
            emits[:-1, k] = np.where(known, counts[:, k] + share[k], fresh[k] / CLASSES) / size[k]
        emits[-1] = (self.ends + share) / size
        start, steps = self.start + 1e-3, self.steps + 1e-3
        return HiddenMarkovModel(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits)


def initial_model(words: np.ndarray, states: int) -> HiddenMarkovModel:
    """States that last, with random preferences among words that are the same in every block."""
    draws = [mix(words + np.uint64(k + 1) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) for k in range(states)]
    emits = np.vstack([np.stack(draws, axis=1) / 2**24 + 0.5, np.ones(states)])
    steps = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(steps, 0.95 if states > 1 else 1.0)
    return HiddenMarkovModel(np.full(states, 1 / states), steps, emits)


BLOCK_SCHEMA = ("ids array<long>, learned array<boolean>, ends array<long>, words binary, "
                "trained binary, low binary, high binary")


def _distinct(hashes: np.ndarray, in_training: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct words in order, how often each is in training, and each token's place among them; tokens are sorted in bounded pieces."""
    places, found = np.empty(len(hashes), np.int32), []
    pieces = [slice(lo, lo + TOKENS_AT_ONCE) for lo in range(0, len(hashes), TOKENS_AT_ONCE)]
    for piece in pieces:
        own, places[piece] = np.unique(hashes[piece], return_inverse=True)
        found.append(own)
    words = np.unique(np.concatenate([hashes[:0], *found]))
    trained = np.zeros(len(words), np.int32)
    for piece, own in zip(pieces, found):
        at = np.searchsorted(words, own).astype(np.int32)
        trained[at] += np.bincount(places[piece][in_training[piece]], minlength=len(own)).astype(np.int32)
        places[piece] = at[places[piece]]
    return words, trained, places


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts in the columns of BLOCK_SCHEMA."""
    for batch in batches:
        parts = [word_hashes(part) for part in text_slices(batch.column("text"))]
        hashes = np.concatenate([np.empty(0, np.uint64), *(part for part, _ in parts)])
        at = np.append(0, np.cumsum(np.concatenate([np.empty(0, np.int64), *(np.diff(starts) for _, starts in parts)])))
        del parts
        ids, learned = batch.column("doc_id").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
        start = 0
        while start < len(ids):
            stop = min(len(ids), int(np.searchsorted(at, at[start] + WORDS_PER_BLOCK)) or 1)
            stop = max(stop, start + 1)
            words, trained, places = _distinct(hashes[at[start]:at[stop]], np.repeat(learned[start:stop], np.diff(at[start:stop + 1])))
            row = [ids[start:stop], learned[start:stop], at[start + 1:stop + 1] - at[start], words.tobytes(),
                   trained.tobytes(), places.astype(np.uint16).tobytes(), (places >> 16).astype(np.uint8).tobytes()]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)],
                                             names=[field.split()[0] for field in BLOCK_SCHEMA.split(", ")])
            start = stop


def _places(low: bytes, high: bytes) -> np.ndarray:
    places = np.frombuffer(high, np.uint8).astype(np.int32)
    places <<= 16
    places |= np.frombuffer(low, np.uint16)
    return places


def _texts(row) -> list[np.ndarray]:
    """Each text of a block as places of its words, with the text's end as the last one."""
    ends = np.asarray(row.ends)
    return np.split(np.insert(_places(row.low, row.high), ends, len(row.words) // 8), ends + np.arange(1, len(ends) + 1))[:-1]


def _to_bytes(counts: np.ndarray) -> bytes:
    """Word counts are exact; counts by state (columns) are rounded to a thousandth of their value, which halves what is sent."""
    return counts.tobytes() if counts.ndim == 1 else np.sqrt(np.sqrt(counts.T)).astype(np.float16).tobytes()


def _from_bytes(parts: pd.Series, states: int) -> np.ndarray:
    """Word counts as one column if ``states`` is 0, else counts by state."""
    if not states:
        return np.frombuffer(b"".join(parts)).reshape(-1, 1)
    roots = [np.frombuffer(part, np.float16).reshape(states, -1) for part in parts]
    counts = np.concatenate(roots, axis=1).T.astype(np.float64)
    np.square(counts, out=counts)
    return np.square(counts, out=counts)


COUNTED = "part int, block long, words binary, counts binary, chain binary"
SUMMED = "part int, block long, counts binary, totals binary"


def _by_part(block: int, words: bytes, counts: np.ndarray, chain: np.ndarray, parts: int) -> pd.DataFrame:
    """The counts of a block's words, cut by the parts of the vocabulary; the first one also has the block's chain."""
    limits = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(np.frombuffer(words, np.uint64), limits).tolist(), len(counts)]
    rows = [(part, block, words[8 * a:8 * b], _to_bytes(counts[a:b]), b"" if part else chain.tobytes())
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or not part]
    return pd.DataFrame(rows, columns=["part", "block", "words", "counts", "chain"])


def _count_words(parts: int) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            yield _by_part(row.block, row.words, np.frombuffer(row.trained, np.int32).astype(np.float64), np.empty(0), parts)

    return count


def _add_up(states: int) -> Callable:
    """Add up the counts of a part's words, and give each block the sums of its words; a row without counts has the totals."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = [len(words) // 8 for words in rows["words"]]
        words, places = np.unique(np.frombuffer(b"".join(rows["words"]), np.uint64), return_inverse=True)
        counts = _from_bytes(rows["counts"], states)
        sums = np.stack([np.bincount(places, weights=counts[:, k], minlength=len(words)) for k in range(counts.shape[1])], axis=1)
        n = sums.sum(axis=1)
        seen = n > 0.5
        chain = sum(np.frombuffer(chain) for chain in rows["chain"] if chain)
        totals = np.concatenate([[seen.sum()], sums.sum(axis=0), (sums[seen] / n[seen, None]).sum(axis=0), np.atleast_1d(chain)])
        back, ends = sums if states else sums[:, 0], np.cumsum(lengths)
        part = int(rows["part"].iloc[0])
        found = [(part, block, _to_bytes(back[places[end - length:end]]), None) for block, length, end in zip(rows["block"], lengths, ends)]
        return pd.DataFrame([*found, (part, -1, None, totals.tobytes())], columns=["part", "block", "counts", "totals"])

    return add


def _totals(summed: DataFrame, length: int) -> np.ndarray:
    """The totals of all parts; those that only the first part has are 0 in the others."""
    total = np.zeros(length)
    for row in summed.filter("block = -1").select("totals").collect():
        own = np.frombuffer(row.totals)[:length]
        total[:len(own)] += own
    return total


def _joined(sums: pd.DataFrame, states: int) -> np.ndarray:
    """The sums of a block's words in the order of its words."""
    return _from_bytes(sums.sort_values("part")["counts"], states)


def _count_states(shared, states: int, parts: int) -> Callable:
    """Expected counts of a block's training texts, given the last round's sums for its words."""

    def count(blocks: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        row, totals = next(blocks.itertuples()), shared.value
        words = np.frombuffer(row.words, np.uint64)
        if totals is None:
            model = initial_model(words, states)
            model.emits = model.emits.astype(np.float32)
        else:
            counts = _joined(sums, states)
            model = totals.model(counts, counts.sum(axis=1) > 0.5, np.float32)
            del counts
        texts = [text for text, learned in zip(_texts(row), row.learned) if learned]
        if not texts:
            return _by_part(row.block, row.words, np.zeros((len(words), states)), np.zeros(states * (states + 2)), parts)
        start, steps, emits = model.expected_counts(texts)
        return _by_part(row.block, row.words, emits[:-1], np.concatenate([start, emits[-1], steps.ravel()]), parts)

    return count


def train_hidden_markov(blocks: DataFrame, known: DataFrame, states: int, rounds: int, parts: int) -> tuple[StateTotals, DataFrame]:
    """Baum-Welch over all training texts of stored blocks: the totals, and the counts by state of each block's words."""
    spark = blocks.sparkSession
    totals, summed, remove = None, known, None
    texts = blocks.select("block", "learned", "ends", "words", "low", "high").groupBy("block")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(totals)
        counted = (texts.cogroup(summed.filter("block >= 0").select("block", "part", "counts").groupBy("block"))
                   .applyInPandas(_count_states(shared, states, parts), COUNTED))
        summed, remove_next = stored_for_now(counted.groupBy("part").applyInPandas(_add_up(states), SUMMED), "state-counts")
        if remove:
            remove()
        remove = remove_next
        totals = StateTotals.from_row(_totals(summed, 1 + states * (states + 4)), states)
    return totals, summed


def _text_sums(values: np.ndarray, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each text's values, given those of the distinct words."""
    total_at = np.zeros(len(places) + 1, np.result_type(values, np.int64))
    np.cumsum(values[places], out=total_at[1:])
    return total_at[ends] - total_at[np.append(0, ends[:-1])]


def _score_block(blocks: pd.DataFrame, sums: pd.DataFrame, shared) -> pd.DataFrame:
    """Score the texts of a block, given its words' counts in the whole training corpus."""
    totals, total, distinct, ended = shared.value
    row = next(blocks.itertuples())
    n = _joined(sums[~sums["by_state"]], 0)[:, 0]
    model = totals.model(_joined(sums[sums["by_state"]], len(totals.start)), n > 0)
    alone = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
    ends = np.asarray(row.ends)
    known, base = (_text_sums(value, _places(row.low, row.high), ends) for value in (n > 0, alone))
    return pd.DataFrame({
        "doc_id": row.ids, "n_tokens": np.diff(ends, prepend=0) + 1, "n_known": known.astype(np.int64) + (ended > 0),
        "train_tokens": total, "base_score": base + np.log10((ended + 0.1) / (total + 0.1 * (distinct + 1))),
        "score": model.log_likelihoods(_texts(row))})


def score_texts(documents: DataFrame, learned: Column, states: int = 6, rounds: int = 6) -> DataFrame:
    """Score every row of (doc_id, text) with a model of the rows where ``learned`` holds.

    Words are runs of non-blank characters with A-Z in lower case; each text has
    one more token, its end. Null texts are empty. Returns doc_id, n_tokens,
    n_known (tokens that training saw), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (by the model). Words
    that training did not see share a fixed number of classes, which together are
    as likely as a new word was in training.
    """
    blocks = stored(documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
                    .mapInArrow(_pack, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.sum(F.size(F.filter("learned", lambda x: x))).alias("ended"), F.sum(F.length("words") / 8).alias("words")).first()
    ended, parts = size.ended or 0, int(size.words or 0) // WORDS_PER_PART + 1
    with shuffles_removed(documents.sparkSession):
        known = stored(blocks.select("block", "words", "trained").mapInPandas(_count_words(parts), COUNTED)
                       .groupBy("part").applyInPandas(_add_up(0), SUMMED), "word-counts")
        distinct, words = _totals(known, 2)
        totals, summed = train_hidden_markov(blocks, known, states, rounds, parts)
    shared = documents.sparkSession.sparkContext.broadcast((totals, int(words) + ended, int(distinct) + (ended > 0), ended))
    sums = (summed.withColumn("by_state", F.lit(True)).union(known.withColumn("by_state", F.lit(False)))
            .filter("block >= 0").select("block", "part", "counts", "by_state"))
    return (blocks.drop("learned", "trained").groupBy("block").cogroup(sums.groupBy("block"))
            .applyInPandas(lambda texts, counts: _score_block(texts, counts, shared),
                           "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
