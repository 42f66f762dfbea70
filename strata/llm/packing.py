"""Pack tokenised documents into training sequences of equal length and even cost.

A piece of n tokens costs n plus a term in n squared for attention. Each task packs
its documents block by block: pieces go, the most costly first, to the sequence of
least cost that has room. A piece that fits nowhere whole is cut. So every sequence
is full; only the few tokens at the end of a task form shorter ones, whose lengths
are powers of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Tokens that a task packs at a time, and characters that it tokenises at a time.
BLOCK_TOKENS = 1 << 22
SLICE_CHARS = 1 << 20
#: Sequences that one task can number.
SEQUENCES_PER_TASK = 1 << 40


class TextTokenizer:
    """Token ids of texts under a byte-level BPE, given as a file of ranks."""

    #: How byte-level BPE splits a text before merging bytes.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: A word always starts at a space behind a visible character, so a text can be cut there without changing any id.
    WORD_START = re.compile(r"(?<=[!-~]) ")

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        ids, start = [], 0
        while True:
            cut = self.WORD_START.search(text, start + SLICE_CHARS)
            ids.append(self.encoding.encode_to_numpy(text[start:cut.start() if cut else None], disallowed_special=()))
            if cut is None:
                return np.concatenate(ids) if len(ids) > 1 else ids[0]
            start = cut.start()


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def balance(lengths: np.ndarray, room: np.ndarray, width: int) -> list[tuple[int, int, int, int, int]]:
    """Deal pieces to sequences with ``room`` for so many tokens, as (piece, start, length, sequence, offset).

    Pieces go in descending cost to the sequence of least cost that holds them
    whole. If there is none, they fill the sequence of least cost and go on with
    the rest. What is left when all sequences are full is not dealt.
    """
    size, room, cost, dealt = room, room.copy(), np.zeros(len(room)), []
    free = int(room.sum())
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left and free:
            fits = room >= left
            best = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            n = min(left, int(room[best]))
            dealt.append((int(piece), start, n, best, int(size[best] - room[best])))
            room[best] -= n
            cost[best] += n + n * n / (6 * width)
            start, left, free = start + n, left - n, free - n
        if not free:
            break
    return dealt


def _pack(path: str, capacity: int, end_id: int, width: int, schema: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        pieces: list[tuple] = []  # id, tokens of the document, start, ids
        held, used = 0, TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def deal(final: bool) -> pa.RecordBatch:
            nonlocal pieces, held, used
            full, rest = divmod(held, capacity)
            ends = [1 << bit for bit in range(rest.bit_length()) if final and rest >> bit & 1]
            dealt = balance(np.array([len(p[3]) for p in pieces]), np.array([capacity] * full + ends[::-1], np.int64), width)
            done = np.zeros(len(pieces), np.int64)
            for i, _, n, _, _ in dealt:
                done[i] += n
            columns = [[pieces[i][0] for i, *_ in dealt], [pieces[i][2] + start for i, start, *_ in dealt],
                       [n for _, _, n, *_ in dealt], [pieces[i][3][start:start + n].tobytes() for i, start, n, *_ in dealt],
                       [pieces[i][1] for i, *_ in dealt], [used + sequence for *_, sequence, _ in dealt],
                       [offset for *_, offset in dealt]]
            used += full + len(ends)
            pieces = [(key, tokens, start + n, ids[n:]) for (key, tokens, start, ids), n in zip(pieces, done) if n < len(ids)]
            held = sum(len(p[3]) for p in pieces)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                key, whole = key.as_py(), np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(whole), capacity):
                    pieces.append((key, len(whole), start, whole[start:start + capacity]))
                    held += len(pieces[-1][3])
                    if held >= BLOCK_TOKENS:
                        yield deal(False)
        if pieces:
            yield deal(True)

    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   width: int = 4096) -> DataFrame:
    """Pack all texts into sequences of ``capacity`` tokens (a power of two).

    ``tokenizer_file`` holds the ranks of a byte-level BPE where every executor can read
    it; strings in a text that look like special tokens are ordinary text. Each document
    ends with ``end_id``. ``width`` is the model's: attention over n tokens costs
    n / (6 * width) of the rest. Returns one row per piece: doc_id, start (tokens of
    the document before the piece), length, ids (little-endian 32-bit integers),
    doc_tokens, sequence_id, and offset in the sequence.

    Every token lies in exactly one piece, and sequences have no gaps. A null or
    empty text is its end token alone. Repeated rows are packed as often as they
    occur, other columns are ignored, and an empty table has no pieces.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text")
    names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema([("doc_id", to_arrow_type(documents.schema["doc_id"].dataType)), *zip(names, types)])
    return rows.mapInArrow(_pack(tokenizer_file, capacity, end_id, width, schema),
                           f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
