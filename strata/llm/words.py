"""Hash the words of whole Arrow text columns with numpy.

A word is a run of bytes between separators; ASCII letters count in lower
case. Texts are read as one stream of bytes in slices that end between words,
so memory does not depend on the length of a text. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LETTERS = _BYTES[LOWER]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _POWERS:
        base = int(_BASE)
        inverse = np.uint64(pow(base, -1, 1 << 64))
        ones = np.ones(size, dtype=np.uint64)
        up, down = ones.copy(), ones
        up[1:], down[1:] = _BASE, inverse
        _POWERS.clear()
        _POWERS[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[size]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it lies in ``data``."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts with about ``SLICE_BYTES`` each, or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + SLICE_BYTES, "right")) - 1)
        yield texts[start:stop]
        start = stop


def _slices(is_word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the stream where no word is cut; ``first`` marks the first byte of each text."""
    start, n = 0, len(is_word)
    while start < n:
        stop = min(n, start + SLICE_BYTES)
        while stop < n:
            look = slice(stop, min(n, stop + 4096))
            free = np.flatnonzero(~is_word[look] | first[look])
            if len(free):
                stop += int(free[0])
                break
            stop = look.stop
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts in order, and where each text's words start."""
    data, at = text_bytes(texts)
    is_word = ~separators[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[at] = True
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for lo, hi in _slices(is_word, first):
        word = np.concatenate([[False], is_word[lo:hi], [False]])
        edge = first[lo:hi + 1].copy()
        edge[0] = edge[-1] = True
        begin = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        hashes.append(span_hashes(data[lo:hi], begin, end, _LETTERS))
        starts.append(begin + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted; fewer words form one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = mix(total * _BASE + words[k:len(words) - size + 1 + k])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]
