"""Remove byte passages that an earlier document already has.

A repeated passage is found through anchors: the smallest hash of the 24-byte
strings inside a window of ``width`` bytes is the same wherever the window
stands. Anchors of two or more documents select stretches of text, and
stretches with one anchor meet in one task. There each shard of stretches gets a
Burrows-Wheeler transform. The transforms are merged by refining their interleave one
symbol at a time, which also yields the intervals of suffixes whose common prefix spans
the window, without sorting all suffixes again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import shuffles_removed, stored, stored_for_now
from strata.llm.words import mix, span_hashes, text_bytes

#: A multiple of 8.
GRAM = 24
#: Bytes whose anchors are sought at a time, few enough for a processor's cache.
SLICE_BYTES = 1 << 16
#: Bytes of text whose anchors one task counts.
BYTES_PER_PART = 1 << 26
SHARDS = 2
#: Bits of the table that tells every task which anchors may be shared; 16 MB at any size of the corpus.
FILTER_BITS = 27
ANCHORS_PER_TASK = 20_000
#: Transforms that are merged together hold about this many strings, which keeps them in a processor's cache.
STRINGS_AT_ONCE = 1000
#: Spans whose bytes are hashed at a time.
SPANS_AT_ONCE = 800


def anchored_stretches(data: np.ndarray, at: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, text number, begin and end (in ``data``) of each stretch of windows with one anchor."""
    for lo in range(0, len(data), SLICE_BYTES):
        hi = min(len(data), lo + SLICE_BYTES)
        part = data[lo:hi + 2 * width]
        if len(part) < hi - lo + 2 * width:
            part = np.append(part, np.zeros(hi - lo + 2 * width - len(part), np.uint8))
        # No window starts in the last bytes of a text.
        ends = at[np.searchsorted(at, lo, "right"):np.searchsorted(at, hi + width)]
        late = (ends[:, None] - np.arange(1, width)).ravel() - lo
        here = np.ones(hi - lo, bool)
        here[late[(late >= 0) & (late < hi - lo)]] = False
        count = hi - lo + width - GRAM + 1
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        least = np.zeros(count, np.uint64)
        for first in range(0, GRAM, 8):
            least = mix(least * np.uint64(0x9E3779B97F4A7C15) + eight[first:first + count])
        span, wanted = 1, width - GRAM + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        least = least[:hi - lo]
        same = np.zeros(hi - lo, bool)
        same[1:] = (least[1:] == least[:-1]) & here[:-1]
        begin = np.flatnonzero(here & ~same)
        end = np.flatnonzero(here & ~np.append(same[1:] & here[1:], False)) + width
        # The least of many hashes is small; mixing makes it uniform again.
        yield mix(least[begin]), np.searchsorted(at, begin + lo, "right") - 1, begin + lo, end + lo


def _list_anchors(width: int, part_bits: int):
    """Each batch's anchors, once each or, if several texts have one, twice, packed by part."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            parts = [(np.empty(0, np.uint64), np.empty(0, np.int64)), *(found[:2] for found in anchored_stretches(data, at, width))]
            anchors, texts = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((texts, anchors))
            anchors, texts = anchors[order], texts[order]
            first = np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)]
            other = np.append(False, texts[1:] != texts[:-1])[:len(anchors)] & ~first
            second = np.flatnonzero(other)
            second = second[np.append(True, anchors[second][1:] != anchors[second][:-1])[:len(second)]]
            first[second] = True
            anchors = anchors[first]
            part = anchors >> np.uint64(64 - part_bits)
            cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)]), len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]].astype(np.int64)), pa.array([anchors[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["part", "anchors"])

    return find


def _mark_shared(part_bits: int):
    """The number of a part's anchors that are listed twice, and their bits in the filter."""
    size = 1 << (FILTER_BITS - part_bits)

    def mark(lists: pd.DataFrame) -> pd.DataFrame:
        anchors = np.sort(np.frombuffer(b"".join(lists["anchors"]), np.uint64))
        shared = anchors[1:][anchors[1:] == anchors[:-1]]
        bits = np.zeros(size, bool)
        bits[(shared >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & (size - 1)] = True
        n = np.count_nonzero(np.append(True, shared[1:] != shared[:-1])[:len(shared)])
        return pd.DataFrame({"part": lists["part"][:1], "n": n, "bits": np.packbits(bits, bitorder="little").tobytes()})

    return mark


def _joined(texts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of texts with overlapping and touching ones joined; of a text's spans, later ones end later."""
    order = np.lexsort((begin, texts))
    texts, begin, end = texts[order], begin[order], end[order]
    first = np.append(True, (texts[1:] != texts[:-1]) | (begin[1:] > end[:-1]))[:len(texts)]
    return texts[first], begin[first], end[np.append(first[1:], True)[:len(texts)]]


def _packed(task: int | None, columns: list[np.ndarray]) -> tuple:
    plain = b"".join(column.tobytes() for column in columns)
    return task, len(columns[0]), len(plain), pa.compress(plain, codec="zstd", asbytes=True)


def _cut_stretches(shared, width: int, tasks: int):
    """The stretches whose anchor may be shared, packed and compressed by the task that compares them.

    Of equal stretches in a batch only those of the smallest document go on. In the others
    the whole stretch is a repeat; such spans are packed without a task. So a passage
    that many documents have is sent once per batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            ids, parts = batch.column("doc_id").to_numpy(), []
            for found in anchored_stretches(data, at, width):
                place = (found[0] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                kept = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                anchors, texts, begin, end = (column[kept] for column in found)
                if len(begin):
                    parts.append((anchors, texts, begin, end, span_hashes(data[begin[0]:end[-1]], begin - begin[0], end - begin[0])))
            if not parts:
                continue
            anchors, texts, begin, end, hashes = (np.concatenate(column) for column in zip(*parts))
            task = (anchors % np.uint64(tasks)).astype(np.int64)
            order = np.lexsort((ids[texts], hashes, anchors, task))
            task, anchors, texts, begin, end, hashes = (c[order] for c in (task, anchors, texts, begin, end, hashes))
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (hashes[1:] != hashes[:-1]))[:len(anchors)]
            later = ids[texts] > ids[texts[np.flatnonzero(new)]][np.cumsum(new) - 1]
            text, first, last = _joined(texts[later], begin[later], end[later])
            packs = [_packed(None, [ids[text], first - at[text], last - at[text]])]
            task, anchors, texts, begin, length = (c[~later] for c in (task, anchors, texts, begin, end - begin))
            cuts = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])[:len(task)]), len(task))
            for a, b in zip(cuts, cuts[1:]):
                ends = np.cumsum(length[a:b])
                content = data[np.arange(ends[-1]) + np.repeat(begin[a:b] - ends + length[a:b], length[a:b])]
                packs.append(_packed(int(task[a]), [anchors[a:b], ids[texts[a:b]], (begin - at[texts])[a:b], length[a:b], content]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packs), (*[pa.int64()] * 3, pa.binary()))],
                                             names=["task", "n", "size", "pack"])

    return cut


def _read_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for packs in batches:
        for n, size, pack in zip(packs["n"], packs["size"], packs["pack"]):
            plain = np.frombuffer(pa.decompress(pack, decompressed_size=size, codec="zstd", asbytes=True), np.int64)
            yield pd.DataFrame(dict(zip(("doc_id", "begin", "end"), plain.reshape(3, n))))


def _unpack(n: int, size: int, pack: bytes) -> tuple[np.ndarray, ...]:
    """Anchors, documents, begins, lengths and bytes of the stretches of one pack."""
    plain = pa.decompress(pack, decompressed_size=size, codec="zstd", asbytes=True)
    anchors = np.frombuffer(plain, np.uint64, n)
    return (anchors, *(np.frombuffer(plain, np.int64, n, 8 * n * k) for k in (1, 2, 3)), np.frombuffer(plain, np.uint8, offset=32 * n))


def transform(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings that each end in 0, sorted by ``depth`` symbols at least."""
    n, ends = len(symbols), symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    span = 1
    while True:
        following = np.append(rank[span:], np.zeros(min(span, n), np.int64))[:n]
        key = rank * (n + 300) + following
        order = np.argsort(key)
        if span * 2 >= depth:
            return order, symbols[order - 1]
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        span *= 2


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: the shard of each merged row, and a number that rows share if their first ``depth`` symbols agree.

    After round h the rows are in the order of their first h symbols. The next
    round takes each row's preceding symbol and deals the rows out by it, in
    order. Strings' ends all differ, so a suffix shorter than ``depth`` is alone.
    """
    ends = np.repeat(np.arange(len(transforms), dtype=np.int32), [int((t == 0).sum()) for t in transforms])
    symbols = np.concatenate(transforms)
    edges = np.cumsum(np.bincount(symbols))[:-1]
    edges = edges[edges < len(symbols)]
    preceding, new = np.empty_like(symbols), np.empty(len(symbols), bool)
    # A row's number holds its group and, in the low bits, its shard.
    bits = max(1, (len(transforms) - 1).bit_length())
    low = np.int32((1 << bits) - 1)
    rows = np.repeat(np.arange(len(transforms), dtype=np.int32), [len(t) for t in transforms])
    for _ in range(depth):
        preceding[np.argsort((rows & low).astype(np.uint8), kind="stable")] = symbols
        rows = rows[np.argsort(preceding, kind="stable")]
        rows[:len(ends)] = ends
        np.greater(rows[1:] ^ rows[:-1], low, out=new[1:])
        new[edges] = True
        new[:len(ends) + 1] = True
        rows = (rows & low) | np.cumsum(new, dtype=np.int32) << bits
    return (rows & low).astype(np.uint8), rows >> bits


def first_owners(strings: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each window of each string, the smallest owner of any string that holds the same window."""
    per_shard = -(-len(strings) // SHARDS)
    shift, kind = (1, np.uint16) if any(b"\0" in s for s in strings) else (0, np.uint8)
    transforms, rows, offset = [], [], 0
    for begin in range(0, len(strings), per_shard):
        part = strings[begin:begin + per_shard]
        symbols = np.frombuffer(b"\0".join(part) + b"\0", np.uint8).astype(kind) + kind(shift)
        symbols[np.cumsum([len(s) + 1 for s in part]) - 1] = 0
        order, transformed = transform(symbols, width)
        transforms.append(transformed)
        rows.append(order + offset)
        offset += len(symbols)
    shard, group = merge_transforms(transforms, width)
    row = np.empty(len(shard), np.int64)
    for k, own in enumerate(rows):
        row[shard == k] = own
    lengths = np.array([len(s) + 1 for s in strings])
    owner = np.repeat(owners, lengths)[row]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.empty(len(row), owners.dtype)
    least[row] = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(row))))
    return [part[:len(part) - width] for part in np.split(least, np.cumsum(lengths)[:-1])]


def _cut_out(content: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans in a row, and where each span ends there."""
    ends = np.cumsum(end - begin)
    return content[np.arange(ends[-1] if len(ends) else 0) + np.repeat(end - ends, end - begin)], ends


def _hashes(content: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int = 0) -> np.ndarray:
    """A hash of each span or, given a ``width``, of each window of the spans."""
    found = [np.empty(0, np.uint64)]
    for lo in range(0, len(begin), SPANS_AT_ONCE):
        data, ends = _cut_out(content, begin[lo:lo + SPANS_AT_ONCE], end[lo:lo + SPANS_AT_ONCE])
        starts = np.append(0, ends[:-1])
        if width:
            starts = _cut_out(np.arange(len(data)), starts, ends - width + 1)[0]
            ends = starts + width
        found.append(span_hashes(data, starts, ends))
    return np.concatenate(found)


def shared_runs(content: np.ndarray, begin: np.ndarray, end: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that spans of several owners may hold: span number, begin and end.

    Windows are compared by hash, so that a run may hold a window of one owner only, but none is missed.
    """
    number = np.repeat(np.arange(len(begin)), end - begin - width + 1)
    hashes = _hashes(content, begin, end, width)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)[:len(order)])
    owner = owners[number[order]]
    several = np.empty(len(order), bool)
    several[order] = np.repeat(np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts), np.diff(np.append(starts, len(order))))
    same = number[1:] == number[:-1]
    first = np.flatnonzero(several & ~np.append(False, several[:-1] & same))
    last = np.flatnonzero(several & ~np.append(several[1:] & same, False))
    at = begin - np.cumsum(end - begin - width + 1) + (end - begin - width + 1)
    return number[first], first + at[number[first]], last + at[number[first]] + width


def _merged_runs(content: np.ndarray, begin: np.ndarray, end: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Like ``earlier_runs``, by merging the transforms of all spans."""
    found = [np.empty((3, 0), np.int64)]
    for number, earlier in enumerate(first_owners([content[a:b].tobytes() for a, b in zip(begin, end)], owners, width)):
        hit = np.flatnonzero(earlier < owners[number])
        if len(hit):
            cut = np.flatnonzero(np.diff(hit) > 1)
            first, last = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
            found.append(np.stack([np.full(len(first), number), begin[number] + first, begin[number] + last + width]))
    return tuple(np.concatenate(found, axis=1))


def earlier_runs(content: np.ndarray, begin: np.ndarray, end: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that a span of a smaller owner holds as well: span number, begin and end.

    Only what several owners may share is compared, and of equal runs only one. So a
    passage that stands in many surroundings is not compared once for each.
    """
    size = (end - begin).sum()
    number, begin, end = shared_runs(content, begin, end, owners, width)
    if not len(number):
        return number, begin, end
    owner = owners[number]
    _, example, codes = np.unique(_hashes(content, begin, end), return_index=True, return_inverse=True)
    least = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(least, codes, owner)
    later = owner > least[codes]
    found = [(number[later], begin[later], end[later])]
    below = (begin[example], end[example], least, width)
    if 4 * (below[1] - below[0]).sum() < 3 * size:
        code, first, last = earlier_runs(content, *below)
    else:
        code, first, last = _merged_runs(content, *below)
    order = np.argsort(np.where(later, len(example), codes), kind="stable")
    cuts = np.searchsorted(codes[order[:len(order) - later.sum()]], np.arange(len(example) + 1))
    copies = cuts[code + 1] - cuts[code]
    run = _cut_out(order, cuts[code], cuts[code + 1])[0]
    shift = begin[run] - np.repeat(below[0][code], copies)
    found.append((number[run], np.repeat(first, copies) + shift, np.repeat(last, copies) + shift))
    return tuple(np.concatenate(column) for column in zip(*found))


def _repeated_spans(width: int):
    def find(packs: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(*row) for row in zip(packs["n"], packs["size"], packs["pack"])]
        anchor, ids, begin, length, content = (np.concatenate(column) for column in zip(*parts))
        del parts
        stops = np.cumsum(length)
        _, example, codes = np.unique(_hashes(content, stops - length, stops), return_index=True, return_inverse=True)
        owners = np.full(len(example), np.iinfo(np.int64).max)
        np.minimum.at(owners, codes, ids)
        later = ids > owners[codes]
        spans = [(ids[later], begin[later], (begin + length)[later])]
        anchors = anchor[example]
        _, place, variants = np.unique(anchors, return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(variants[place] > 1)
        mixed = mixed[np.argsort(anchors[mixed], kind="stable")]
        ends = np.append(np.flatnonzero(np.diff(anchors[mixed])) + 1, len(mixed))
        rows = np.flatnonzero(~later)
        rows = rows[np.argsort(codes[rows], kind="stable")]
        cuts, done = np.searchsorted(codes[rows], np.arange(len(example) + 1)), 0
        while done < len(mixed):
            part = mixed[done:ends[min(len(ends) - 1, np.searchsorted(ends, done + STRINGS_AT_ONCE))]]
            done += len(part)
            stop = stops[example[part]]
            number, first, last = earlier_runs(content, stop - length[example[part]], stop, owners[part], width)
            code = part[number]
            copies = cuts[code + 1] - cuts[code]
            row = rows[_cut_out(np.arange(len(rows)), cuts[code], cuts[code + 1])[0]]
            shift = begin[row] - np.repeat((stop - length[example[part]])[number], copies)
            spans.append((ids[row], np.repeat(first, copies) + shift, np.repeat(last, copies) + shift))
        return pd.DataFrame({name: np.concatenate([part[i] for part in spans]) for i, name in enumerate(("doc_id", "begin", "end"))})

    return find


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, rows = batch.column("text").cast(pa.binary()), []
        for text, spans in zip(texts, batch.column("spans")):
            text, kept, at, removed, runs = text.as_py() or b"", hashlib.sha256(), 0, 0, 0
            end = -1
            for span in spans.as_py() or ():
                if span["begin"] > end:
                    kept.update(text[at:span["begin"]])
                    runs, end, at = runs + 1, span["begin"], span["begin"]
                if span["end"] > end:
                    removed += span["end"] - end
                    end = at = span["end"]
            kept.update(text[at:])
            rows.append((len(text), removed, runs, kept.hexdigest()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (*[pa.int64()] * 3, pa.string()))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(documents: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, begin, end) in bytes of all passages that also start in a document with a smaller id; spans may overlap.

    Reads ``doc_id`` and ``text``. A null text is empty, and a text of fewer than ``width``
    bytes has no passage. Repeats inside one document do not count.
    """
    texts, spans = documents.select("doc_id", "text"), "doc_id long, begin long, end long"
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(max(6, (size // BYTES_PER_PART).bit_length()), FILTER_BITS - 3)
    with shuffles_removed(documents.sparkSession):
        marked = (texts.select("text").mapInArrow(_list_anchors(width, part_bits), "part long, anchors binary")
                  .groupBy("part").applyInPandas(_mark_shared(part_bits), "part long, n long, bits binary").collect())
        bits = np.zeros((1 << part_bits, 1 << (FILTER_BITS - part_bits - 3)), np.uint8)
        for row in marked:
            bits[row.part] = np.frombuffer(row.bits, np.uint8)
        tasks = max(1, sum(row.n for row in marked) // ANCHORS_PER_TASK)
        shared = documents.sparkSession.sparkContext.broadcast(bits.ravel())
        found, remove = stored_for_now(texts.mapInArrow(_cut_stretches(shared, width, tasks), "task long, n long, size long, pack binary"), "repeated-stretches")
        repeats = stored(found.filter("task is not null").groupBy("task").applyInPandas(_repeated_spans(width), spans)
                         .unionAll(found.filter("task is null").select("n", "size", "pack").mapInPandas(_read_spans, spans)), "repeated-spans")
        remove()
        return repeats


def remove_repeats(documents: DataFrame, width: int = 50) -> DataFrame:
    """Per document: its bytes, those removed, the number of maximal removed runs, and the SHA-256 of the rest."""
    spans = repeated_spans(documents, width).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    return (documents.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Every document without the 50-byte passages that a document with a smaller id has."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
