"""Write web pages as WARC archives, index their records, and read records back by byte range.

Spark's text writer produces the archives: a record ends with the same two line
breaks that the writer puts after every row. The index holds place, length, URL
and digest of each record. A reader selects index rows first; records
that lie close together are then fetched with one ranged read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import new_work_dir

LINE = "\r\n"
RECORD_END = LINE + LINE
#: A gap up to this many bytes is read over, and one read gets at most about READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

INDEX_SCHEMA = ("path string, offset long, length long, url string, digest string, record_type string, "
                "page_id long, refers_to long")
#: What the standard calls a revisit whose payload is that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, "
                 "payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as 32 base-32 characters, converted forty bits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per row of (page_id, url, html) below ``path``, which must not exist.

    A null html is an empty payload. Of equal payloads of at least
    ``least_bytes``, the one with the largest page_id is written in full; the
    others become revisit records that refer to it and hold its HTTP header
    alone. ``date`` is the capture time, which the table does not hold.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    digests = pages.select("page_id", base32_sha1(html).alias("digest")).filter(size >= least_bytes)
    full = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = digests.join(full, "digest").filter("refers_to <> page_id").select("page_id", "refers_to")
    revisits = stored(revisits, "revisits")  # its size is known then, and few revisits leave the pages in place
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size,
                    F.lit(RECORD_END))
    block = F.concat(http, F.when(is_revisit, "").otherwise(html))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page), F.lit(">"))

    headers = [
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Refers-To", name("refers_to")),
        ("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(html))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = [F.concat(F.lit(f"{LINE}{key}: "), value) for key, value in headers]
    record = F.concat(F.lit("WARC/1.1"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(RECORD_END), F.col("block"))
    (pages.select("page_id", "url", "html").join(revisits, "page_id", "left").withColumn("block", block)
     .select(record.alias("value")).write.option("lineSep", RECORD_END).text(path))


def _open(path: str):
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return store.open_input_file(inner)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in block.decode().split(LINE) if ": " in line)
    return {key.lower(): value for key, value in pairs}


def _page(name: str | None) -> int | None:
    return int(name.rsplit(":", 1)[1].rstrip(">")) if name else None


def _index_file(path: str) -> Iterator[tuple]:
    """Walk an archive from header to header."""
    end, offset, held, at = RECORD_END.encode(), 0, b"", 0
    with _open(path) as file:
        size = file.size()
        while offset < size:
            stop = held.find(end, offset - at) if at <= offset < at + len(held) else -1
            if stop < 0:
                more = READ_BYTES if offset != at else 2 * len(held) or READ_BYTES
                held, at = file.read_at(min(more, size - offset), offset), offset
                stop = held.find(end)
                if stop < 0 and offset + len(held) < size:
                    continue
                if stop < 0:
                    raise ValueError(f"no record header at byte {offset} of {path}")
            head = _headers(held[offset - at:stop])
            length = stop - (offset - at) + len(end) + int(head["content-length"])
            yield (path, offset, length, head.get("warc-target-uri"), head["warc-payload-digest"].partition(":")[2],
                   head["warc-type"], _page(head["warc-record-id"]), _page(head.get("warc-refers-to")))
            offset += length + len(end)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def index_archives(spark, path: str) -> DataFrame:
    """One row per record of all archives below ``path``, in the columns of INDEX_SCHEMA."""
    schema = _arrow_schema(INDEX_SCHEMA)
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                yield from _batches(_index_file(name), schema)

    return files.mapInArrow(index, INDEX_SCHEMA)


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Runs of index rows that one read fetches; rows are sorted by path and offset."""
    run: list[dict] = []
    for row in rows:
        if run:
            end = run[-1]["offset"] + run[-1]["length"]
            near = row["path"] == run[0]["path"] and row["offset"] - end <= GAP_BYTES
            if not near or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES:
                yield run
                run = []
        run.append(row)
    if run:
        yield run


def read_records(selected: DataFrame) -> DataFrame:
    """Fetch the records of the given index rows, in the columns of RECORD_SCHEMA.

    ``payload`` is null for revisits, whose ``payload_bytes`` and ``digest``
    describe the payload that they refer to. A payload that does not have its digest
    stops the job.
    """
    schema = _arrow_schema(RECORD_SCHEMA)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _ranges(row for batch in batches for row in batch.to_pylist()):
            first, last = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
            with _open(run[0]["path"]) as file:
                data = memoryview(file.read_at(last - first, first))
            parts = (data[row["offset"] - first:row["offset"] - first + row["length"]] for row in run)
            yield from _batches((_record(row, part.tobytes()) for row, part in zip(run, parts)), schema)

    placed = selected.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(fetch, RECORD_SCHEMA)


def _record(row: dict, data: bytes) -> tuple:
    _, http, payload = data.split(RECORD_END.encode(), 2)
    size = int(_headers(http)["content-length"])
    if row["record_type"] == "revisit":
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != row["digest"] or len(payload) != size:
        raise ValueError(f"damaged record at byte {row['offset']} of {row['path']}")
    return row["page_id"], row["url"], row["record_type"], row["refers_to"], row["digest"], size, payload


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and describe every record as read back."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    index = stored(index_archives(spark, path), "warc-index")
    return read_records(index).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
                                      "refers_to", "url")
