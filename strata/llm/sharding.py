"""Cut a corpus into shards of nearly equal bytes with a histogram sort.

Texts are ordered by a hash, so equal texts are neighbours. Exact byte counts
below candidate boundaries are refined, only around the boundaries sought, until
each is within tolerance. Rows then move once, straight to their shard. A group
of equal texts too large for that tolerance is given a shard first, and the
boundaries fill what room is left. Only a group that fits into no shard is
split. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

KEY_BITS = 60
STEP_BITS = 12
#: Rows of one shard that a task numbers at a time.
ROWS_PER_CELL = 100_000


def _key(text: str = "text") -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)


def _size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place_large_groups(groups: list[tuple[int, int]], shards: int, target: float) -> tuple[list[tuple], list[float]]:
    """Give groups (key, bytes), largest first, to the shard with most room.

    Returns (key, from_share, to_share, shard), and the room that is left. A
    group goes whole wherever it fits; otherwise it fills shard after shard.
    """
    room, placed = [target] * shards, []
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        share = 0.0
        while share < 1:
            k = max(range(shards), key=lambda i: (room[i], -i))
            rest = size * (1 - share)
            part = rest if rest <= room[k] or room[k] < 0.001 * target else room[k]
            to = 1.0 if part == rest else share + part / size
            placed.append((key, share, to, k))
            room[k] -= part
            share = to
    return placed, room


def find_boundaries(groups: DataFrame, wanted: list[float], tolerance: float) -> list[int]:
    """Keys below which about ``wanted`` bytes lie, for groups (key, bytes) and rising values.

    Each round counts the bytes of 4096 cells inside each open cell, so the
    driver gets a bounded histogram. A boundary is settled within tolerance, or
    at a single key.
    """
    settled: dict[int, int] = {}
    open_cells = {0: (0.0, list(range(len(wanted))))}
    shift = KEY_BITS
    while open_cells and shift > 0:
        inside = F.shiftrightunsigned("key", shift)
        shift -= STEP_BITS
        counted = (groups.filter(inside.isin(list(open_cells)))
                   .groupBy(F.shiftrightunsigned("key", shift).alias("cell")).agg(F.sum("bytes").alias("bytes"))
                   .orderBy("cell").collect())
        found: dict[int, tuple[float, list[int]]] = {}
        for parent, (below, sought) in open_cells.items():
            cells = [row for row in counted if row.cell >> STEP_BITS == parent]
            for i in sought:
                total = below
                settled[i] = (parent + 1) << (shift + STEP_BITS)
                for row in cells:
                    if total + row.bytes >= wanted[i]:
                        before, after = wanted[i] - total, total + row.bytes - wanted[i]
                        settled[i] = (row.cell if before <= after else row.cell + 1) << shift
                        if min(before, after) > tolerance:
                            found.setdefault(row.cell, (total, []))[1].append(i)
                        break
                    total += row.bytes
        open_cells = found
    return [settled[i] for i in range(len(wanted))]


def shard_documents(documents: DataFrame, shards: int = 16, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps inside each shard) to every row.

    The size of a row is the UTF-8 length of ``text`` plus 1, so a null text
    counts 1. ``tolerance`` is a share of a shard's bytes. Equal texts, null ones
    included, share a shard unless they fit into none. Columns named shard and
    slot are replaced. An empty table stays empty.
    """
    documents = documents.drop("shard", "slot")
    groups = stored(documents.groupBy(_key().alias("key")).agg(F.sum(_size()).alias("bytes"), F.count("*").alias("rows")),
                    "shard-groups")
    total, rows = groups.agg(F.sum("bytes"), F.sum("rows")).first()
    target = (total or 0) / shards
    is_large = F.col("bytes") > tolerance * target
    large = [(row.key, row.bytes) for row in groups.filter(is_large).select("key", "bytes").collect()]
    placed, room = place_large_groups(large, shards, target)
    spark = documents.sparkSession
    places = spark.createDataFrame(placed, "_large long, _from double, _to double, _place int")
    keyed = documents.withColumns({"_key": _key(), "_share": F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)})
    in_place = (F.col("_key") == F.col("_large")) & (F.col("_share") >= F.col("_from")) & (F.col("_share") < F.col("_to"))
    keyed = keyed.join(F.broadcast(places), in_place, "left")
    if any(part[2] - part[1] < 1 for part in placed):
        room = [target] * shards
        for row in keyed.filter("_place is not null").groupBy("_place").agg(F.sum(_size()).alias("bytes")).collect():
            room[row["_place"]] -= row["bytes"]
    light = groups.filter(~is_large)
    wanted, below = [], 0.0
    for k in range(shards - 1):
        below += max(0.0, room[k])
        wanted.append(below)
    bounds = find_boundaries(light, wanted, tolerance * target)
    by_key = sum((F.when(F.col("_key") >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    cells = max(1, (rows or 0) // (shards * ROWS_PER_CELL))
    dealt = (keyed.withColumns({"shard": F.coalesce("_place", by_key).cast("int"),
                                "_cell": F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(cells))})
             .drop("_key", "_share", "_large", "_from", "_to", "_place"))
    before = (dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("_rows"))
              .drop("_rows"))
    slot = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id")) - 1
    return (dealt.withColumn("slot", slot).join(before, ["shard", "_cell"])
            .withColumn("slot", (F.col("slot") + F.col("_before")).cast("long"))
            .select(*documents.columns, "shard", "slot"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(documents.withColumns({"size": _size(), "text_crc32": F.crc32("text")})).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
