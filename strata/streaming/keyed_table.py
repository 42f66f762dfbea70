"""A table with one stored row per key, kept current by merges.

Keys are dealt into buckets. A merge rewrites only the buckets that it touches, into a
new folder, and then publishes a version: a small file that names the folder of every
bucket. The file appears by one rename, so readers see a merge whole or not at all, and a
merge that stops midway changes nothing. Merges must give the same rows when they are
repeated or come in another order, which is up to ``resolve``.

A table has one writer at a time. Folders of older versions stay until their owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def latest_version(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The number of the newest version (0 before the first) and the folder of each bucket."""
    path, files = _folder(spark, f"{root}/versions")
    if not files.exists(path):
        return 0, {}
    number = max((int(name) for name in (status.getPath().getName() for status in files.listStatus(path)) if name.isdigit()), default=0)
    if not number:
        return 0, {}
    lines = spark.read.text(f"{root}/versions/{number}").collect()
    return number, {int(bucket): folder for bucket, folder in (line.value.split(" ", 1) for line in lines)}


def _publish(spark: SparkSession, root: str, number: int, folders: dict[int, str]) -> None:
    draft, files = _folder(spark, f"{root}/drafts/{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray("\n".join(f"{bucket} {folder}" for bucket, folder in sorted(folders.items())), "utf-8"))
    out.close()
    version, _ = _folder(spark, f"{root}/versions/{number}")
    files.mkdirs(version.getParent())
    if files.exists(version) or not files.rename(draft, version):
        raise RuntimeError(f"version {number} of {root} was published by another writer")


def _read_folders(spark: SparkSession, root: str, folders: Sequence[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/data/{folder}" for folder in folders])


def merge_rows(rows: DataFrame, root: str, keys: Sequence[str], schema: str, resolve: Callable[[DataFrame], DataFrame],
               buckets: int = 64) -> None:
    """Merge rows into the table below ``root``; ``resolve`` picks one row per key.

    ``buckets`` must stay the same for the life of a table. A merge without rows still
    creates the table.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    number, folders = latest_version(spark, root)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    touched = [row[0] for row in rows.select(bucket).distinct().collect()]
    stored = _read_folders(spark, root, [folders[b] for b in touched if b in folders], schema)
    merged = resolve(stored.unionByName(rows.select(*stored.columns))).withColumn("bucket", bucket)
    name = uuid.uuid4().hex
    merged.repartition(max(1, len(touched)), "bucket").write.partitionBy("bucket").parquet(f"{root}/data/{name}")
    _publish(spark, root, number + 1, folders | {b: f"{name}/bucket={b}" for b in touched})


def read_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of the table; empty before the first merge."""
    root = root.rstrip("/")
    return _read_folders(spark, root, list(latest_version(spark, root)[1].values()), schema)
