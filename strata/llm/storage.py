"""Tables that cut the lineage of a long job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    A lost executor then costs only its own tasks, and each later reader loads
    only the columns that it needs. The folder stays until its owner clears it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], object]]:
    """Like ``stored``, with a function that removes the new folder when nothing reads it any more."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, each query's shuffle files go when the query ends, so that repeated queries do not fill the disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
