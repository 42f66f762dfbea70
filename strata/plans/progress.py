"""The identity of a job's input and settings, under which it records what it has finished."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_identity(rows: DataFrame, *settings) -> str:
    """A short name that changes with any row or setting, but not with the order or partitioning of rows."""
    count, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{count} {total} {settings}".encode()).hexdigest()[:16]
