"""Repeatable pseudo-random numbers keyed by row content.

Spark's ``rand``/``randomSplit`` depend on how rows are partitioned; these
expressions depend only on the salt, the seed and the key columns, so a
split or sample is the same however the data are partitioned or ordered.
The salt names the purpose (split, sample, fold) so that a split and a
sample drawn with the same seed do not correlate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def keyed_uniform(salt: str, seed: int, *key_cols) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of ``(salt, seed, keys)``."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *key_cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def bucket_by_weights(u: Column, weights, labels) -> Column:
    """Map a uniform ``u`` to ``labels[i]`` with probability ``weights[i]`` (normalised)."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, label in zip(bounds, labels[:-1]):
        expr = F.when(u < b, F.lit(label)) if expr is None else expr.when(u < b, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
