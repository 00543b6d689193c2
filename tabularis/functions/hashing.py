"""Seeded pseudo-random numbers as pure column expressions.

Spark's ``rand(seed)`` depends on partitioning: the same row can draw a
different number when the input is split differently.  Everything random in
this package (dropout masks, splits, bootstrap draws, initial weights) instead
hashes the seed together with stable row and element keys, so results depend
only on the seed and the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys) -> Column:
    """A number in [0, 1) determined by ``seed`` and the key columns."""
    cols = [F.lit(int(seed)).cast("bigint")] + [k if isinstance(k, Column) else F.lit(k) for k in keys]
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(_TWO_53)


def bucket(seed: int, n, *keys) -> Column:
    """An integer uniformly drawn from ``0 .. n-1`` (``n`` a literal or column)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, *keys) * n_col).cast("bigint")
