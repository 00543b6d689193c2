"""Array-column math: the per-row tensor kernels of a network, as Spark expressions.

All functions take and return ``Column`` objects, so they run inside the JVM and
compose with any projection.  Heavier kernels (matrix products, images) live in
``tabularis.models.dense`` and ``tabularis.functions.images``, where Arrow
batches and NumPy do the work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabularis.functions.hashing import uniform


def as_double_array(cols: list[str]) -> Column:
    """Pack columns into one ``array<double>`` in the given order; NULL stays NULL."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def argmax(arr: Column) -> Column:
    """0-based index of the largest element, the first one on ties."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


def relu(arr: Column) -> Column:
    """Element-wise ``max(x, 0)``; NULL elements stay NULL (``greatest`` would hide them)."""
    return F.transform(arr, lambda x: F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(x, F.lit(0.0))))


def sigmoid(x: Column) -> Column:
    """``1 / (1 + e^-x)`` for a scalar column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row.

    Spark computes what a lambda refers to anew for each element; a lambda's own argument it does not."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def softmax(arr: Column) -> Column:
    """Scores to probabilities, shifted by the largest score for stability."""

    def shares(ex: Column) -> Column:
        return once(F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v), lambda total: F.transform(ex, lambda v: v / total))

    return once(arr, lambda a: once(F.array_max(a), lambda m: once(F.transform(a, lambda z: F.exp(z - m)), shares)))


def logsumexp(arr: Column) -> Column:
    """``ln Σ e^z`` computed stably."""

    def shifted(a: Column, m: Column) -> Column:
        return m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))

    return once(arr, lambda a: once(F.array_max(a), lambda m: shifted(a, m)))


def one_hot(label: Column, depth: int) -> Column:
    """Class index to a ``depth``-long 0/1 vector; NULL or out of range gives zeros."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda i: F.when(label == i, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def dropout(arr: Column, keep: float, seed: int, row_key: Column, salt: int = 0) -> Column:
    """Keep each element with probability ``keep`` and scale it by ``1/keep``.

    The decision for element ``i`` hashes ``(seed, salt, row_key, i)``: the same
    seed gives the same mask whatever the partitioning.  ``salt`` separates
    layers or steps.
    """
    if not 0.0 < keep <= 1.0:
        raise ValueError("keep probability must be in (0, 1]")
    if keep == 1.0:
        return arr
    return F.transform(
        arr,
        lambda x, i: F.when(uniform(seed, F.lit(salt), row_key, i) < F.lit(keep), x / F.lit(keep)).otherwise(
            F.lit(0.0)
        ),
    )


def threshold(p: Column, t: float = 0.5) -> Column:
    """Class 1 when ``p`` is strictly above ``t``."""
    return (p > F.lit(t)).cast("int")
