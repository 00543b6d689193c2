"""Splits, resamples, dense ordinals and training batches.

Everything here is reproducible from a seed and independent of partitioning:
random decisions hash stable keys (see ``functions.hashing``) and ordinals come
from value order, never from task order.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.functions.hashing import bucket, uniform

# Target rows per range bucket when numbering rows: each bucket is numbered by
# one window task, so this bounds the rows any single task holds.
ROWS_PER_BUCKET = 2_000_000


def holdout_split(df: DataFrame, key: str, seed: int, fraction: float, name: str = "split") -> DataFrame:
    """Add ``name``: ``validation`` with probability ``fraction``, else ``train``.
    The side depends only on the seed and the key."""
    return df.withColumn(
        name, F.when(uniform(seed, F.col(key)) < F.lit(fraction), F.lit("validation")).otherwise(F.lit("train"))
    )


def dense_ordinal(df: DataFrame, order_col: str, name: str = "pos", start: int = 0,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows ``start, start+1, ...`` by ascending ``order_col`` (unique values).

    Rows are cut into value ranges at approximate quantiles; each range is
    numbered by a window partitioned by range, and ranges are offset by the
    counts of the ranges below (a table with one row per range).  The numbering
    depends only on the values, not on the cut points or the partitioning.
    """
    n = df.count()
    n_buckets = max(1, -(-n // rows_per_bucket))
    x = F.col(order_col).cast("double")
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = df.agg(F.percentile_approx(x, probs, 10_000)).first()[0]
        splits = sorted(set(float(c) for c in cuts))
        splits = [float("-inf")] + splits + [float("inf")]
        ranged = Bucketizer(splits=splits, inputCol="_x", outputCol="_b").transform(df.withColumn("_x", x))
    else:
        ranged = df.withColumn("_b", F.lit(0.0))
    counts = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    numbered = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(order_col)))
    # One row per range: small by construction.
    return numbered.join(F.broadcast(offsets), "_b").select(
        *[c for c in df.columns], (F.col("_off") + F.col("_r") - F.lit(1) + F.lit(start)).cast("bigint").alias(name)
    )


def bootstrap(spark: SparkSession, ranked: DataFrame, n: int, seed: int, pos: str = "pos") -> DataFrame:
    """``n`` draws with replacement: draw ``d`` picks the row whose ``pos`` equals a
    seeded uniform integer in ``0 .. n-1``.  Returns ``(draw, <ranked columns>)``."""
    draws = spark.range(n).select(F.col("id").alias("draw"), bucket(seed, n, F.col("id")).alias(pos))
    return draws.join(ranked, pos).drop(pos)


def cyclic_batches(spark: SparkSession, n: int, batch: int, steps: int) -> DataFrame:
    """``(step, row_idx)`` for the wrap-around cursor: step ``k`` starts at
    ``s = k*batch mod (n-1)`` and serves rows ``s .. min(s+batch, n)-1``."""
    if n < 2:
        raise ValueError("cyclic batches need at least two rows")
    s = F.pmod(F.col("step") * F.lit(batch), F.lit(n - 1))
    e = F.least(s + F.lit(batch), F.lit(n)) - F.lit(1)
    return (
        spark.range(steps)
        .select(F.col("id").alias("step"))
        .select("step", F.explode(F.sequence(s, e)).alias("row_idx"))
    )


def batch_bounds(n: int, batch: int, step: int) -> tuple[int, int]:
    """The half-open row range ``[start, end)`` served at ``step``."""
    if n < 2:
        raise ValueError("cyclic batches need at least two rows")
    start = (step * batch) % (n - 1)
    return start, min(start + batch, n)
