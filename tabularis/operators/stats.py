"""Column statistics: counts, moments, extremes, exact and approximate quantiles.

Moments and extremes are one ``agg`` over the wide table (one pass, partial
aggregation on every partition).  Exact medians cannot be merged from partial
results, and Spark's ``median`` keeps every distinct value of a column in one
task's memory.  ``exact_quantiles`` instead narrows each target rank with
bucket histograms: every round is one pass whose shuffle is bounded by
``columns x buckets`` rows, and a column is done once its rank falls on a
single value.  Integer-coded columns finish in one round, continuous ones in a
few.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabularis.session import materialize, shared_root
from tabularis.sources.tables import qcol

BUCKETS = 1024
MAX_ROUNDS = 80


def clean(c: Column) -> Column:
    """A numeric cell as double with NaN turned into NULL."""
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), key: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., key, value)`` rows with NaN as NULL."""
    prepared = df.select(*ids, *[clean(qcol(c)).alias(c) for c in cols])
    return prepared.unpivot(list(ids), [qcol(c) for c in cols], key, value)


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``n_values, mean, std, min, max`` over non-NULL, non-NaN cells.

    Computed in a single aggregation over the wide table, then reshaped; the
    result has one row per column, so it is small by construction.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = clean(qcol(c))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(i).alias("position"),
            F.col(f"n{i}").alias("n_values"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def exact_quantiles(
    long_df: DataFrame,
    key: str = "column",
    value: str = "value",
    weight: str | None = None,
    probs: Sequence[float] = (0.5,),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Exact interpolated quantiles per ``key`` (as pandas and Spark's ``percentile``).

    ``long_df`` holds one row per value (``weight`` optionally counts a row
    several times, e.g. a pre-aggregated run of zeros).  NULL values are skipped.
    Returns ``(key, n, q<i>...)``; quantile ``p`` of ``n`` values is the value at
    rank ``p*(n-1)``, interpolated between its two neighbours.
    """
    spark = long_df.sparkSession
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    base = long_df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("k"), F.col(value).cast("double").alias("v"), w.alias("w")
    )
    totals = base.groupBy("k").agg(F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    # State: one entry per (key, needed rank); each holds the value interval that
    # contains the rank and the weight lying below that interval.
    state = {}
    for r in totals:
        n = int(round(r["n"]))
        for p in probs:
            pos = p * (n - 1)
            for rank in {math.floor(pos), math.ceil(pos)}:
                state[(r["k"], rank)] = [float(r["lo"]), float(r["hi"]), 0.0]
    key_type = long_df.schema[key].dataType
    for _ in range(MAX_ROUNDS):
        active = [(k, rank, lo, hi, below) for (k, rank), (lo, hi, below) in state.items() if lo < hi]
        if not active:
            break
        schema = T.StructType(
            [
                T.StructField("k", key_type),
                T.StructField("rank", T.DoubleType()),
                T.StructField("lo", T.DoubleType()),
                T.StructField("hi", T.DoubleType()),
                T.StructField("below", T.DoubleType()),
            ]
        )
        targets = spark.createDataFrame([(k, float(rk), lo, hi, b) for k, rk, lo, hi, b in active], schema)
        # The target table has one row per (column, rank): bounded by the schema.
        span = F.col("hi") / 2 - F.col("lo") / 2
        bucket = F.least(
            F.floor((F.col("v") / 2 - F.col("lo") / 2) / span * F.lit(buckets)), F.lit(buckets - 1)
        ).cast("int")
        hist = (
            base.join(F.broadcast(targets), "k")
            .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
            .groupBy("k", "rank", "below", bucket.alias("b"))
            .agg(F.sum("w").alias("cnt"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        )
        win = Window.partitionBy("k", "rank").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        picked = (
            hist.withColumn("before", F.col("below") + F.coalesce(F.sum("cnt").over(win), F.lit(0.0)))
            .where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("cnt")))
            .select("k", "rank", "bmin", "bmax", "before")
            .collect()
        )
        for r in picked:
            state[(r["k"], int(r["rank"]))] = [float(r["bmin"]), float(r["bmax"]), float(r["before"])]
    still_open = sorted({str(k) for (k, _), (lo, hi, _) in state.items() if lo < hi})
    if still_open:
        raise ArithmeticError(f"quantiles not found in {MAX_ROUNDS} rounds: {still_open[:5]}")
    out = []
    for r in totals:
        n = int(round(r["n"]))
        row = [r["k"], n]
        for p in probs:
            pos = p * (n - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = state[(r["k"], lo_r)][0], state[(r["k"], hi_r)][0]
            frac = pos - lo_r
            row.append(v_lo + (v_hi - v_lo) * frac if frac else v_lo)
        out.append(tuple(row))
    fields = [T.StructField(key, key_type), T.StructField("n", T.LongType())] + [
        T.StructField(f"q{i}", T.DoubleType()) for i in range(len(probs))
    ]
    return spark.createDataFrame(out, T.StructType(fields))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Adds, per group of ``keys`` in ascending ``order`` (unique within a group): ``upto_<s>``, the sum of ``s`` up to
    and with the row, ``all_<s>``, the group's sum, and ``next``, the following row's first ``order`` column.

    A group may be of any size.  Rows are cut into value ranges, each range is summed on its own and then raised by
    the sums of the ranges before it, of which there is one row per range."""
    shared_root(df.sparkSession)
    ranges = df.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    groups, first = Window.partitionBy(*keys), order[0]
    before = groups.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy(*keys, "range").agg(*[F.sum(s).alias(f"sum_{s}") for s in sums], F.min(F.struct(*order)).alias("start"))
    ends = ends.select(
        *keys, "range", F.lead(f"start.{first}").over(groups.orderBy("range")).alias("after"),
        *[F.coalesce(F.sum(f"sum_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in sums],
        *[F.sum(f"sum_{s}").over(groups).alias(f"all_{s}") for s in sums],
    )
    inside = Window.partitionBy(*keys, "range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(ends, [*keys, "range"]).select(
        *df.columns, *[f"all_{s}" for s in sums], F.coalesce(F.lead(first).over(inside), "after").alias("next"),
        *[(F.col(f"before_{s}") + F.sum(s).over(upto)).alias(f"upto_{s}") for s in sums],
    )


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, median)`` for each of ``cols`` over non-NULL, non-NaN cells."""
    med = exact_quantiles(to_long(df, cols), "column", "value")
    return med.select("column", F.col("q0").alias("median"))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, n_values, mean, median, std, min, max`` per column (all columns of ``cols``).

    The rows are computed once and kept: every round of the median search reads them again."""
    rows = materialize(df.select(*[clean(qcol(c)).alias(c) for c in cols]))
    mom = moments(rows, cols)
    med = exact_medians(rows, cols)
    rows.unpersist()
    return (
        mom.join(F.broadcast(med), "column", "left")
        .select("column", "position", "n_values", "mean", "median", "std", "min", "max")
    )


def approx_quantiles(long_df: DataFrame, probs: Sequence[float], key: str = "column", value: str = "value",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key from mergeable sketches (``percentile_approx``);
    the rank error is at most ``1/accuracy`` of the count."""
    return long_df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.col(value)).alias("n_values"),
        F.percentile_approx(F.col(value), list(probs), accuracy).alias("q"),
    )


def level_counts_approx(df: DataFrame, cols: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Per column: whether it holds a NULL (exact) and an approximate number of
    distinct non-NULL values (HyperLogLog++ with relative standard error ``rsd``).

    The table is unpivoted so each column gets its own sketch in a grouped
    aggregation (one sketch per group key, merged across partitions) rather than
    one very wide aggregation buffer holding every column's sketch.
    """
    long = to_long(df, cols)
    return long.groupBy("column").agg(
        (F.max(F.col("value").isNull().cast("int")) == 1).alias("has_null"),
        F.approx_count_distinct("value", rsd).alias("levels_approx"),
    )


def exact_small_counts(df: DataFrame, cols: Sequence[str], below: int) -> DataFrame:
    """Exact distinct non-NULL counts for the columns whose count is below ``below``:
    ``(column, n)``.  Pairs are pre-aggregated map-side; a column's pair count is
    capped at ``below`` before it reaches the driver."""
    pairs = to_long(df, cols).where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.lit(1).alias("one"))
    return pairs.groupBy("column").agg(F.count("*").alias("n")).where(F.col("n") < F.lit(below))


def table_shape(spark: SparkSession, df: DataFrame, n_keys: int = 2) -> DataFrame:
    """Row count, column count and feature count (columns minus key and label)."""
    n = df.count()
    return spark.createDataFrame([(n, len(df.columns), len(df.columns) - n_keys)], "rows bigint, columns int, features int")
