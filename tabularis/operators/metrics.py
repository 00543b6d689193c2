"""Evaluation metrics as single global aggregations (one pass, partial on every partition)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabularis.functions.arrays import argmax
from tabularis.functions.losses import (
    clipped_nll,
    double_softmax_xent,
    sigmoid_logloss,
    softmax_xent,
    unclipped_nll,
)

from tabularis.operators.stats import running_sums, to_long


def single_column_auc(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per column: rows with label 1 (``claims``) and 0 (``others``) that have a value, and the share of pairs of one
    and the other in which the first is higher, equal values counting half (NULL without pairs)."""
    cells = to_long(df, cols, ids=[label]).where("value is not null")
    counts = cells.groupBy("column", "value").agg(F.sum(label).alias("claims"), F.sum(1 - F.col(label)).alias("others"))
    ranked = running_sums(counts, ["column"], ["value"], ["others"])
    lower = F.col("upto_others") - F.col("others") / 2
    found = ranked.groupBy("column").agg(F.sum("claims").alias("claims"), F.sum("others").alias("others"), F.sum(F.col("claims") * lower).alias("won"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    auc = F.when((F.col("claims") > 0) & (F.col("others") > 0), F.col("won") / F.col("claims") / F.col("others"))
    return names.join(found, "column", "left").select(
        "column", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("others", F.lit(0)).cast("bigint").alias("others"), auc.alias("auc"),
    )


def calibration(scored: DataFrame, p: str, label: str, key: str) -> DataFrame:
    """Rows, mean probability, share of label 1, log loss and accuracy per tenth of the rows by ascending probability
    (``decile`` 1 to 10; ties by key), and for all rows (``decile`` 0)."""
    one = scored.select(p, label, key, F.lit(1).cast("bigint").alias("one"), F.lit("all").alias("group"))
    ranked = running_sums(one, ["group"], [p, key], ["one"])
    decile = F.ceil(F.col("upto_one") * 10 / F.col("all_one")).cast("int")
    chance = F.greatest(F.when(F.col(label) == 1, F.col(p)).otherwise(1 - F.col(p)), F.lit(1e-15))
    return ranked.withColumn("decile", F.explode(F.array(F.lit(0), decile))).groupBy("decile").agg(
        F.count("*").alias("rows"), F.avg(p).alias("mean_probability"), F.avg(F.col(label).cast("double")).alias("claim_share"),
        F.avg(-F.log(chance)).alias("log_loss"), F.avg(((F.col(p) > 0.5).cast("int") == F.col(label)).cast("double")).alias("accuracy"),
    )


def binary_accuracy(df: DataFrame, p: Column, y: Column, t: float = 0.5) -> DataFrame:
    """``accuracy, rows``: share of rows where ``(p > t)`` equals ``y``."""
    hit = ((p > F.lit(t)).cast("int") == y.cast("int")).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def multiclass_accuracy(df: DataFrame, scores: Column, label: Column) -> DataFrame:
    """``accuracy, rows``: share of rows whose argmax equals the label."""
    hit = (argmax(scores) == label).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def mean_sigmoid_logloss(df: DataFrame, z: Column, y: Column) -> DataFrame:
    """``loss, rows``: mean binary log loss from logits."""
    return df.agg(F.avg(sigmoid_logloss(z, y.cast("double"))).alias("loss"), F.count(F.lit(1)).alias("rows"))


def summed_softmax_xent(df: DataFrame, logits: Column, label: Column, valid: Column) -> DataFrame:
    """``loss, loss_double_softmax, rows``: summed multiclass log loss, plain and with
    softmax applied twice; invalid rows contribute 0."""
    z, y = F.col("logits"), F.col("label")
    return df.where(valid).select(logits.alias("logits"), label.alias("label")).agg(
        F.coalesce(F.sum(softmax_xent(z, y)), F.lit(0.0)).alias("loss"),
        F.coalesce(F.sum(double_softmax_xent(z, y)), F.lit(0.0)).alias("loss_double_softmax"),
        F.count(F.lit(1)).alias("rows"),
    )


def summed_cross_entropy(df: DataFrame, probs: Column, label: Column) -> DataFrame:
    """``loss_clipped, loss_unclipped, rows``: ``-Σ ln p[label]``, clipped to [1e-10, 1] and raw."""
    p, y = F.col("probs"), F.col("label")
    return df.select(probs.alias("probs"), label.alias("label")).agg(
        F.sum(clipped_nll(p, y)).alias("loss_clipped"),
        F.sum(unclipped_nll(p, y)).alias("loss_unclipped"),
        F.count(F.lit(1)).alias("rows"),
    )


def mse_mae(df: DataFrame, pred: Column, y: Column) -> DataFrame:
    """``mse, mae, rows``."""
    e = pred.cast("double") - y.cast("double")
    return df.agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.count(F.lit(1)).alias("rows"))


def rmse(df: DataFrame, pred: Column, y: Column) -> DataFrame:
    """``rmse, rows``."""
    e = pred.cast("double") - y.cast("double")
    return df.agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.count(F.lit(1)).alias("rows"))
