"""Per-row loss terms as column expressions; metrics average or sum them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabularis.functions.arrays import logsumexp, once, softmax


def sigmoid_logloss(z: Column, y: Column) -> Column:
    """Binary log loss of ``sigmoid(z)`` against ``y``, finite for any logit:
    ``max(z, 0) - z*y + ln(1 + e^-|z|)``."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def softmax_xent(logits: Column, label: Column) -> Column:
    """``ln Σ e^z - z[label]``; 0-based label."""
    return once(logits, lambda z: logsumexp(z) - F.get(z, label))


def double_softmax_xent(logits: Column, label: Column) -> Column:
    """The same loss with the softmax probabilities used as logits."""
    return softmax_xent(softmax(logits), label)


def clipped_nll(probs: Column, label: Column, lo: float = 1e-10, hi: float = 1.0) -> Column:
    """``-ln(min(max(p[label], lo), hi))``."""
    p = F.get(probs, label)
    return -F.ln(F.least(F.greatest(p, F.lit(lo)), F.lit(hi)))


def unclipped_nll(probs: Column, label: Column) -> Column:
    """``-ln p[label]``, +Infinity for a zero probability (Spark's ``ln(0)`` is NULL)."""
    p = F.get(probs, label)
    return F.when(p <= F.lit(0.0), F.lit(float("inf"))).otherwise(-F.ln(p))
