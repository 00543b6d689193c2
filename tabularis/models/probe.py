"""Full-batch training of a small logistic model, one Spark aggregation per step.

For a linear model the loss and its gradient are plain sums over rows, so each
step is a single global aggregation in the JVM (partial on every partition):
no Python worker touches the rows.  The driver holds the few parameters and the
optimiser state, applies the update, and saves checkpoints through
``CheckpointStore`` so an interrupted run resumes exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabularis.functions.losses import sigmoid_logloss
from tabularis.models.optim import Optimizer
from tabularis.sources.checkpoints import CheckpointStore


@dataclass
class StepResult:
    step: int  # 0-based index of the update
    loss: float  # objective before the update
    theta: np.ndarray  # parameters after the update


class LogisticProbe:
    """``p = sigmoid(w . x + b)`` over numeric columns, trained on mean log loss.

    ``l2`` adds ``l2 * Σ w^2 / 2`` (bias unpenalised) to the objective.
    ``reduction='sum'`` trains on the summed loss instead (gradient times n).
    """

    def __init__(self, features: Sequence[str], label: str = "y", l2: float = 0.0, reduction: str = "mean"):
        if reduction not in ("mean", "sum"):
            raise ValueError("reduction is 'mean' or 'sum'")
        self.features = list(features)
        self.label = label
        self.l2 = float(l2)
        self.reduction = reduction

    def logit(self, theta: np.ndarray):
        z = F.lit(float(theta[-1]))
        for j, c in enumerate(self.features):
            z = z + F.lit(float(theta[j])) * F.col(c)
        return z

    def evaluate(self, data: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, int, float]:
        """``(mean loss, gradient of the mean loss, rows, accuracy)`` in one aggregation."""
        z = self.logit(theta)
        y = F.col(self.label).cast("double")
        err = F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) - y
        row = data.agg(
            F.avg(sigmoid_logloss(z, y)).alias("loss"),
            *[F.avg(err * F.col(c)).alias(f"g{j}") for j, c in enumerate(self.features)],
            F.avg(err).alias("gb"),
            F.count(F.lit(1)).alias("n"),
            F.avg(((z > F.lit(0.0)).cast("double") == y).cast("double")).alias("acc"),
        ).first()
        grad = np.array([row[f"g{j}"] for j in range(len(self.features))] + [row["gb"]], dtype=np.float64)
        return float(row["loss"]), grad, int(row["n"]), float(row["acc"])

    def objective(self, data: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, int]:
        loss, grad, n, _ = self.evaluate(data, theta)
        w = theta[:-1]
        if self.l2:
            loss += self.l2 * float(np.dot(w, w)) / 2.0
            grad = grad + np.concatenate([self.l2 * w, [0.0]])
        if self.reduction == "sum":
            return loss * n, grad * n, n
        return loss, grad, n

    def train(
        self,
        data: DataFrame,
        optimizer: Optimizer,
        steps: int,
        theta0: np.ndarray | None = None,
        store: CheckpointStore | None = None,
        save_every: int | None = None,
        save_phase: int | None = None,
        resume: bool = False,
        stop_after: int | None = None,
        on_step: Callable[[StepResult], None] | None = None,
    ) -> list[StepResult]:
        """Run updates ``start .. steps-1``; returns one result per update run here.

        With ``store``, a checkpoint (parameters, optimiser state, step counter) is
        written after update ``i`` (0-based) when ``i % save_every == save_phase``
        (default ``save_every - 1``: after every ``save_every`` updates) and after
        the last update.  With ``resume``, training continues from the newest complete
        checkpoint.  ``stop_after`` ends the run after that update (an interruption).
        """
        theta = np.zeros(len(self.features) + 1) if theta0 is None else np.asarray(theta0, dtype=np.float64).copy()
        start = 0
        if resume and store is not None:
            found = store.latest()
            if found is not None:
                start, arrays, meta = found
                theta = arrays["theta"]
                optimizer.load(int(meta["clock"]), {k[5:]: v for k, v in arrays.items() if k.startswith("slot_")})
        from tabularis.session import materialize

        cached = materialize(data)
        out = []
        phase = (save_every - 1) if save_every and save_phase is None else save_phase
        try:
            for i in range(start, steps):
                loss, grad, _ = self.objective(cached, theta)
                theta = optimizer.step(theta, grad)
                res = StepResult(i, loss, theta.copy())
                out.append(res)
                if on_step:
                    on_step(res)
                if store is not None and save_every and (i % save_every == phase or i == steps - 1):
                    arrays = {"theta": theta, **{f"slot_{k}": v for k, v in optimizer.state().items()}}
                    store.save(i + 1, arrays, {"clock": optimizer.t})
                if stop_after is not None and i >= stop_after:
                    break
        finally:
            cached.unpersist()
        return out
