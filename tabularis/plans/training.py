"""Training-loop jobs on a small logistic model over the policy table.

The model ``p = sigmoid(w1*ps_car_13 + w2*ps_reg_02 + w3*ps_ind_15 + b)`` is
small enough that every full-batch step is one JVM aggregation
(``models.probe``).  These jobs exercise the pieces every trainer shares:
update rules, loss reductions, penalties, the per-step loss table, periodic
checkpoints, resuming and scheduled evaluation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.models.optim import SGD, AdaGrad, Adam, Momentum, Nesterov, RMSprop
from tabularis.models.probe import LogisticProbe
from tabularis.operators.features import distinct_rows
from tabularis.operators.stats import clean
from tabularis.session import new_work_dir
from tabularis.sources.checkpoints import CheckpointStore
from tabularis.sources.tables import read_table

PROBE_FEATURES = ["ps_car_13", "ps_reg_02", "ps_ind_15"]
_NAMES = ["w1", "w2", "w3", "b"]


def probe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training policies with a 0/1 target and the three probe features present."""
    df = distinct_rows(read_table(spark, tables_dir, "policy_train"))
    cols = [clean(F.col(c)).alias(c) for c in PROBE_FEATURES]
    out = df.where(F.col("target").isin(0, 1)).select(*cols, F.col("target").cast("double").alias("y"))
    for c in PROBE_FEATURES:
        out = out.where(F.col(c).isNotNull())
    return out


def _steps_table(spark, results, step_base: int = 1) -> DataFrame:
    rows = [(r.step + step_base, r.loss, *[float(v) for v in r.theta]) for r in results]
    return spark.createDataFrame(rows, "step int, loss double, w1 double, w2 double, w3 double, b double")


def _run(spark, tables_dir, optimizer, steps=5, l2=0.0, step_base=1):
    probe = LogisticProbe(PROBE_FEATURES, "y", l2=l2)
    res = probe.train(probe_rows(spark, tables_dir), optimizer, steps)
    return _steps_table(spark, res, step_base)


def gradient_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full-batch step (rate 0.1) with mean and with summed loss reduction."""
    data = probe_rows(spark, tables_dir)
    rows = []
    for reduction in ("mean", "sum"):
        probe = LogisticProbe(PROBE_FEATURES, "y", reduction=reduction)
        res = probe.train(data, SGD(0.1), 1)[0]
        rows.append((reduction, "loss", res.loss))
        rows += [(reduction, n, float(v)) for n, v in zip(_NAMES, res.theta)]
    return spark.createDataFrame(rows, "reduction string, name string, value double")


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss before each of ten full-batch gradient steps (rate 0.1)."""
    probe = LogisticProbe(PROBE_FEATURES, "y")
    res = probe.train(probe_rows(spark, tables_dir), SGD(0.1), 10)
    return spark.createDataFrame([(r.step, r.loss) for r in res], "step bigint, loss double")


def adam_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch Adam updates (rate 0.01)."""
    return _run(spark, tables_dir, Adam(0.01, 0.9, 0.999, 1e-8))


def adagrad_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch AdaGrad updates (rate 0.2)."""
    return _run(spark, tables_dir, AdaGrad(0.2))


def rmsprop_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch RMSprop updates (rate 0.1, rho 0.9, eps 1e-7)."""
    return _run(spark, tables_dir, RMSprop(0.1, 0.9, 1e-7))


def momentum_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch momentum updates (rate 0.001, momentum 0.02)."""
    return _run(spark, tables_dir, Momentum(0.001, 0.02))


def nesterov_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch Nesterov updates (rate 0.01 decayed by 1e-6 per step, momentum 0.9)."""
    return _run(spark, tables_dir, Nesterov(0.01, 0.9, 1e-6))


def l2_penalized_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five full-batch gradient steps (rate 0.001) on mean loss plus 0.01 * Σw²/2."""
    return _run(spark, tables_dir, SGD(0.001), l2=0.01)


def model_save(spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """200 full-batch steps (rate 0.1), saving after every second update and after the last;
    returns the saved checkpoints as read back from storage."""
    store = CheckpointStore(spark, checkpoint_dir or new_work_dir(spark, "probe-checkpoints"))
    probe = LogisticProbe(PROBE_FEATURES, "y")
    probe.train(probe_rows(spark, tables_dir), SGD(0.1), 200, store=store, save_every=2, save_phase=0)
    rows = []
    for step in store.complete_steps():
        arrays, _ = store.load(step)
        rows.append((step, *[float(v) for v in arrays["theta"]]))
    return spark.createDataFrame(rows, "updates int, w1 double, w2 double, w3 double, b double")


def run_resumable(spark, tables_dir, checkpoint_dir, steps=10, stop_after=None, resume=True):
    """Ten full-batch steps, saving after every update; an interrupted run resumes from
    the newest complete checkpoint."""
    store = CheckpointStore(spark, checkpoint_dir)
    probe = LogisticProbe(PROBE_FEATURES, "y")
    return probe.train(probe_rows(spark, tables_dir), SGD(0.1), steps, store=store, save_every=1,
                       resume=resume, stop_after=stop_after)


def model_resume(spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """A run stopped after update 5 and resumed: the combined record of steps 0-9."""
    ckpt = checkpoint_dir or new_work_dir(spark, "probe-resume")
    first = run_resumable(spark, tables_dir, ckpt, stop_after=5, resume=False)
    second = run_resumable(spark, tables_dir, ckpt, resume=True)
    done = {r.step: r for r in first}
    done.update({r.step: r for r in second})
    return _steps_table(spark, [done[k] for k in sorted(done)], step_base=0)


def score_during_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten full-batch steps; accuracy and mean loss on the training rows after updates 5 and 10."""
    data = probe_rows(spark, tables_dir).cache()
    probe = LogisticProbe(PROBE_FEATURES, "y")
    rows = []

    def evaluate(res):
        if (res.step + 1) % 5 == 0 or res.step == 9:
            loss, _, _, acc = probe.evaluate(data, res.theta)
            rows.append((res.step + 1, acc, loss))

    probe.train(data, SGD(0.1), 10, on_step=evaluate)
    data.unpersist()
    return spark.createDataFrame(rows, "step int, accuracy double, loss double")


# ---------------------------------------------------------------- SQL form

_ROWS_SQL = (
    "(SELECT CAST(ps_car_13 AS DOUBLE) AS x1, CAST(ps_reg_02 AS DOUBLE) AS x2, CAST(ps_ind_15 AS DOUBLE) AS x3, "
    "CAST(target AS DOUBLE) AS y FROM (SELECT DISTINCT ON (id) * FROM policy_train) WHERE target IN (0, 1) "
    "AND ps_car_13 IS NOT NULL AND NOT isnan(ps_car_13) AND ps_reg_02 IS NOT NULL AND NOT isnan(ps_reg_02) "
    "AND ps_ind_15 IS NOT NULL)"
)
_Z = "(p.w1 * r.x1 + p.w2 * r.x2 + p.w3 * r.x3 + p.b)"


def _unrolled_sgd(steps: int, rate: float) -> str:
    """CTEs ``s0 .. s{steps}``: parameters after each full-batch gradient step, with the
    mean loss, accuracy and row count at those parameters."""
    ctes = ["s0 AS (SELECT 0.0::DOUBLE AS w1, 0.0::DOUBLE AS w2, 0.0::DOUBLE AS w3, 0.0::DOUBLE AS b)"]
    for i in range(steps + 1):
        ctes.append(
            f"g{i} AS (SELECT avg(greatest({_Z}, 0) - {_Z} * r.y + ln(1 + exp(-abs({_Z})))) AS loss, "
            f"avg(CASE WHEN (CASE WHEN {_Z} > 0 THEN 1.0 ELSE 0.0 END) = r.y THEN 1.0 ELSE 0.0 END) AS acc, "
            f"count(*) AS n, avg((1 / (1 + exp(-{_Z})) - r.y) * r.x1) AS d1, avg((1 / (1 + exp(-{_Z})) - r.y) * r.x2) AS d2, "
            f"avg((1 / (1 + exp(-{_Z})) - r.y) * r.x3) AS d3, avg(1 / (1 + exp(-{_Z})) - r.y) AS db "
            f"FROM {_ROWS_SQL} r, s{i} p)"
        )
        if i < steps:
            ctes.append(
                f"s{i + 1} AS (SELECT p.w1 - {rate} * g.d1 AS w1, p.w2 - {rate} * g.d2 AS w2, p.w3 - {rate} * g.d3 AS w3, "
                f"p.b - {rate} * g.db AS b FROM s{i} p, g{i} g)"
            )
    return "WITH " + ", ".join(ctes) + " "


LOSS_HISTORY_SQL = _unrolled_sgd(10, 0.1) + " UNION ALL ".join(
    f"SELECT {k}::BIGINT AS step, loss FROM g{k}" for k in range(10)
)
MODEL_RESUME_SQL = _unrolled_sgd(10, 0.1) + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS step, g.loss, s.w1, s.w2, s.w3, s.b FROM g{k} g, s{k + 1} s" for k in range(10)
)
SCORE_DURING_TRAINING_SQL = _unrolled_sgd(10, 0.1) + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS step, acc AS accuracy, loss FROM g{k}" for k in (5, 10)
)
GRADIENT_STEP_SQL = _unrolled_sgd(1, 0.1) + (
    "SELECT 'mean' AS reduction, 'loss' AS name, loss AS value FROM g0 UNION ALL "
    "SELECT 'mean', 'w1', w1 FROM s1 UNION ALL SELECT 'mean', 'w2', w2 FROM s1 UNION ALL "
    "SELECT 'mean', 'w3', w3 FROM s1 UNION ALL SELECT 'mean', 'b', b FROM s1 UNION ALL "
    "SELECT 'sum', 'loss', loss * n FROM g0 UNION ALL SELECT 'sum', 'w1', -0.1 * d1 * n FROM g0 UNION ALL "
    "SELECT 'sum', 'w2', -0.1 * d2 * n FROM g0 UNION ALL SELECT 'sum', 'w3', -0.1 * d3 * n FROM g0 UNION ALL "
    "SELECT 'sum', 'b', -0.1 * db * n FROM g0"
)
