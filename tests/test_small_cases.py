"""Small cases with answers worked out by hand, plus brute-force comparisons."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabularis.functions import arrays as A
from tabularis.functions.images import conv2d_same, max_pool_2x2
from tabularis.functions.losses import sigmoid_logloss, softmax_xent
from tabularis.models.boosting import BoostedTrees, route, dense_value
from tabularis.models.optim import SGD
from tabularis.models.probe import LogisticProbe
from tabularis.operators import features as feat
from tabularis.operators import stats
from tabularis.operators.sampling import batch_bounds, cyclic_batches


@pytest.fixture(scope="module")
def g1(spark):
    rows = [(1, 2, 0, 1.0), (2, -1, 1, 2.0), (3, 0, 0, -1.0), (4, 2, 1, None), (5, 0, 0, 6.0)]
    return spark.createDataFrame(rows, "id bigint, a_cat int, b_bin int, x double").withColumn("row_idx", F.col("id"))


def test_flags_and_scaling(g1):
    st = feat.fitted_stats(g1, ["x"])["x"]
    assert st["mean"] == pytest.approx(2.0) and st["median"] == pytest.approx(1.5)
    assert st["std"] == pytest.approx(2.943920, abs=1e-6)
    got = g1.select(
        "id",
        feat.above("x", st["median"]).alias("med"),
        feat.above("x", st["mean"]).alias("mean"),
        feat.zscore("x", st["mean"], st["std"]).alias("z"),
        feat.mean_range("x", st["mean"], st["min"], st["max"]).alias("s"),
    ).orderBy("id").toPandas()
    assert got.med.tolist() == [0, 1, 0, 0, 1]
    assert got["mean"].tolist() == [0, 0, 0, 0, 1]
    assert np.allclose(got.z.fillna(99).values, [-0.339683, 0, -1.019049, 99, 1.358732], atol=1e-6)
    assert np.allclose(got.s.fillna(99).values, [-0.142857, 0, -0.428571, 99, 0.571429], atol=1e-6)


def test_unfinished_quantile_search_raises(spark, monkeypatch):
    monkeypatch.setattr(stats, "MAX_ROUNDS", 1)
    df = spark.createDataFrame([(float(10**i),) for i in range(9)], "x double")
    with pytest.raises(ArithmeticError, match="x"):
        stats.exact_medians(df, ["x"])


def test_cyclic_batches(spark):
    starts = [batch_bounds(10, 4, k) for k in range(10)]
    assert [s for s, _ in starts] == [0, 4, 8, 3, 7, 2, 6, 1, 5, 0]
    assert [e - s for s, e in starts] == [4, 4, 2, 4, 3, 4, 4, 4, 4, 4]
    served = cyclic_batches(spark, 5, 2, 20).select("row_idx").distinct().toPandas()
    assert 4 not in set(served.row_idx)
    with pytest.raises(ValueError):
        batch_bounds(1, 2, 0)


def test_metrics(spark):
    df = spark.createDataFrame([(0.5, 1), (0.8, 1), (0.2, 0), (0.6, 0)], "p double, y int")
    acc = df.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col("y")).cast("double"))).first()[0]
    assert acc == pytest.approx(0.5)
    z = spark.createDataFrame([(0.0,), (1000.0,), (-1000.0,)], "z double")
    got = [r[0] for r in z.select(sigmoid_logloss(F.col("z"), F.lit(1.0))).collect()]
    assert np.allclose(got, [0.693147, 0.0, 1000.0], atol=1e-6)
    u = spark.createDataFrame([([0.0] * 10, 3)], "z array<double>, y int")
    assert u.select(softmax_xent(F.col("z"), F.col("y"))).first()[0] == pytest.approx(math.log(10))
    from tabularis.functions.losses import double_softmax_xent

    perfect = [1000.0 if i == 2 else 0.0 for i in range(10)]
    p = spark.createDataFrame([(perfect, 2)], "z array<double>, y int")
    assert p.select(double_softmax_xent(F.col("z"), F.col("y"))).first()[0] == pytest.approx(1.461150, abs=1e-6)


def test_arrays_and_images(spark):
    df = spark.createDataFrame([([0.1, 0.45, 0.45],)], "a array<double>")
    assert df.select(A.argmax(F.col("a"))).first()[0] == 1
    img = np.arange(1, 10, dtype=float)[None, :]
    k = np.array([[1, 0, 0], [0, 0, 0], [0, 0, -1]], dtype=float)
    assert conv2d_same(img, 3, 3, k).ravel().tolist() == [-5, -6, 0, -8, -8, 2, 0, 4, 5]
    assert max_pool_2x2(-img, 3, 3).ravel().tolist() == [-1, -3, -7, -9]
    oh = spark.createDataFrame([(3,), (None,), (12,)], "y int").select(A.one_hot(F.col("y"), 10).alias("v")).collect()
    assert oh[0]["v"][3] == 1.0 and sum(oh[0]["v"]) == 1.0 and sum(oh[1]["v"]) == 0 and sum(oh[2]["v"]) == 0


def test_dropout_is_seeded_and_scaled(spark):
    df = spark.range(200).select(F.col("id"), F.array_repeat(F.lit(1.0), 50).alias("x"))
    a = df.select("id", A.dropout(F.col("x"), 0.1, 5, F.col("id")).alias("d")).orderBy("id").toPandas()
    b = df.repartition(7).select("id", A.dropout(F.col("x"), 0.1, 5, F.col("id")).alias("d")).orderBy("id").toPandas()
    va, vb = np.stack(a.d.values), np.stack(b.d.values)
    assert np.array_equal(va, vb)
    assert set(np.unique(va)) <= {0.0, 10.0}
    share = (va > 0).mean()
    assert abs(share - 0.1) < 4 * math.sqrt(0.09 / va.size)


def test_gradient_step(spark):
    df = spark.createDataFrame([(1.0, 1.0), (3.0, 0.0)], "x double, y double")
    mean = LogisticProbe(["x"], "y").train(df, SGD(0.1), 1)[0]
    assert mean.loss == pytest.approx(0.693147, abs=1e-6) and mean.theta[0] == pytest.approx(-0.05)
    assert mean.theta[1] == pytest.approx(0.0)
    summed = LogisticProbe(["x"], "y", reduction="sum").train(df, SGD(0.1), 1)[0]
    assert summed.loss == pytest.approx(1.386294, abs=1e-6) and summed.theta[0] == pytest.approx(-0.1)


def test_boosting_known_case(spark):
    rows = [(i, float(i >= 5), [float(i)]) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "id int, label double, features array<double>")
    model = BoostedTrees(rounds=2, depth=2, objective="logistic", layout="dense")
    trees = model.fit(df)
    first = trees[0]
    assert first.splits[0][0] == 0 and first.splits[0][1] == pytest.approx(4.5)
    assert first.leaves[1] == pytest.approx(-1.0) and first.leaves[2] == pytest.approx(1.0)
    assert trees[1].leaves == {0: pytest.approx(0.0, abs=1e-12)}
    probs = df.select("id", model.predict(trees).alias("p")).orderBy("id").toPandas().p.values
    assert np.allclose(probs, [0.268941] * 4 + [0.731059] * 4, atol=1e-6)
    assert route(first, dense_value) is not None


@pytest.mark.parametrize("n", [1, 2, 7, 400])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(size=n) * 10, 1)
    vals[: n // 3] = 0.0
    df = spark.createDataFrame(pd.DataFrame({"k": ["a"] * n, "v": vals}))
    got = stats.exact_quantiles(df, "k", "v", probs=(0.25, 0.5, 0.75)).first()
    assert got["q1"] == pytest.approx(float(np.median(vals)))
    assert got["q0"] == pytest.approx(float(np.quantile(vals, 0.25)))
    assert got["q2"] == pytest.approx(float(np.quantile(vals, 0.75)))


def test_weighted_quantile(spark):
    df = spark.createDataFrame([("a", 0.0, 5.0), ("a", 3.0, 1.0), ("a", 9.0, 1.0)], "k string, v double, w double")
    assert stats.exact_quantiles(df, "k", "v", weight="w").first()["q0"] == 0.0


def test_extended_features_keep_the_distinct_rows(spark, odd):
    from tabularis.plans.policy import extended_features

    plan = extended_features(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
