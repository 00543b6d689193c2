"""Comparing columns, running sums, update rules and fixed models, with answers worked out by hand."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabularis.functions import arrays, losses
from tabularis.models.boosting import BoostedTrees
from tabularis.models.optim import make_optimizer
from tabularis.operators import metrics, stats


@pytest.mark.parametrize(
    "name,args,want",
    [
        ("sgd", {}, [-0.1, -0.2]),
        ("momentum", {"momentum": 0.9}, [-0.1, -0.29]),
        ("nesterov", {"momentum": 0.9, "decay": 0.0}, [-0.19, -0.461]),
        ("adagrad", {}, [-0.1, -0.170711]),
        ("rmsprop", {"rho": 0.9}, [-0.316228, -0.545644]),
        ("adam", {}, [-0.1, -0.2]),
    ],
)
def test_two_updates_with_a_gradient_of_one(name, args, want):
    rule, theta, got = make_optimizer(name, rate=0.1, **args), np.zeros(1), []
    for _ in want:
        theta = rule.step(theta, np.ones(1))
        got.append(theta[0])
    assert got == pytest.approx(want, abs=1e-6)


def test_running_sums_cross_value_ranges(spark):
    rows = [(k, float(v), v) for k in "ab" for v in range(1, 51)] + [("c", 1.0, 7)]
    df = spark.createDataFrame(rows, "k string, v double, n bigint")
    got = stats.running_sums(df, ["k"], ["v"], ["n"]).toPandas().sort_values(["k", "v"])
    a = got[got.k == "a"]
    assert a.upto_n.tolist() == np.cumsum(range(1, 51)).tolist() and set(a.all_n) == {1275}
    assert a.next.tolist()[:-1] == [float(v) for v in range(2, 51)] and np.isnan(a.next.iloc[-1])
    assert got[got.k == "c"].upto_n.tolist() == [7]


def test_auc_counts_ties_half_and_skips_missing_cells(spark):
    rows = [(1, 3.0, None, 5), (1, 1.0, None, 5), (0, 1.0, 2.0, 5), (0, 0.0, float("nan"), 5)]
    df = spark.createDataFrame(rows, "y int, a double, b double, c int")
    got = {r["column"]: (r["claims"], r["others"], r["auc"]) for r in metrics.single_column_auc(df, ["a", "b", "c"], "y").collect()}
    assert got == {"a": (2, 2, 0.875), "b": (0, 1, None), "c": (2, 2, 0.5)}


def test_calibration_by_tenths(spark):
    df = spark.createDataFrame([(i, i / 20, int(i > 10)) for i in range(1, 20)], "id bigint, p double, y int")
    got = metrics.calibration(df, "p", "y", "id").toPandas().set_index("decile").sort_index()
    assert got.loc[0, "rows"] == 19 and got["rows"].sum() == 38 and got.loc[0, "accuracy"] == 1.0
    assert got["mean_probability"].iloc[1:].is_monotonic_increasing
    assert got.loc[1, "log_loss"] == pytest.approx(-np.log(0.95))


def test_split_gain_and_missing_rows_on_ties(spark):
    rows = [(float(i > 4), [0], [float(i)]) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>")
    model = BoostedTrees(rounds=2, depth=2, objective="logistic", layout="sparse")
    trees = model.fit(df)
    assert trees[0].gains == {0: pytest.approx(2.0)} and not trees[1].gains
    lacking = spark.createDataFrame([([], [])], "indices array<int>, values array<double>")
    assert lacking.select(model.predict(trees)).first()[0] == pytest.approx(0.268941, abs=1e-6)


def field_rows(spark, n=60, top=4):
    """Labels that depend on two categories, one of them with very large index numbers."""
    rng = np.random.default_rng(2)
    rows = [(i, float(a + 2 * b), [(0, a, 1.0), (1, 2_000_000_000 + b, 1.0)]) for i, (a, b) in enumerate(rng.integers(0, top, (n, 2)).tolist())]
    return spark.createDataFrame(rows, "line_no bigint, label double, tokens array<struct<field:int,index:int,value:double>>")


def test_scores_are_computed_once_a_row(spark):
    draws = F.array(F.rand(1) * 9, F.rand(2) * 9, F.rand(3) * 9)  # computed again, they would be other numbers
    row = spark.range(1).select(
        arrays.softmax(draws).alias("shares"), losses.softmax_xent(F.array(F.rand(4)), F.lit(0)).alias("loss")
    ).first()
    assert sum(row["shares"]) == pytest.approx(1) and row["loss"] == 0
