"""Network gradients, resumable training and checkpoints."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabularis.models import network
from tabularis.models.network import Blocks, DenseNetwork, NetworkTrainer, TrainConfig, _unpacked, as_binary_features, packed_rows
from tabularis.models.optim import SGD, Adam
from tabularis.models.probe import LogisticProbe
from tabularis.operators.sampling import batch_bounds
from tabularis.sources.checkpoints import CheckpointStore


@pytest.mark.parametrize("hidden,output", [("relu", "sigmoid"), ("sigmoid", "softmax"), ("relu", "linear")])
def test_gradient_matches_finite_differences(hidden, output):
    rng = np.random.default_rng(0)
    net = DenseNetwork([4, 5, 3, 3 if output == "softmax" else 1], hidden=hidden, output=output)
    theta = net.init(1) + rng.normal(0, 0.1, net.n_params())
    x = rng.normal(size=(6, 4))
    y = rng.integers(0, 3 if output == "softmax" else 2, 6).astype(float)
    _, g, _ = net.loss_grad(theta, x, y)
    eps = 1e-6
    for i in rng.choice(theta.size, 15, replace=False):
        t1, t2 = theta.copy(), theta.copy()
        t1[i] += eps
        t2[i] -= eps
        num = (net.loss_grad(t1, x, y)[0] - net.loss_grad(t2, x, y)[0]) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-6)


def test_double_softmax_gradient():
    rng = np.random.default_rng(3)
    net = DenseNetwork([4, 3], output="softmax", double_softmax=True)
    theta = rng.normal(size=net.n_params())
    x, y = rng.normal(size=(5, 4)), rng.integers(0, 3, 5).astype(float)
    _, g, _ = net.loss_grad(theta, x, y)
    for i in range(theta.size):
        t1, t2 = theta.copy(), theta.copy()
        t1[i] += 1e-6
        t2[i] -= 1e-6
        assert g[i] == pytest.approx((net.loss_grad(t1, x, y)[0] - net.loss_grad(t2, x, y)[0]) / 2e-6, rel=1e-4, abs=1e-7)


def _rows(spark, n=300):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] - x[:, 1] > 0).astype(float)
    data = [(i, i * 7 + 1, float(y[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(data, "pos bigint, key bigint, label double, features array<double>")


def test_resumed_steps_equal_uninterrupted(spark):
    rows = _rows(spark)
    net = DenseNetwork([3, 4, 1], hidden="relu", output="sigmoid", keep=[0.8])
    cfg = TrainConfig(optimizer="adam", rate=0.05, batch=64, seed=9)
    theta0 = net.init(2)
    _, full = NetworkTrainer(net, cfg).train_steps(rows, 300, 12, theta0)
    store = CheckpointStore(spark, tempfile.mkdtemp(prefix="run-"))
    NetworkTrainer(net, cfg).train_steps(rows, 300, 12, theta0, store=store, save_every=3, resume=True, stop_after=7)
    # a partly written checkpoint for a later step must be ignored
    spark.createDataFrame([("__meta__|clock", [11.0, 5.0, 11.0])], "name string, values array<double>") \
        .write.parquet(store.path(11))
    _, resumed = NetworkTrainer(net, cfg).train_steps(rows, 300, 12, theta0, store=store, save_every=3, resume=True)
    assert [k for k, _, _ in resumed] == list(range(12))
    assert np.allclose([l for _, l, _ in resumed], [l for _, l, _ in full], rtol=1e-9, atol=0)


def test_local_training_learns(spark):
    rows = _rows(spark, 400)
    net = DenseNetwork([3, 8, 1], hidden="relu", output="sigmoid")
    seen = []
    NetworkTrainer(net, TrainConfig(optimizer="adam", rate=0.05, batch=32)).train_local(
        rows, net.init(4), 6, rows_per_shard=200, on_epoch=lambda e, s, th: seen.append(s["loss"] / s["rows"]))
    assert len(seen) == 6 and seen[-1] < seen[0] and seen[-1] < 0.5


@pytest.mark.parametrize("direct", [True, False])
def test_epochs_sum_the_gradient_of_all_rows(spark, monkeypatch, direct):
    from tabularis.models import network

    if not direct:  # large networks: sums are made on the executors
        monkeypatch.setattr(network, "DIRECT_REDUCE", 0)
    x = np.array([[1.0, 2.0], [0.0, -1.0], [3.0, 0.5], [2.0, 2.0]])
    y = np.array([1.0, 0.0, 2.0, 5.0])
    rows = spark.createDataFrame([(i, i, float(y[i]), x[i].tolist()) for i in range(4)],
                                 "pos bigint, key bigint, label double, features array<double>")
    w, seen, expected = np.zeros(3), [], []  # two weights and the bias of a linear model
    trainer = NetworkTrainer(DenseNetwork([2, 1], output="linear"), TrainConfig(rate=0.05))
    theta = trainer.train_epochs(rows, w, 3, rows_per_task=2, on_epoch=lambda e, s, th: seen.append((e, s["sq"], s["ab"])))
    with_bias = np.column_stack([x, np.ones(4)])
    for e in (1, 2, 3):
        w = w - 0.05 * 2 * with_bias.T @ (with_bias @ w - y) / 4
        expected.append((e, ((with_bias @ w - y) ** 2).sum(), np.abs(with_bias @ w - y).sum()))
    assert np.allclose(theta, w) and np.allclose(seen, expected)


def test_optimiser_state_lasts_over_local_epochs(spark):
    """Adam's moments carry over: two epochs of one batch equal two updates of one optimiser."""
    rows = spark.createDataFrame([(0, 0, 4.0, [1.0])], "pos bigint, key bigint, label double, features array<double>")
    trainer = NetworkTrainer(DenseNetwork([1, 1], output="linear"), TrainConfig(optimizer="adam", rate=0.1, batch=5))
    theta = trainer.train_local(rows, np.zeros(2), 2, rows_per_shard=10)
    w, m, v = 0.0, 0.0, 0.0  # weight and bias have the same gradient
    for t in (1, 2):
        g = 2 * (2 * w - 4)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    assert np.allclose(theta, w, rtol=1e-6)


def test_probe_resume_and_checkpoints(spark):
    df = spark.createDataFrame([(float(i % 7), float(i % 2)) for i in range(50)], "x double, y double")
    probe = LogisticProbe(["x"], "y")
    full = probe.train(df, SGD(0.1), 6)
    store = CheckpointStore(spark, tempfile.mkdtemp(prefix="run-"))
    probe.train(df, Adam(0.1), 6, store=store, save_every=2, stop_after=2)
    assert store.complete_steps() == [2]
    store2 = CheckpointStore(spark, tempfile.mkdtemp(prefix="run-"))
    probe.train(df, SGD(0.1), 6, store=store2, save_every=1, stop_after=2)
    rest = probe.train(df, SGD(0.1), 6, store=store2, save_every=1, resume=True)
    assert [r.step for r in rest] == [3, 4, 5]
    assert np.allclose(rest[-1].theta, full[-1].theta, rtol=1e-12)


def test_states_of_many_shards_are_summed_on_the_executors(spark, monkeypatch):
    """What an epoch sends to the driver must not grow with the shards."""
    from tabularis.models import network

    monkeypatch.setattr(network, "collect_partials", lambda *args: pytest.fail("every shard's vector came to the driver"))
    part = spark.createDataFrame([(i, 1, 0.0, 0.0, 0.0, 0.0, np.full(240_000, float(i)).tobytes()) for i in range(16)], network.PARTIAL)
    stats, total = network.sum_partials(part, 240_000, 16)
    assert stats["rows"] == 16 and (total == 120).all()


def test_resume_skips_a_truncated_checkpoint(spark, tmp_path):
    from tabularis.sources.checkpoints import CheckpointStore

    store = CheckpointStore(spark, str(tmp_path / "model"))
    assert store.latest() is None
    for step in (10, 20):
        store.save(step, {"theta": np.full(500, float(step))}, {"clock": step})
    part = next((tmp_path / "model" / "step=000000020").glob("part-*.parquet"))
    part.write_bytes(part.read_bytes()[: part.stat().st_size // 2])
    for crc in part.parent.glob(".*.crc"):
        crc.write_bytes(b"")
    step, arrays, meta = store.latest()
    assert (step, arrays["theta"][0], meta["clock"]) == (10, 10.0, 10.0)


def test_steps_run_on_the_blocks_of_their_batch(spark):
    """Every step's loss equals a plain loop over the cyclic batches; a job touches no other block."""
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(50, 3)), rng.integers(0, 2, 50)
    rows = spark.createDataFrame([(i, i, float(y[i]), x[i].tolist()) for i in range(50)], "pos bigint, key bigint, label double, features array<double>")
    net = DenseNetwork([3, 4, 1])
    trainer = NetworkTrainer(net, TrainConfig(batch=12, rate=0.1))
    theta, history = trainer.train_steps(rows.repartition(3), 50, 9, net.init(1))
    own = net.init(1)
    for k, mean, total in history:
        lo, hi = batch_bounds(50, 12, k)
        loss, grad, n = net.loss_grad(own, x[lo:hi], y[lo:hi].astype(float))
        assert n == hi - lo and np.isclose(total, loss) and np.isclose(mean, loss / n)
        own = own - 0.1 * grad / n
    assert np.allclose(theta, own)
    blocks = Blocks(as_binary_features(rows), 50, 3)
    assert blocks.each(own, lambda _, part: tuple(part.pos.tolist()), 5, 10) == [(3, 4, 5), (6, 7, 8), (9, 10, 11)]
    blocks.release()


def test_steps_keep_no_rows_after_their_last_batch(spark, monkeypatch):
    kept = []

    class Counted(Blocks):
        def __init__(self, rows, *args):
            kept.append(rows.count())
            super().__init__(rows, *args)

    monkeypatch.setattr(network, "Blocks", Counted)
    net = DenseNetwork([3, 1], output="sigmoid")
    trainer = NetworkTrainer(net, TrainConfig(batch=20))
    for steps in (3, 16):  # the second run goes through all rows and on from the first ones
        _, history = trainer.train_steps(_rows(spark), 300, steps, net.init(1))
        assert len(history) == steps
    assert kept == [60, 300]


def test_network_adds_the_indicators_of_short_rows():
    net = DenseNetwork([5, 3, 1], levels=(np.array([0, 0, 1]), np.array([-1.0, 2.0, np.nan])))
    short = np.array([[2.0, 7.0], [np.nan, np.nan], [-1.0, 0.0]])
    full = np.array([[2.0, 7.0, 0, 1, 0], [-1.0, -1.0, 0, 0, 0], [-1.0, 0.0, 1, 0, 0]])
    theta = net.init(3)
    assert np.array_equal(net.predict(theta, short), net.predict(theta, full))


def test_blocks_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(5_000).selectExpr("id AS pos", "id AS key", "1D AS label", "array(double(id), 0D) AS features").repartition(3)
    blocks = Blocks(rows, 5_000, 700)
    found = blocks.each(np.zeros(1), lambda _, part: (part.pos.tolist(), part.x[:, 0].tolist()))
    assert [p for pos, _ in found for p in pos] == [x for _, xs in found for x in xs] == list(range(5_000)) and len(found) == 8
    blocks.release()


def test_packed_rows_keep_their_values(spark):
    df = spark.createDataFrame([(4, 9, 1.0, [0.5, -0.0]), (2, 7, None, [float("nan"), 3.0])],
                               "pos bigint, key bigint, label double, features array<double>").coalesce(1)
    [rows] = _unpacked(packed_rows(df).toArrow().to_batches())
    assert rows.pos.tolist() == [4, 2] and rows.key.tolist() == [9, 7] and np.isnan(rows.y[1])
    assert np.array_equal(rows.x, [[0.5, 0.0], [np.nan, 3.0]], equal_nan=True)
