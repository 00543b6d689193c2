"""Dense feed-forward networks, scored and trained as Spark jobs.

The network's parameters are one flat float64 vector held by the driver.  Rows
stay on the executors: every job ships the vector to the tasks, each task turns
its Arrow batches into NumPy matrices and returns one small partial result
(loss and gradient sums, or locally trained parameters weighted by row count),
and only those partials reach the driver, in a fixed order so that a run is
reproducible to the last bit.

Three training modes:

* ``steps``: one job per update over a batch of rows chosen by position (the
  cyclic cursor or the full table).  Exact, resumable from checkpoints.  The rows
  lie in cached blocks of a quarter of a batch, and a job runs on the blocks that
  hold its batch only, so a step's time does not depend on the table.
* ``epochs``: one job and one update per epoch, with the gradient of all rows.
* ``local``: one job per epoch.  Each shard (rows hashed by key, sorted by
  position) runs mini-batches on its own copy of the parameters and optimiser
  state; the copies are averaged weighted by shard row counts.  Far fewer jobs
  for long runs; results depend only on the rows per shard and the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabularis.functions.batches import map_matrix, matrix_from_list
from tabularis.models.optim import Optimizer, make_optimizer
from tabularis.sources.checkpoints import CheckpointStore

_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser over uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hashed_uniform(seed: int, step: int, layer: int, keys: np.ndarray, width: int) -> np.ndarray:
    """``(rows, width)`` numbers in [0, 1) determined by seed, step, layer, row key and unit."""
    k = np.asarray(keys).astype(np.int64).view(np.uint64)[:, None]
    units = np.arange(width, dtype=np.uint64)[None, :]
    head = _mix(np.array([seed & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64) ^ _mix(np.array([(step << 8) | layer], dtype=np.uint64)))
    h = _mix(head ^ _mix(k ^ _mix(units)))
    return (h >> np.uint64(11)).astype(np.float64) / float(2**53)


@dataclass
class DenseNetwork:
    """Layer sizes, hidden activation (``relu`` or ``sigmoid``) and output kind:
    ``sigmoid`` (binary log loss), ``softmax`` (multiclass cross-entropy on a
    0-based class label) or ``linear`` (squared error)."""

    sizes: list[int]
    hidden: str = "relu"
    output: str = "sigmoid"
    keep: list[float] = field(default_factory=list)  # keep probability per hidden layer while training
    double_softmax: bool = False  # softmax output: use the probabilities as logits inside the loss
    shift: np.ndarray | None = None  # fitted input standardisation: (x - shift) / scale
    scale: np.ndarray | None = None
    # Input positions and values whose 0/1 indicators follow the inputs.  Rows may leave the indicators out, with NaN for
    # a missing input: the network adds them where it reads the rows, and puts ``missing`` for NaN.
    levels: tuple[np.ndarray, np.ndarray] | None = None
    missing: float = -1.0

    def __post_init__(self):
        if self.hidden not in ("relu", "sigmoid"):
            raise ValueError("hidden activation is relu or sigmoid")
        if self.output not in ("sigmoid", "softmax", "linear"):
            raise ValueError("output is sigmoid, softmax or linear")
        if not self.keep:
            self.keep = [1.0] * (len(self.sizes) - 2)

    # ----------------------------------------------------------- layout
    def shapes(self) -> list[tuple[int, ...]]:
        out = []
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            out += [(a, b), (b,)]
        return out

    def n_params(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes()))

    def unpack(self, theta: np.ndarray) -> list[np.ndarray]:
        out, i = [], 0
        for s in self.shapes():
            n = int(np.prod(s))
            out.append(theta[i : i + n].reshape(s))
            i += n
        return out

    @staticmethod
    def pack(arrays: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.ravel(a) for a in arrays])

    def init(self, seed: int, scheme: str = "glorot", std: float = 0.1, hidden_bias: float = 0.0,
             output_bias: float = 0.0) -> np.ndarray:
        """Initial parameters: ``glorot`` uniform, ``normal`` (truncated at 2 std) or ``zeros``."""
        rng = np.random.default_rng(seed)
        arrays = []
        layers = len(self.sizes) - 1
        for li, (a, b) in enumerate(zip(self.sizes[:-1], self.sizes[1:])):
            if scheme == "zeros":
                w = np.zeros((a, b))
            elif scheme == "normal":
                w = rng.normal(0.0, std, (a, b))
                bad = np.abs(w) > 2 * std
                while bad.any():
                    w[bad] = rng.normal(0.0, std, bad.sum())
                    bad = np.abs(w) > 2 * std
            else:
                limit = np.sqrt(6.0 / (a + b))
                w = rng.uniform(-limit, limit, (a, b))
            bias = output_bias if li == layers - 1 else hidden_bias
            arrays += [w, np.full(b, float(bias))]
        return self.pack(arrays)

    # ---------------------------------------------------------- forward
    def _act(self, z):
        if self.hidden == "relu":
            return np.maximum(z, 0.0)
        return 1.0 / (1.0 + np.exp(-z))

    def standardise(self, x: np.ndarray) -> np.ndarray:
        if self.levels is not None and x.shape[1] < self.sizes[0]:
            at, values = self.levels
            x = np.hstack([np.where(np.isnan(x), self.missing, x), x[:, at] == values])
        if self.shift is None:
            return x
        return (x - self.shift) / self.scale

    def logits(self, theta: np.ndarray, x: np.ndarray, masks=None):
        params = self.unpack(theta)
        x = self.standardise(x)
        acts = [x]
        h = x
        n_layers = len(self.sizes) - 1
        for li in range(n_layers):
            w, b = params[2 * li], params[2 * li + 1]
            z = h @ w + b
            if li < n_layers - 1:
                h = self._act(z)
                if masks is not None and masks[li] is not None:
                    h = h * masks[li]
                acts.append(h)
            else:
                return z, acts
        raise AssertionError

    def predict(self, theta: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self.outputs(self.logits(theta, x)[0])

    def outputs(self, z: np.ndarray) -> np.ndarray:
        """The output activation of the last layer's sums ``z``."""
        if self.output == "sigmoid":
            return 1.0 / (1.0 + np.exp(-z[:, 0]))
        if self.output == "softmax":
            e = np.exp(z - z.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)
        return z[:, 0] if z.shape[1] == 1 else z

    # --------------------------------------------------------- backward
    def masks(self, keys: np.ndarray, seed: int, step: int):
        out = []
        for li, keep in enumerate(self.keep):
            if keep >= 1.0:
                out.append(None)
                continue
            u = hashed_uniform(seed, step, li, keys, self.sizes[li + 1])
            out.append((u < keep).astype(np.float64) / keep)
        return out

    def row_losses(self, z: np.ndarray, y: np.ndarray):
        """Per row: the loss, its derivative by ``z``, and whether the label is usable."""
        if self.output == "sigmoid":
            zz = z[:, 0]
            loss = np.maximum(zz, 0) - zz * y + np.log1p(np.exp(-np.abs(zz)))
            dz = (1.0 / (1.0 + np.exp(-zz)) - y)[:, None]
            used = np.ones(len(y), dtype=bool)
        elif self.output == "softmax":
            k = z.shape[1]
            lab = np.nan_to_num(y, nan=-1).astype(np.int64)
            used = (lab >= 0) & (lab < k)
            m = z.max(axis=1, keepdims=True)
            e = np.exp(z - m)
            s = e.sum(axis=1, keepdims=True)
            p = e / s
            safe = np.where(used, lab, 0)
            rows = np.arange(len(lab))
            if self.double_softmax:
                # loss = lse(p) - p[label] with p = softmax(z); chain through the softmax Jacobian
                q = np.exp(p - p.max(axis=1, keepdims=True))
                qs = q.sum(axis=1, keepdims=True)
                loss = np.log(qs[:, 0]) + p.max(axis=1) - p[rows, safe]
                g = q / qs
                g[rows, safe] -= 1.0
                dz = p * (g - (p * g).sum(axis=1, keepdims=True))
            else:
                loss = (np.log(s[:, 0]) + m[:, 0]) - z[rows, safe]
                dz = p.copy()
                dz[rows, safe] -= 1.0
            loss = np.where(used, loss, 0.0)
            dz[~used] = 0.0
        else:
            err = z[:, 0] - y
            loss = err * err
            dz = (2.0 * err)[:, None]
            used = np.ones(len(y), dtype=bool)
        return loss, dz, used

    def loss_grad(self, theta: np.ndarray, x: np.ndarray, y: np.ndarray, masks=None):
        """Summed loss, summed gradient and the number of rows used."""
        z, acts = self.logits(theta, x, masks)
        loss, dz, used = self.row_losses(z, y)
        return float(loss.sum()), self._gradient(theta, acts, dz, masks), int(used.sum())

    def _gradient(self, theta: np.ndarray, acts: list[np.ndarray], dz: np.ndarray, masks) -> np.ndarray:
        params = self.unpack(theta)
        grads = [None] * len(params)
        n_layers = len(self.sizes) - 1
        delta = dz
        for li in reversed(range(n_layers)):
            h = acts[li]
            grads[2 * li] = h.T @ delta
            grads[2 * li + 1] = delta.sum(axis=0)
            if li > 0:
                back = delta @ params[2 * li].T
                a = acts[li]
                if masks is not None and masks[li - 1] is not None:
                    # acts hold the masked activation; recover the unmasked derivative
                    mk = masks[li - 1]
                    raw = np.divide(a, mk, out=np.zeros_like(a), where=mk != 0)
                    d = (raw > 0).astype(np.float64) if self.hidden == "relu" else raw * (1 - raw)
                    delta = back * d * mk
                else:
                    d = a > 0 if self.hidden == "relu" else a * (1 - a)
                    delta = back * d
        return self.pack(grads)

    def measured_gradient(self, theta: np.ndarray, x: np.ndarray, y: np.ndarray):
        """One pass without dropout: the sums of ``measures`` and the summed gradient."""
        z, acts = self.logits(theta, x)
        return self.measures(z, y), self._gradient(theta, acts, self.row_losses(z, y)[1].astype(theta.dtype), None)

    def measures(self, z: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Summed loss, squared error, absolute error and correct count of the last layer's sums ``z``."""
        loss, out = self.row_losses(z, y)[0].sum(), self.outputs(z)
        if self.output == "softmax":
            return np.array([loss, 0.0, 0.0, (np.argmax(out, axis=1) == np.nan_to_num(y, nan=-1)).sum()])
        err = out - y
        hit = ((out > 0.5) == y).sum() if self.output == "sigmoid" else 0
        return np.array([loss, (err * err).sum(), np.abs(err).sum(), hit])

    # ------------------------------------------------------------ Spark
    def score(self, df: DataFrame, theta: np.ndarray, keep: Sequence[str], inputs, out: str = "prediction",
              label: str | None = None, fill: float | None = None) -> DataFrame:
        """Add the network output to every row (no dropout).  ``sigmoid`` and
        ``linear`` outputs give a double column ``out``; ``softmax`` gives an
        ``array<double>`` of probabilities, plus ``label`` (argmax, lowest on ties)."""
        payload = _ship(df.sparkSession, theta)
        net = self

        def run(x):
            th = payload.value if hasattr(payload, "value") else payload
            if fill is not None:
                x = np.where(np.isnan(x), fill, x)
            p = net.predict(th, x)
            res = {out: p}
            if label:
                res[label] = np.argmax(p, axis=1).astype(np.int32)
            return res

        fields = [T.StructField(out, T.ArrayType(T.DoubleType()) if self.output == "softmax" else T.DoubleType())]
        if label:
            fields.append(T.StructField(label, T.IntegerType()))
        return map_matrix(df, keep, inputs, run, fields)


# Parameters larger than this many doubles travel as a broadcast variable
# instead of inside the task closure.
BROADCAST_PARAMS = 200_000


def _ship(spark: SparkSession, theta: np.ndarray):
    from tabularis.session import ship_package

    ship_package(spark)
    if theta.size > BROADCAST_PARAMS:
        return spark.sparkContext.broadcast(theta)
    return theta


def _release(payload) -> None:
    """Remove shipped parameters from driver and executors once their job has ended."""
    if hasattr(payload, "destroy"):
        payload.destroy()


# ------------------------------------------------------------------ training


@dataclass
class TrainConfig:
    optimizer: str = "sgd"
    rate: float = 0.01
    optimizer_args: dict = field(default_factory=dict)
    reduction: str = "mean"  # mean or sum of the row losses
    seed: int = 7
    batch: int = 1000
    l2: float = 0.0
    dtype: str = "float64"  # numbers that epoch mode computes gradients with and moves; sums and updates are float64


PARTIAL = T.StructType(
    [
        T.StructField("first", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("sq", T.DoubleType()),
        T.StructField("ab", T.DoubleType()),
        T.StructField("hit", T.DoubleType()),
        T.StructField("vec", T.BinaryType()),
    ]
)


def _features_of(batch: pa.RecordBatch, features: str) -> np.ndarray:
    """The feature matrix of a batch: raw float64 bytes per row, or an ``array<double>``."""
    col = batch.column(features)
    if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type):
        if len(col) == 0:
            return np.zeros((0, 0))
        return np.frombuffer(b"".join(col.to_pylist()), dtype=np.float64).reshape(len(col), -1)
    return matrix_from_list(col)


def as_binary_features(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an ``array<double>`` feature column by raw float64 bytes per row.

    Loops that ship the same rows to Python many times convert once: moving a
    binary cell into an Arrow batch is a copy, moving an array is per element."""
    from tabularis.session import ship_package

    ship_package(df.sparkSession)
    fields = [T.StructField(f.name, T.BinaryType()) if f.name == features else f for f in df.schema.fields]
    names = [f.name for f in df.schema.fields]

    def run(batches):
        for b in batches:
            m = np.ascontiguousarray(matrix_from_list(b.column(features)), dtype=np.float64)
            cells = pa.array([row.tobytes() for row in m], pa.binary()) if len(m) else pa.array([], pa.binary())
            arrays = [cells if n == features else b.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, T.StructType(fields))


def partial_batch(first, rows, loss, sq, ab, hit, vec) -> pa.RecordBatch:
    """One partial result; the vector travels as raw bytes."""
    return pa.RecordBatch.from_arrays(
        [pa.array([first], pa.int64()), pa.array([rows], pa.int64()), pa.array([loss]), pa.array([sq]),
         pa.array([ab]), pa.array([hit]), pa.array([vec.tobytes()], pa.binary())],
        names=[f.name for f in PARTIAL.fields],
    )


def collect_partials(part: DataFrame, dtype: str = "float64") -> list[dict]:
    """Partial results as dicts ordered by ``first``, vectors decoded to NumPy."""
    table = part.toArrow()
    cols = {n: table.column(n).to_pylist() for n in table.column_names if n != "vec"}
    vecs = [np.frombuffer(v.as_buffer(), dtype) for v in table.column("vec")]
    rows = [{**{n: cols[n][i] for n in cols}, "vec": vecs[i]} for i in range(table.num_rows)]
    return sorted(rows, key=lambda r: r["first"])


BLOCK_ROWS = 50_000
PIECE_ROWS = 2_000  # of a batch, cut into blocks together
TASKS_A_BATCH = 4


class Rows(NamedTuple):
    """Training rows as arrays, ordered by position."""

    pos: np.ndarray
    key: np.ndarray
    y: np.ndarray
    x: np.ndarray


def _rows_of(batch: pa.RecordBatch, dtype: str = "float64") -> Rows:
    """The batch's rows in their order."""
    pos, key = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pos", "key"))
    y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
    return Rows(pos, key, y, _features_of(batch, "features").astype(dtype, copy=False))


def packed_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as one compressed cell for each Arrow batch; partitions stay as they are.

    Features repeat a few values, so the cells take a small part of the rows' size, in every pass over them."""
    from tabularis.session import ship_package

    ship_package(df.sparkSession)

    def run(batches):
        for b in batches:
            if b.num_rows:
                rows = _rows_of(b)
                cells = np.vstack([rows.pos, rows.key, rows.y.view(np.int64), np.ascontiguousarray(rows.x.T).view(np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()) for n in cells.shape] + [pa.array([pa.compress(cells, "lz4", asbytes=True)], pa.binary())],
                                                 names=["columns", "rows", "cells"])

    return df.select("pos", "key", "label", "features").mapInArrow(run, "columns bigint, rows bigint, cells binary")


def _unpacked(batches) -> Iterator[Rows]:
    """The rows of each cell of ``packed_rows``."""
    for b in batches:
        for columns, n, cell in zip(*(c.to_pylist() for c in b.columns)):
            cells = np.frombuffer(pa.decompress(cell, columns * n * 8, "lz4"), np.int64).reshape(columns, n)
            yield Rows(cells[0], cells[1], cells[2].view(np.float64), np.ascontiguousarray(cells[3:].view(np.float64).T))


class Blocks:
    """Training rows in cached blocks: partition i holds the positions from ``i * size`` to below ``(i + 1) * size``.

    Jobs that follow each other thousands of times need no query plan this way, and none runs on partitions without
    rows for it.  The blocks depend on positions only, so sums are equal in every run, and a lost block is made anew.
    """

    def __init__(self, rows: DataFrame, n_rows: int, size: int, dtype: str = "float64"):
        from tabularis.session import ship_package

        self.size, self.n_rows = size, n_rows

        def cut(batches):
            for b in batches:
                for at in range(0, b.num_rows, PIECE_ROWS):
                    rows = _rows_of(b.slice(at, PIECE_ROWS), dtype)
                    order = np.argsort(rows.pos, kind="stable")
                    starts = np.flatnonzero(np.diff(rows.pos[order] // size)) + 1
                    pieces = [Rows(*[c[some] for c in rows]) for some in np.split(order, starts)]
                    blocks = pa.array([int(p.pos[0] // size) for p in pieces], pa.int64())
                    yield pa.RecordBatch.from_arrays([blocks, *[pa.array([c.tobytes() for c in cs], pa.binary()) for cs in zip(*pieces)]],
                                                     names=["block", *Rows._fields])

        def loaded(piece):
            pos = np.frombuffer(piece["pos"], np.int64)
            x = np.frombuffer(piece["x"], dtype).reshape(len(pos), -1)
            return piece["block"], Rows(pos, np.frombuffer(piece["key"], np.int64), np.frombuffer(piece["y"]), x)

        def merge(part):
            found = [rows for _, rows in part]
            if found:
                every = Rows(*map(np.concatenate, zip(*found)))
                yield Rows(*[c[np.argsort(every.pos, kind="stable")] for c in every])

        ship_package(rows.sparkSession)
        schema = "block bigint, pos binary, key binary, y binary, x binary"
        pieces = rows.select("pos", "key", "label", "features").mapInArrow(cut, schema).rdd.map(loaded)
        self.rdd = pieces.partitionBy(max(1, -(-n_rows // size)), int).mapPartitions(merge, preservesPartitioning=True)
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.spark = rows.sparkSession

    def each(self, theta: np.ndarray, run: Callable[[np.ndarray, Rows], tuple], lo: int = 0, hi: int | None = None) -> list[tuple]:
        """``run(theta, rows)`` of each block with positions from ``lo`` to below ``hi``, in order."""
        last = (self.n_rows if hi is None else hi) - 1
        payload = _ship(self.spark, theta)

        def work(part):
            th = payload.value if hasattr(payload, "value") else payload
            return [run(th, rows) for rows in part]

        try:
            return self.spark.sparkContext.runJob(self.rdd, work, list(range(lo // self.size, last // self.size + 1)))
        finally:
            _release(payload)

    def release(self) -> None:
        self.rdd.unpersist()


class NetworkTrainer:
    """Train a ``DenseNetwork`` on a DataFrame ``(pos, key, label, features)``.

    ``pos`` numbers the rows 0..n-1 (batch order), ``key`` seeds dropout masks,
    ``features`` is an ``array<double>`` without NULLs.
    """

    def __init__(self, net: DenseNetwork, config: TrainConfig):
        self.net = net
        self.config = config

    def optimizer(self) -> Optimizer:
        return make_optimizer(self.config.optimizer, rate=self.config.rate, **self.config.optimizer_args)

    # ---------------------------------------------------- step mode
    def batch_gradient(self, blocks: Blocks, theta: np.ndarray, lo: int, hi: int, step: int) -> tuple[float, np.ndarray, int]:
        """Summed loss, summed gradient and number of rows over ``lo <= pos < hi``."""
        net, seed = self.net, self.config.seed

        def run(th, rows: Rows):
            some = (rows.pos >= lo) & (rows.pos < hi)
            return net.loss_grad(th, rows.x[some], rows.y[some], net.masks(rows.key[some], seed, step))

        losses, grads, counts = zip(*blocks.each(theta, run, lo, hi))
        return sum(losses), sum(grads), sum(counts)

    # --------------------------------------------------- epoch mode
    def train_epochs(
        self,
        data: DataFrame,
        theta0: np.ndarray,
        epochs: int,
        rows_per_task: int,
        on_epoch: Callable[[int, dict, np.ndarray], None] | None = None,
    ) -> np.ndarray:
        """One update per epoch with the gradient of all rows and one optimiser state.

        Tasks stream their rows, so their memory does not depend on ``rows_per_task``.  ``on_epoch(e, sums,
        theta)`` is called with the evaluation of the parameters after epoch ``e`` (1-based), which the next
        epoch's pass over the rows gives for free."""
        from tabularis.session import materialize

        if any(k < 1.0 for k in self.net.keep):
            raise ValueError("dropout needs training by steps or local epochs")
        n_rows = data.count()
        tasks = max(1, -(-n_rows // rows_per_task))
        rows = materialize(as_binary_features(data.repartition(tasks, "key").sortWithinPartitions("pos")))
        opt = self.optimizer()
        theta = np.array(theta0, dtype=np.float64)
        # some gradients come straight to the driver, which takes a third of the time; many are summed on the executors first
        blocks = Blocks(rows, n_rows, rows_per_task, self.config.dtype) if tasks * theta.size <= BLOCKS_REDUCE * DIRECT_REDUCE else None
        try:
            for e in range(epochs):
                stats, grad = self._block_pass(blocks, theta) if blocks else self._full_pass(rows, theta, tasks)
                if e > 0 and on_epoch:
                    on_epoch(e, stats, theta)
                if self.config.reduction == "mean":
                    grad /= max(stats["rows"], 1)
                theta = opt.step(theta, grad)
            if on_epoch:
                on_epoch(epochs, self.evaluate(rows, theta), theta)
        finally:
            rows.unpersist()
            if blocks:
                blocks.release()
        return theta

    def _block_pass(self, blocks: Blocks, theta: np.ndarray) -> tuple[dict, np.ndarray]:
        """As ``_full_pass``, over cached blocks."""
        net = self.net
        sums, grads = zip(*blocks.each(theta.astype(self.config.dtype), lambda th, rows: net.measured_gradient(th, rows.x, rows.y)))
        return dict(zip(("loss", "sq", "ab", "hit"), map(float, sum(sums)))) | {"rows": blocks.n_rows}, sum(g.astype(np.float64) for g in grads)

    def _full_pass(self, rows: DataFrame, theta: np.ndarray, tasks: int) -> tuple[dict, np.ndarray]:
        """Evaluation sums and summed gradient over all rows."""
        net, payload = self.net, _ship(rows.sparkSession, theta.astype(self.config.dtype))

        def run(batches):
            th = payload.value if hasattr(payload, "value") else payload
            first, n, sums, grad = None, 0, np.zeros(4), None
            for b in batches:
                if not b.num_rows:
                    continue
                y = b.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
                part, g = net.measured_gradient(th, _features_of(b, "features").astype(th.dtype), y)
                grad = g if grad is None else np.add(grad, g, out=grad)
                sums += part
                n += b.num_rows
                first = b.column("pos")[0].as_py() if first is None else first
            if n:
                yield partial_batch(first, n, *sums, grad)

        try:
            return sum_partials(rows.mapInArrow(run, PARTIAL), theta.size, tasks, self.config.dtype)
        finally:
            _release(payload)

    def train_steps(
        self,
        data: DataFrame,
        n_rows: int,
        steps: int,
        theta0: np.ndarray,
        cyclic: bool = True,
        store: CheckpointStore | None = None,
        save_every: int | None = None,
        resume: bool = False,
        stop_after: int | None = None,
        on_step: Callable[[int, float, np.ndarray], None] | None = None,
    ) -> tuple[np.ndarray, list[tuple[int, float, float]]]:
        """Run updates; step ``k`` uses the cyclic batch ``k`` (or all rows).

        Returns final parameters and ``(step, mean batch loss, summed batch loss)``
        before each update, for every step, including those restored from a
        checkpoint."""
        from tabularis.operators.sampling import batch_bounds

        opt = self.optimizer()
        theta = np.asarray(theta0, dtype=np.float64).copy()
        history: list[tuple[int, float, float]] = []
        start = 0
        if resume and store is not None:
            found = store.latest()
            if found is not None:
                start, arrays, meta = found
                theta = arrays["theta"]
                opt.load(int(meta["clock"]), {k[5:]: v for k, v in arrays.items() if k.startswith("slot_")})
                losses = arrays.get("losses", np.zeros(0))
                sums = arrays.get("loss_sums", np.zeros(len(losses)))
                history = [(i, float(v), float(t)) for i, (v, t) in enumerate(zip(losses, sums))]
        end = steps if stop_after is None else min(steps, max(start, stop_after) + 1)
        bounds = [batch_bounds(n_rows, self.config.batch, k) if cyclic else (0, n_rows) for k in range(start, end)]
        # rows before and after these positions are in no batch
        first, reached = min((lo for lo, _ in bounds), default=0), max((hi for _, hi in bounds), default=0)
        blocks = Blocks(data.where((F.col("pos") >= first) & (F.col("pos") < reached)), reached,
                        -(-self.config.batch // TASKS_A_BATCH) if cyclic else BLOCK_ROWS)
        try:
            for k, (lo, hi) in enumerate(bounds, start):
                loss, grad, n = self.batch_gradient(blocks, theta, lo, hi, k)
                mean_loss = loss / max(n, 1)
                g = grad / max(n, 1) if self.config.reduction == "mean" else grad
                if self.config.l2:
                    g = g + self.config.l2 * self._weight_mask() * theta
                theta = opt.step(theta, g)
                history.append((k, mean_loss, loss))
                if on_step:
                    on_step(k, mean_loss, theta)
                if store is not None and save_every and ((k + 1) % save_every == 0 or k == steps - 1):
                    arrays = {"theta": theta, "losses": np.array([h[1] for h in history]),
                              "loss_sums": np.array([h[2] for h in history])}
                    arrays.update({f"slot_{s}": v for s, v in opt.state().items()})
                    store.save(k + 1, arrays, {"clock": opt.t})
        finally:
            blocks.release()
        return theta, history

    def _weight_mask(self) -> np.ndarray:
        parts = []
        for s in self.net.shapes():
            parts.append(np.ones(int(np.prod(s))) if len(s) == 2 else np.zeros(int(np.prod(s))))
        return np.concatenate(parts)

    # --------------------------------------------------- local mode
    def local_epoch(self, shards: DataFrame, state: np.ndarray, epoch: int, n_shards: int) -> tuple[dict, np.ndarray]:
        """Evaluate the parameters on every row, then run one epoch of local mini-batches per shard.

        ``state`` holds parameters and optimiser state (``Optimizer.packed``).  Returns the evaluation sums and
        the average of the shards' states."""
        net, cfg, trainer = self.net, self.config, self
        payload = _ship(shards.sparkSession, state)

        def run(batches):
            opt = trainer.optimizer()
            th = opt.unpacked(payload.value if hasattr(payload, "value") else payload)
            pieces = list(_unpacked(batches))
            if not pieces:
                return
            pos, keys, y, x = map(np.concatenate, zip(*pieces))
            pieces.clear()
            order = np.argsort(pos, kind="stable")
            x, y, keys, pos = x[order], y[order], keys[order], pos[order]
            sums = net.measures(net.logits(th, x)[0], y)
            for s in range(0, len(y), cfg.batch):
                sl = slice(s, s + cfg.batch)
                masks = net.masks(keys[sl], cfg.seed, epoch)
                _, g, n = net.loss_grad(th, x[sl], y[sl], masks)
                if n == 0:
                    continue
                g = g / n if cfg.reduction == "mean" else g
                th = opt.step(th, g)
            yield partial_batch(int(pos[0]), len(y), *sums, opt.packed(th) * len(y))

        try:
            stats, total = sum_partials(shards.mapInArrow(run, PARTIAL), state.size, n_shards)
        finally:
            _release(payload)
        return stats, total / stats["rows"] if stats["rows"] else state

    def train_local(
        self,
        data: DataFrame,
        theta0: np.ndarray,
        epochs: int,
        rows_per_shard: int,
        on_epoch: Callable[[int, dict, np.ndarray], None] | None = None,
    ) -> np.ndarray:
        """Averaged local training: one job per epoch.  ``on_epoch(e, eval, theta)``
        is called with the evaluation of the parameters after epoch ``e`` (1-based).

        A task holds the about ``rows_per_shard`` rows of its shard in memory; more rows make more shards."""
        from tabularis.session import materialize

        n_shards = max(1, -(-data.count() // rows_per_shard))
        sharded = materialize(packed_rows(data.repartition(n_shards, F.col("key"))))
        theta = np.array(theta0, dtype=np.float64)
        state = self.optimizer().packed(theta)
        try:
            for e in range(epochs):
                stats, state = self.local_epoch(sharded, state, e, n_shards)
                if e > 0 and on_epoch:
                    on_epoch(e, stats, theta)
                theta = self.optimizer().unpacked(state)
            if on_epoch:
                on_epoch(epochs, self.evaluate(sharded, theta, _unpacked), theta)
        finally:
            sharded.unpersist()
        return theta

    def evaluate(self, data: DataFrame, theta: np.ndarray, read: Callable = lambda batches: map(_rows_of, batches)) -> dict:
        """Summed loss, squared and absolute error, correct count and rows over all rows, which ``read`` takes from Arrow batches."""
        net = self.net
        payload = _ship(data.sparkSession, theta)

        def run(batches):
            th = payload.value if hasattr(payload, "value") else payload
            tot = np.zeros(4)
            rows, first = 0, None
            for some in read(b for b in batches if b.num_rows):
                tot += net.measures(net.logits(th, some.x)[0], some.y)
                rows += len(some.y)
                p0 = int(some.pos.min())
                first = p0 if first is None else min(first, p0)
            if rows:
                yield partial_batch(first, rows, tot[0], tot[1], tot[2], tot[3], np.zeros(0))

        try:
            return sum_partials(data.mapInArrow(run, PARTIAL), 0, 1)[0]
        finally:
            _release(payload)


# Partial results up to this many doubles in total are collected directly;
# larger ones are summed on the executors in chunks first, so what reaches the
# driver in an epoch does not grow with the rows.
DIRECT_REDUCE = 500_000
BLOCKS_REDUCE = 64  # times as many for an epoch over cached blocks
CHUNK = 1 << 16


def sum_partials(part: DataFrame, size: int, n_parts: int, dtype: str = "float64") -> tuple[dict, np.ndarray]:
    """The partial results' sums and summed vector, added in a fixed order (by first position)."""
    if n_parts * size <= DIRECT_REDUCE:
        meta = collect_partials(part, dtype)
        vec = np.zeros(size)
        for r in meta if size else []:
            vec += r["vec"]
    else:
        vec, meta = _chunked_sum(part, size, dtype)
    stats = {name: float(sum(r[name] for r in meta)) for name in ("loss", "sq", "ab", "hit")}
    return {**stats, "rows": int(sum(r["rows"] for r in meta))}, vec


def _chunked_sum(part: DataFrame, size: int, dtype: str):
    """Cut every partial vector into chunks and sum each chunk on the executors;
    a group holds one chunk per task, so its size is bounded by the task count."""

    @F.pandas_udf("binary")
    def vsum(first: pd.Series, v: pd.Series) -> bytes:
        return np.sum(np.stack([np.frombuffer(v.iloc[i], dtype) for i in np.argsort(first.to_numpy())]), axis=0, dtype=np.float64).tobytes()

    n_chunks = -(-size // CHUNK)
    width = CHUNK * np.dtype(dtype).itemsize
    cached = part.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        meta = sorted(cached.select("first", "rows", "loss", "sq", "ab", "hit").collect(), key=lambda r: r["first"])
        meta = [r.asDict() for r in meta]
        pieces = cached.select(
            "first", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(n_chunks - 1)),
                                              lambda c: F.substring("vec", c * F.lit(width) + F.lit(1), width))).alias("chunk", "part")
        )
        summed = pieces.groupBy("chunk").agg(vsum("first", "part").alias("s")).collect()
    finally:
        cached.unpersist()
    vec = np.zeros(size)
    for r in summed:
        c = int(r["chunk"])
        vec[c * CHUNK : (c + 1) * CHUNK] = np.frombuffer(r["s"])
    return vec, meta
