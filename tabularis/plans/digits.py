"""Jobs over the 28x28 digit tables: kernels, fixed models, metrics, training and answers.

Images arrive as 784 integer pixel columns (``pixelK`` is row ``K div 28``,
column ``K mod 28``).  Matrix work runs on Arrow batches with NumPy
(``functions.batches``); per-row sums and argmax stay in SQL expressions.
Training rows carry no key: their file order, recovered exactly from the
Parquet row positions, numbers them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabularis.functions import arrays as A
from tabularis.functions.batches import map_matrix
from tabularis.functions.images import conv2d_columns, max_pool_columns
from tabularis.models.network import DenseNetwork, NetworkTrainer, TrainConfig
from tabularis.operators import metrics, sampling
from tabularis.session import new_work_dir
from tabularis.sources import answers
from tabularis.sources.checkpoints import CheckpointStore
from tabularis.sources.ordinal import read_in_file_order
from tabularis.sources.tables import IMAGE_SIDE, N_PIXELS, pixel_columns, read_table, table_path

SEED = 1234
BATCH = 16  # rows per update of the sigmoid network
ROWS_PER_SHARD = 20_000  # held in one task's memory during local epochs
PIX = pixel_columns()


def _test(spark, tables_dir):
    return read_table(spark, tables_dir, "digit_test")


def _train_ordered(spark, tables_dir, start=0, name="row_idx"):
    return read_in_file_order(spark, table_path(tables_dir, "digit_train"), name=name, start=start)


def _pixel_array(scale: float = 1.0) -> Column:
    return F.array(*[F.col(c).cast("double") / F.lit(scale) if scale != 1.0 else F.col(c).cast("double") for c in PIX])


# ------------------------------------------------------------ fixed models


def stand_in_linear() -> tuple[np.ndarray, np.ndarray]:
    """A fixed 784 -> 10 layer: ``W[i][k] = ((7i + 13k) mod 17 - 8) / 100``, ``b_k = k / 10``."""
    i = np.arange(N_PIXELS)[:, None]
    k = np.arange(10)[None, :]
    return ((7 * i + 13 * k) % 17 - 8) / 100.0, np.arange(10) / 10.0


def stand_in_sigmoid_mlp() -> tuple[DenseNetwork, np.ndarray]:
    """A fixed 784-100-30-10 sigmoid network with formula weights, hidden biases 0.1."""
    i, j = np.arange(N_PIXELS)[:, None], np.arange(100)[None, :]
    a = ((i + 3 * j) % 13 - 6) / 100.0
    j2, k = np.arange(100)[:, None], np.arange(30)[None, :]
    b = ((2 * j2 + k) % 7 - 3) / 10.0
    k2, m = np.arange(30)[:, None], np.arange(10)[None, :]
    c = ((k2 + 5 * m) % 9 - 4) / 10.0
    net = DenseNetwork([N_PIXELS, 100, 30, 10], hidden="sigmoid", output="softmax")
    return net, DenseNetwork.pack([a, np.full(100, 0.1), b, np.full(30, 0.1), c, np.zeros(10)])


def band_scores(scale: float = 1.0) -> Column:
    """Stand-in class scores: ``s_k`` sums the pixels of image rows ``2k+4`` and ``2k+5``."""
    out = []
    for k in range(10):
        cells = [F.col(f"pixel{r * IMAGE_SIDE + c}") for r in (2 * k + 4, 2 * k + 5) for c in range(IMAGE_SIDE)]
        total = cells[0].cast("double")
        for c in cells[1:]:
            total = total + c.cast("double")
        out.append(total / F.lit(scale) if scale != 1.0 else total)
    return F.array(*out)


def _band_sql(scale: str = "") -> str:
    parts = []
    for k in range(10):
        cells = " + ".join(f"CAST(pixel{r * IMAGE_SIDE + c} AS DOUBLE)" for r in (2 * k + 4, 2 * k + 5) for c in range(IMAGE_SIDE))
        parts.append(f"({cells}){scale}")
    return "[" + ", ".join(parts) + "]"


# ------------------------------------------------------------------ kernels


def argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test image, the 0-based index of its brightest pixel (first on ties)."""
    return _test(spark, tables_dir).select("image_id", A.argmax(_pixel_array()).alias("brightest"))


ARGMAX_SQL = (
    "SELECT image_id, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS brightest FROM "
    f"(SELECT image_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in PIX)}] AS v FROM digit_test)"
)


def dense_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed 784 -> 10 layer applied to every test image (pixels / 255)."""
    w, b = stand_in_linear()

    def run(x):
        return {"scores": (x / 255.0) @ w + b}

    return map_matrix(_test(spark, tables_dir), ["image_id"], PIX, run,
                      [T.StructField("scores", T.ArrayType(T.DoubleType()))])


def dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded dropout (keep 0.1) of every test image's scaled pixels; masks hash (seed, image, element)."""
    x = _pixel_array(255.0)
    return _test(spark, tables_dir).select("image_id", A.dropout(x, 0.1, SEED, F.col("image_id")).alias("dropped"))


CONV_KERNEL = np.array([[1.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, -1.0]])


def conv2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 same-size cross-correlation of every test image with a fixed kernel."""
    return conv2d_columns(_test(spark, tables_dir), ["image_id"], PIX, IMAGE_SIDE, IMAGE_SIDE, CONV_KERNEL, "conv")


def max_pool_2x2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2 max pooling of every test image (196 values)."""
    return max_pool_columns(_test(spark, tables_dir), ["image_id"], PIX, IMAGE_SIDE, IMAGE_SIDE, "pooled")


def score_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and label of every test image under the fixed linear softmax model."""
    w, b = stand_in_linear()
    net = DenseNetwork([N_PIXELS, 10], output="softmax")
    theta = DenseNetwork.pack([w, b])
    scaled = _test(spark, tables_dir).select("image_id", *[(F.col(c) / F.lit(255.0)).alias(c) for c in PIX])
    return net.score(scaled, theta, ["image_id"], PIX, out="probs", label="label")


def score_sigmoid_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and label of every test image under the fixed 784-100-30-10 network."""
    net, theta = stand_in_sigmoid_mlp()
    scaled = _test(spark, tables_dir).select("image_id", *[(F.col(c) / F.lit(255.0)).alias(c) for c in PIX])
    return net.score(scaled, theta, ["image_id"], PIX, out="probs", label="label")


# ------------------------------------------------------------------ metrics


def _valid_label() -> Column:
    return F.col("label").isNotNull() & (F.col("label") >= 0) & (F.col("label") <= 9)


def multiclass_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the band-sum stand-in scores against the training labels."""
    df = read_table(spark, tables_dir, "digit_train").where(_valid_label())
    return metrics.multiclass_accuracy(df, band_scores(), F.col("label"))


MULTICLASS_ACCURACY_SQL = (
    "SELECT avg(CASE WHEN list_position(s, list_max(s)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy, "
    f"count(*) AS rows FROM (SELECT label, {_band_sql()} AS s FROM digit_train WHERE label BETWEEN 0 AND 9)"
)


def softmax_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed softmax cross-entropy of band scores / 1000, plain and double-softmax."""
    df = read_table(spark, tables_dir, "digit_train")
    return metrics.summed_softmax_xent(df, band_scores(1000.0), F.col("label"), _valid_label())


SOFTMAX_CROSS_ENTROPY_SQL = (
    "SELECT COALESCE(sum(ln(list_sum(list_transform(z, lambda v: exp(v)))) - z[label + 1]), 0) AS loss, "
    "COALESCE(sum(ln(list_sum(list_transform(p, lambda v: exp(v)))) - p[label + 1]), 0) AS loss_double_softmax, "
    "count(*) AS rows FROM (SELECT label, z, list_transform(z, lambda v: exp(v) / list_sum(list_transform(z, lambda u: exp(u)))) AS p "
    f"FROM (SELECT label, {_band_sql(' / 1000.0')} AS z FROM digit_train WHERE label BETWEEN 0 AND 9))"
)


def clipped_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed cross-entropy of softmax(band scores / 1000), clipped to [1e-10, 1] and raw."""
    df = read_table(spark, tables_dir, "digit_train").where(_valid_label())
    return metrics.summed_cross_entropy(df, A.softmax(band_scores(1000.0)), F.col("label"))


CLIPPED_CROSS_ENTROPY_SQL = (
    "SELECT -sum(ln(least(greatest(p[label + 1], 1e-10), 1.0))) AS loss_clipped, -sum(ln(p[label + 1])) AS loss_unclipped, "
    "count(*) AS rows FROM (SELECT label, list_transform(z, lambda v: exp(v) / list_sum(list_transform(z, lambda u: exp(u)))) AS p "
    f"FROM (SELECT label, {_band_sql(' / 1000.0')} AS z FROM digit_train WHERE label BETWEEN 0 AND 9))"
)


# --------------------------------------------------------------- row order


def one_hot_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row (file order) with its label as a 10-element one-hot vector."""
    df = _train_ordered(spark, tables_dir)
    return df.select("row_idx", "label", A.one_hot(F.col("label"), 10).alias("one_hot"))


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows numbered 1, 2, 3, ... in file order."""
    return _train_ordered(spark, tables_dir, start=1, name="ordinal").select("ordinal", "label")


def cyclic_batches(spark: SparkSession, tables_dir: str, steps: int = 8000, batch: int = 1000) -> DataFrame:
    """(step, row_idx) served by the wrap-around cursor: 8,000 steps of 1,000 rows."""
    n = read_table(spark, tables_dir, "digit_train").count()
    return sampling.cyclic_batches(spark, n, batch, steps)


def write_class_labels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write band-score classes as the ``ImageId,Label`` answer in ImageId order; return its lines."""
    labels = _test(spark, tables_dir).select(F.col("image_id").alias("ImageId"), A.argmax(band_scores()).alias("Label"))
    out = output_dir or new_work_dir(spark, "class-labels")
    answers.write_class_labels(labels, out)
    return answers.read_answer_lines(spark, out, ["ImageId", "Label"])


WRITE_CLASS_LABELS_SQL = (
    "SELECT CAST(image_id AS VARCHAR) AS ImageId, CAST(list_position(s, list_max(s)) - 1 AS VARCHAR) AS Label "
    f"FROM (SELECT image_id, {_band_sql()} AS s FROM digit_test)"
)


# ----------------------------------------------------------------- training


def softmax_sgd_trace(spark: SparkSession, tables_dir: str, steps: int = 20, batch: int = 1000) -> DataFrame:
    """The first 20 steps of summed-loss gradient descent (rate 0.01) of a zero-initialised
    softmax model on raw pixels; alongside, the loss of a separate run in which the
    softmax probabilities are used as the logits."""
    df = _train_ordered(spark, tables_dir)
    n = df.count()
    data = df.select(F.col("row_idx").alias("pos"), F.col("row_idx").alias("key"),
                     F.col("label").cast("double").alias("label"), _pixel_array().alias("features"))
    cfg = TrainConfig(optimizer="sgd", rate=0.01, reduction="sum", batch=batch)
    runs = []
    for double in (False, True):
        net = DenseNetwork([N_PIXELS, 10], output="softmax", double_softmax=double)
        _, hist = NetworkTrainer(net, cfg).train_steps(data, n, steps, np.zeros(net.n_params()))
        runs.append({k: total for k, _, total in hist})
    rows = [(k, runs[0][k], runs[1][k]) for k in range(steps)]
    return spark.createDataFrame(rows, "step int, loss double, loss_double_softmax double")


def _labelled_vectors(df: DataFrame, scale: float = 255.0) -> DataFrame:
    return df.select("*", array_to_vector(_pixel_array(scale)).alias("features_vec"))


def fit_softmax_model(train: DataFrame, max_iter: int = 150, reg: float = 1e-4) -> LogisticRegressionModel:
    """Multinomial logistic regression (784 x 10 weights, 10 biases) by distributed L-BFGS."""
    lr = LogisticRegression(featuresCol="features_vec", labelCol="label_d", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=False, tol=1e-7)
    return lr.fit(train)


def _holdout(spark, tables_dir):
    df = _train_ordered(spark, tables_dir, start=1, name="ordinal")
    df = df.withColumn("label_d", F.col("label").cast("double"))
    return df.where(F.col("ordinal") % 5 != 0), df.where(F.col("ordinal") % 5 == 0)


def fit_softmax(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the linear softmax classifier on 4/5 of the training rows; predict the rest."""
    train, held = _holdout(spark, tables_dir)
    model = fit_softmax_model(_labelled_vectors(train.where(_valid_label())))
    model.write().overwrite().save(model_dir or new_work_dir(spark, "softmax-model"))
    pred = model.transform(_labelled_vectors(held))
    return pred.select("ordinal", "label", F.col("prediction").cast("int").alias("predicted"))


def digit_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many held-out rows of each digit the softmax classifier takes for each digit."""
    counts = fit_softmax(spark, tables_dir).groupBy("label", "predicted").agg(F.count("*").alias("n"))
    pairs = spark.range(100).select((F.col("id") / 10).cast("int").alias("label"), (F.col("id") % 10).cast("int").alias("predicted"))
    rows = F.coalesce("n", F.lit(0)).cast("bigint")
    return pairs.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", rows.alias("rows"), F.sum(rows).over(Window.partitionBy("label")).alias("label_rows")
    )


def digit_mlp_network() -> DenseNetwork:
    return DenseNetwork([N_PIXELS, 100, 30, 10], hidden="sigmoid", output="softmax")


def fit_sigmoid_mlp_params(spark, train: DataFrame, epochs: int = 40, on_epoch=None) -> np.ndarray:
    """Adam (rate 0.01) with averaged local epochs over key-hashed shards."""
    net = digit_mlp_network()
    cfg = TrainConfig(optimizer="adam", rate=0.01, batch=BATCH, seed=SEED)
    theta0 = net.init(SEED, scheme="normal", std=0.1, hidden_bias=0.1)
    return NetworkTrainer(net, cfg).train_local(train, theta0, epochs, ROWS_PER_SHARD, on_epoch=on_epoch)


def _mlp_rows(df: DataFrame, pos: str) -> DataFrame:
    return df.select(F.col(pos).alias("pos"), F.col(pos).alias("key"), F.col("label").cast("double").alias("label"),
                     _pixel_array(255.0).alias("features"))


def fit_sigmoid_mlp(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the 784-100-30-10 sigmoid network on 4/5 of the training rows; predict the rest."""
    train, held = _holdout(spark, tables_dir)
    theta = fit_sigmoid_mlp_params(spark, _mlp_rows(train, "ordinal"))
    store = CheckpointStore(spark, model_dir or new_work_dir(spark, "mlp-model"))
    store.save(0, {"theta": theta})
    net = digit_mlp_network()
    scaled = held.select("ordinal", "label", *[(F.col(c) / F.lit(255.0)).alias(c) for c in PIX])
    scored = net.score(scaled, theta, ["ordinal", "label"], PIX, out="probs", label="predicted")
    return scored.select("ordinal", "label", "predicted")


# --------------------------------------------------------------------- jobs


def run_digit_softmax_job(spark: SparkSession, train_path: str, test_path: str, answer_path: str,
                          model_path: str | None = None) -> dict:
    """Train the softmax classifier on every training row and write the answer file.

    Returns the per-iteration training loss (the solver's objective history)."""
    train = spark.read.parquet(train_path).withColumn("label_d", F.col("label").cast("double"))
    model = fit_softmax_model(_labelled_vectors(train.where(_valid_label())))
    if model_path:
        model.write().overwrite().save(model_path)
    test = _labelled_vectors(spark.read.parquet(test_path))
    pred = model.transform(test).select(F.col("image_id").alias("ImageId"), A.argmax(vector_to_array("probability")).alias("Label"))
    answers.write_class_labels(pred, answer_path)
    return {"loss": list(model.summary.objectiveHistory)}


def digit_softmax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax classifier trained on digit_train; the ImageId,Label answer for digit_test."""
    out = new_work_dir(spark, "digit-softmax")
    run_digit_softmax_job(spark, table_path(tables_dir, "digit_train"), table_path(tables_dir, "digit_test"),
                          f"{out}/answer", f"{out}/model")
    lines = answers.read_answer_lines(spark, f"{out}/answer", ["ImageId", "Label"])
    return lines.select(F.col("ImageId").cast("bigint"), F.col("Label").cast("int"))


def run_digit_mlp_job(spark: SparkSession, train_path: str, test_path: str, answer_path: str,
                      model_path: str | None = None, epochs: int = 40) -> list[tuple[int, float]]:
    """Train the sigmoid network (Adam 0.01) on every training row and write the answer file.

    Returns ``(epoch, mean training loss)`` per epoch."""
    df = read_in_file_order(spark, train_path)
    losses = []
    theta = fit_sigmoid_mlp_params(spark, _mlp_rows(df, "row_idx"), epochs=epochs,
                                   on_epoch=lambda e, s, th: losses.append((e, s["loss"] / max(s["rows"], 1))))
    if model_path:
        CheckpointStore(spark, model_path).save(epochs, {"theta": theta})
    test = spark.read.parquet(test_path)
    scaled = test.select("image_id", *[(F.col(c) / F.lit(255.0)).alias(c) for c in PIX])
    scored = digit_mlp_network().score(scaled, theta, ["image_id"], PIX, out="probs", label="Label")
    answers.write_class_labels(scored.select(F.col("image_id").alias("ImageId"), "Label"), answer_path)
    return losses


def digit_mlp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid network trained on digit_train; the ImageId,Label answer for digit_test."""
    out = new_work_dir(spark, "digit-mlp")
    run_digit_mlp_job(spark, table_path(tables_dir, "digit_train"), table_path(tables_dir, "digit_test"),
                      f"{out}/answer", f"{out}/model")
    lines = answers.read_answer_lines(spark, f"{out}/answer", ["ImageId", "Label"])
    return lines.select(F.col("ImageId").cast("bigint"), F.col("Label").cast("int"))
