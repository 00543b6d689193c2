"""Structured Streaming versions of the scoring, encoding and parsing jobs.

Fitted models are stateless projections (levels, weights, thresholds), so they
apply to each micro-batch as they apply to a batch table.  Every query keeps a
checkpoint and writes through a sink that is exactly-once under restarts:

* Parquet file sinks (append-only; the sink's own commit log drops replays);
* an upsert table for keyed results: each micro-batch is written to its own
  ``batch=<id>`` folder with overwrite (a replayed batch rewrites the same
  folder), and the table's current state keeps, per key, the row of the
  newest batch.  Reading that state is one aggregation keyed by id.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabularis.session import ship_package

FILES_PER_BATCH = 1_000  # of one file, a micro-batch would keep few cores busy


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over the Parquet table at ``path`` (a folder of files, or one file,
    read through its folder with a name filter), ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    local = path.replace("file:", "", 1)
    if os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def upsert_writer(table_path: str):
    """A ``foreachBatch`` function writing each micro-batch into ``table_path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return write


def upsert_state(spark: SparkSession, table_path: str, key: str, schema: T.StructType) -> DataFrame:
    """The current state of an upsert table: per key, the row of the newest batch."""
    try:
        raw = spark.read.parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder yet, or an empty one
            raise
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields if f.name != key]
    latest = raw.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def run_until_caught_up(query_builder, checkpoint: str, trigger_once: bool = False):
    """Start a query with ``availableNow`` (or a single batch) and wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q


# --------------------------------------------------------------------- jobs


def score_policy_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                        trigger_once: bool = False) -> DataFrame:
    """Score streamed policies with the fixed claim network; upsert ``(id, target)``."""
    from tabularis.plans.risk import score_policies
    from tabularis.sources.policy import policy_schema

    ship_package(spark)
    stream = stream_table(spark, source, policy_schema(False), files_per_batch)
    scored = score_policies(stream)
    builder = scored.writeStream.foreachBatch(upsert_writer(f"{out}/table"))
    run_until_caught_up(builder, f"{out}/checkpoint", trigger_once)
    return upsert_state(spark, f"{out}/table", "id", T.StructType([T.StructField("id", T.LongType()),
                                                                   T.StructField("target", T.DoubleType())]))


def encode_policy_stream(spark: SparkSession, train_path: str, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                         trigger_once: bool = False, model=None) -> DataFrame:
    """Apply the batch-fitted basic features to streamed policies; upsert ``(id, target, features)``.

    The feature model is fitted once on the training table (or passed in) and
    never changes while the stream runs."""
    from tabularis.operators import features as feat
    from tabularis.sources.ordinal import read_in_file_order
    from tabularis.sources.policy import policy_schema
    from tabularis.sources.tables import feature_columns

    train = read_in_file_order(spark, train_path)
    feats = feature_columns(train, exclude=("row_idx", "id", "target"))
    model = model or feat.basic_pipeline(feats).fit(train)
    stream = stream_table(spark, source, policy_schema(False), files_per_batch)
    vectors = feat.basic_vectors(model, stream, feats)
    builder = vectors.writeStream.foreachBatch(upsert_writer(f"{out}/table"))
    run_until_caught_up(builder, f"{out}/checkpoint", trigger_once)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("target", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return upsert_state(spark, f"{out}/table", "id", schema)


def label_digit_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                       trigger_once: bool = False) -> DataFrame:
    """Label streamed digit images with the fixed softmax model; append ``(ImageId, Label)``
    to an exactly-once Parquet sink."""
    from tabularis.plans.digits import PIX, stand_in_linear
    from tabularis.models.network import DenseNetwork

    ship_package(spark)
    schema = T.StructType([T.StructField("image_id", T.LongType())] + [T.StructField(c, T.IntegerType()) for c in PIX])
    stream = stream_table(spark, source, schema, files_per_batch)
    w, b = stand_in_linear()
    net = DenseNetwork([len(PIX), 10], output="softmax")
    scaled = stream.select("image_id", *[(F.col(c) / F.lit(255.0)).alias(c) for c in PIX])
    labelled = net.score(scaled, DenseNetwork.pack([w, b]), ["image_id"], PIX, out="probs", label="Label")
    answers = labelled.select(F.col("image_id").alias("ImageId"), "Label")
    builder = answers.writeStream.format("parquet").option("path", f"{out}/answers")
    run_until_caught_up(builder, f"{out}/checkpoint", trigger_once)
    return spark.read.parquet(f"{out}/answers")


def parse_sparse_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                        trigger_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse streamed sparse lines; valid rows and quarantined lines go to two
    exactly-once Parquet sinks (two queries over the same source)."""
    from tabularis.sources.sparse_text import parse_labelled

    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
    parsed = parse_labelled(stream_table(spark, source, schema, files_per_batch))
    valid = parsed.where(F.col("reason").isNull()).select("line_no", "label", "indices", "values")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    run_until_caught_up(valid.writeStream.format("parquet").option("path", f"{out}/rows"), f"{out}/checkpoint-rows",
                        trigger_once)
    run_until_caught_up(bad.writeStream.format("parquet").option("path", f"{out}/quarantine"),
                        f"{out}/checkpoint-quarantine", trigger_once)
    return spark.read.parquet(f"{out}/rows"), spark.read.parquet(f"{out}/quarantine")
