"""Streaming jobs over the named tables: each table is read as a stream of
micro-batches and processed to completion (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabularis.session import new_work_dir
from tabularis.sources.tables import table_path
from tabularis.streaming import jobs


def stream_score_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed test policies scored by the fixed claim network, upserted by id."""
    return jobs.score_policy_stream(spark, table_path(tables_dir, "policy_test"), new_work_dir(spark, "stream-score"))


def stream_feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed test policies encoded with the batch-fitted basic features, upserted by id."""
    return jobs.encode_policy_stream(spark, table_path(tables_dir, "policy_train"),
                                     table_path(tables_dir, "policy_test"), new_work_dir(spark, "stream-encode"))


def stream_digit_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed test images labelled by the fixed softmax model; append-only answers."""
    return jobs.label_digit_stream(spark, table_path(tables_dir, "digit_test"), new_work_dir(spark, "stream-digits"))


def stream_sparse_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed sparse lines parsed; valid rows (returned) and quarantine in separate sinks."""
    rows, _ = jobs.parse_sparse_stream(spark, table_path(tables_dir, "sparse_lines"), new_work_dir(spark, "stream-sparse"))
    return rows
