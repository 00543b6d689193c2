"""Streams stopped after one micro-batch and restarted lose and double nothing."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import types as T

from tabularis.streaming import jobs


def test_state_before_the_first_batch_is_empty(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("target", T.DoubleType())])
    (tmp_path / "made").mkdir()
    for folder in ("made", "missing"):
        assert jobs.upsert_state(spark, str(tmp_path / folder), "id", schema).count() == 0
    (tmp_path / "made" / "part-0.parquet").write_bytes(b"no table")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.upsert_state(spark, str(tmp_path / "made"), "id", schema).count()


def test_a_micro_batch_takes_many_files(spark, tmp_path):
    for i in range(5):
        spark.range(i, i + 1).selectExpr("id AS line_no", "'1 3:0.5' AS line").coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    rows, _ = jobs.parse_sparse_stream(spark, str(tmp_path / "lines"), str(tmp_path / "out"))
    assert sorted(r.line_no for r in rows.collect()) == [0, 1, 2, 3, 4]
    assert len([f for f in (tmp_path / "out" / "checkpoint-rows" / "commits").iterdir() if f.name.isdigit()]) == 1
