"""File order, dense ordinals, seeded sampling and the text parsers."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabularis.operators.sampling import bootstrap, dense_ordinal, holdout_split
from tabularis.sources.ordinal import read_in_file_order


def test_file_order_across_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for part, (lo, hi) in enumerate([(0, 500), (500, 520), (520, 2000)]):
        ids = np.arange(lo, hi)
        pd.DataFrame({"v": ids * 7 % 1000, "truth": ids}).to_parquet(
            f"{folder}/part-{part:05d}.parquet", row_group_size=100, index=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        small = read_in_file_order(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = read_in_file_order(spark, folder).toPandas()
    for got in (small, whole):
        assert (got.row_idx == got.truth).all()
        assert sorted(got.row_idx) == list(range(2000))


def test_dense_ordinal_and_bootstrap(spark):
    ids = spark.range(0, 3000, 3).select(F.col("id"))
    ranked = dense_ordinal(ids, "id", "pos", rows_per_bucket=100).toPandas().sort_values("id")
    assert ranked.pos.tolist() == list(range(1000))
    a = bootstrap(spark, dense_ordinal(ids, "id", "pos"), 1000, 3).toPandas().sort_values("draw")
    b = bootstrap(spark, dense_ordinal(ids.repartition(5), "id", "pos", rows_per_bucket=50), 1000, 3)
    b = b.toPandas().sort_values("draw")
    assert a.id.tolist() == b.id.tolist() and a.draw.tolist() == list(range(1000))
    never = 1 - a.id.nunique() / 1000
    assert abs(never - np.exp(-1)) < 3 / np.sqrt(1000)


def test_holdout_split_depends_on_key_only(spark):
    ids = spark.range(20000)
    a = holdout_split(ids, "id", 11, 0.25).toPandas().sort_values("id")
    b = holdout_split(ids.repartition(3), "id", 11, 0.25).toPandas().sort_values("id")
    assert a.split.tolist() == b.split.tolist()
    share = (a.split == "validation").mean()
    assert abs(share - 0.25) < 3 * np.sqrt(0.1875 / 20000)


# Lines made up for the test, including deliberately malformed ones.
SPARSE = [
    "1 0:1.5 3:2", "0.0 3:-1 1:4", "+1 2:7", "  1\t3:1.25  5:2 \r", "", "# comment", "-1 3:1", "2 3:1", "yes 3:1",
    "1 12:", "1 x12:1", "1 12:1:2", "1 12:abc", "1 3:1 3:2", "0",
]


def reference_sparse(line):
    s = line.strip(" \t\r")
    if not s or s.startswith("#"):
        return "skip"
    toks = s.split()
    try:
        lab = float(toks[0])
    except ValueError:
        return None
    if lab not in (0.0, 1.0) or toks[0].lower() in ("nan", "inf"):
        return None
    pairs = []
    for t in toks[1:]:
        parts = t.split(":")
        if len(parts) != 2 or not parts[0].isdigit():
            return None
        try:
            v = float(parts[1])
        except ValueError:
            return None
        pairs.append((int(parts[0]), v))
    if len({i for i, _ in pairs}) != len(pairs):
        return None
    pairs.sort()
    return lab, [i for i, _ in pairs], [v for _, v in pairs]


# Lines made up for the test, including deliberately malformed ones.
FIELD = ["13.5 0:9:1 1:600:0.5", "nan 0:1:1", "NA", " 12 3:1800", "11 3::1", "10 f3:1800:1", "9.5", "\t14.25\t2:1200:1\r"]


def _ab():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
