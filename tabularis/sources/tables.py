"""Named tables and their column roles.

Each prediction problem arrives as one table per side (train, test).  Column
roles are positional in the raw files: key, label, then features.  Here they
are resolved once, by name, from ``df.columns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLICY_KEY = "id"
POLICY_LABEL = "target"
DIGIT_LABEL = "label"
DIGIT_KEY = "image_id"
WIDE_KEY = "id"
WIDE_LABEL = "target"
IMAGE_SIDE = 28
N_PIXELS = IMAGE_SIDE * IMAGE_SIDE


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (``{name}.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def feature_columns(df: DataFrame, exclude=(POLICY_KEY, POLICY_LABEL)) -> list[str]:
    """All columns but the key and label, in table order."""
    return [c for c in df.columns if c not in exclude]


def pixel_columns() -> list[str]:
    return [f"pixel{i}" for i in range(N_PIXELS)]


def wide_feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (WIDE_KEY, WIDE_LABEL)]


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def qcol(name: str):
    """A column by its exact name, even when the name contains dots (``x_0.5``)."""
    from pyspark.sql import functions as F

    return F.col("`" + name.replace("`", "``") + "`")
