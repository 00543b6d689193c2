"""Row positions in file order, without a driver-side loop or a global sort.

Raw training tables often carry no key: their file order is their only order
(batches, answer ids and level order all depend on it).  Parquet readers expose
each row's position inside its file (``_metadata.row_index``).  A row's global
position is that plus the number of rows in all files whose path sorts before
its own.  The per-file counts table has one row per input file, so its size is
bounded by the file listing Spark already holds on the driver; it is checked
before being broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of input files whose row-count table is broadcast; above it the
# offsets are joined with an ordinary shuffle join.
MAX_BROADCAST_FILES = 200_000


def read_in_file_order(
    spark: SparkSession, path: str, name: str = "row_idx", start: int = 0, schema=None
) -> DataFrame:
    """Read Parquet at ``path`` and add ``name``: the row's 0-based (or ``start``-based)
    position in file order, files taken by path, then by position inside the file.

    The result is independent of how Spark splits the files for reading.
    ``schema`` declares the columns instead of taking them from the files.
    """
    raw = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    cols = raw.columns
    located = raw.select(
        *[F.col(c) for c in cols],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    counts = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    n_files = len(raw.inputFiles())
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return located.join(offsets, "_file").select(
        (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint").alias(name),
        *[F.col(c) for c in cols],
    )


def text_positions(lines: DataFrame, name: str = "row_idx") -> DataFrame:
    """Add ``name``: the row's position in file order, for rows as a line-based reader (CSV, text) gives them.

    Such files have no stored row numbers.  Rows are counted for each piece of a file that Spark reads alone; there is one
    offset for each piece, as many as the scan has on the driver already."""
    located = lines.select(
        "*", F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_at")
    )
    pieces = located.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select("_piece", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"))
    return located.join(offsets, "_piece").select((F.col("_offset") + F.col("_at")).alias(name), *lines.columns)


def head_rows(df_with_idx: DataFrame, n: int, idx: str = "row_idx") -> DataFrame:
    """The first ``n`` rows in file order: a range predicate on the position,
    so no sort and no single-task limit is involved."""
    return df_with_idx.where(F.col(idx) < F.lit(n))


def fixed_chunks(df_with_idx: DataFrame, size: int, idx: str = "row_idx", name: str = "chunk") -> DataFrame:
    """Consecutive chunks of ``size`` rows in file order: ``chunk = row_idx div size``."""
    if size < 1:
        raise ValueError("chunk size must be positive")
    return df_with_idx.withColumn(name, (F.col(idx) / F.lit(size)).cast("bigint"))
