"""Run NumPy over Arrow record batches of a DataFrame (``mapInArrow``).

Matrix products and image kernels are vectorised per batch: each task turns a
batch of rows into a dense ``(rows, width)`` matrix, applies a NumPy function
and hands back Arrow columns.  Rows never leave their partition, no shuffle is
added, and the JVM-Python hop costs one Arrow transfer per batch.

Select only the needed columns before calling: ``mapInArrow`` is opaque to
column pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def matrix_from_columns(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Columns of a batch as a float64 matrix; NULL becomes NaN."""
    if not names:
        return np.zeros((batch.num_rows, 0))
    cols = []
    for n in names:
        arr = batch.column(n)
        if arr.null_count:
            arr = arr.cast(pa.float64())
            cols.append(arr.to_numpy(zero_copy_only=False))
        else:
            cols.append(arr.to_numpy(zero_copy_only=False).astype(np.float64, copy=False))
    return np.column_stack(cols)


def matrix_from_list(arr: pa.Array, width: int | None = None) -> np.ndarray:
    """An ``array<double>`` column of equal-length lists as a float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width or 0))
    lengths = arr.value_lengths().to_numpy(zero_copy_only=False)
    if arr.null_count or (lengths != lengths[0]).any():
        raise ValueError("every row must hold an array of the same length")
    flat = arr.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(n, int(lengths[0]))


def list_array(m: np.ndarray) -> pa.Array:
    """A float64 matrix as an Arrow ``list<double>`` column, one list per row."""
    m = np.ascontiguousarray(m, dtype=np.float64)
    rows, width = m.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32))
    values = pa.array(m.ravel(), type=pa.float64(), from_pandas=True)
    return pa.ListArray.from_arrays(offsets, values)


def map_matrix(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str] | str,
    fn: Callable[[np.ndarray], dict[str, np.ndarray]],
    outputs: Sequence[T.StructField],
) -> DataFrame:
    """Apply ``fn`` to the input matrix of every batch.

    ``inputs`` is a list of numeric columns or the name of one ``array<double>``
    column.  ``fn`` returns a dict: 2-D arrays become ``array<double>`` columns,
    1-D arrays scalar columns of the declared output type.  Columns in ``keep``
    pass through unchanged.
    """
    from tabularis.session import ship_package

    ship_package(df.sparkSession)
    keep = list(keep)
    out_schema = T.StructType([df.schema[k] for k in keep] + list(outputs))
    array_input = isinstance(inputs, str)
    names = [inputs] if array_input else list(inputs)
    out_types = {f.name: f.dataType for f in outputs}

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            if array_input:
                x = matrix_from_list(batch.column(inputs))
            else:
                x = matrix_from_columns(batch, names)
            result = fn(x)
            arrays, fields = [], []
            for k in keep:
                arrays.append(batch.column(k))
                fields.append(batch.schema.field(k))
            for f in outputs:
                v = result[f.name]
                if isinstance(out_types[f.name], T.ArrayType):
                    a = list_array(v)
                else:
                    a = pa.array(np.asarray(v), type=to_arrow_type(out_types[f.name]), from_pandas=True)
                arrays.append(a)
                fields.append(pa.field(f.name, a.type))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return df.select(*keep, *names).mapInArrow(run, out_schema)
