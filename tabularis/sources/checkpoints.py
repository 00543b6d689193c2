"""Training checkpoints as Parquet folders, one per saved step.

A checkpoint holds named float64 arrays (parameters, optimiser slots, recorded
losses) and scalar metadata (step counter, optimiser clock).  It is written by
Spark, so any shared file system works.  Spark's commit protocol keeps
uncommitted files out of sight, and each checkpoint also declares how many
rows it holds: a folder whose visible rows do not match the declaration (a
write cut short, or a stray file) is ignored when resuming.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

# how Spark reports a file that was cut off, or a folder without one
_DAMAGED = ("is not a Parquet file", "CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE", "UNABLE_TO_INFER_SCHEMA")
_META = "__meta__"
_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("values", T.ArrayType(T.DoubleType(), False), False),
    ]
)


class CheckpointStore:
    """Save and find checkpoints under ``root`` (folders ``step=NNNNNNNNN``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, step: int) -> str:
        return f"{self.root}/step={int(step):09d}"

    def save(self, step: int, arrays: dict[str, np.ndarray], meta: dict[str, float] | None = None) -> str:
        """Write one checkpoint for ``step`` (the number of updates applied)."""
        meta = dict(meta or {})
        keys = sorted(meta)
        names = sorted(arrays)
        declared = len(names) + 1
        header = [float(step), float(declared)] + [float(meta[k]) for k in keys]
        rows = [(_META + "|" + ",".join(keys), header)]
        rows += [(n, np.asarray(arrays[n], dtype=np.float64).ravel().tolist()) for n in names]
        pdf = pd.DataFrame(rows, columns=["name", "values"])
        target = self.path(step)
        self.spark.createDataFrame(pdf, _SCHEMA).coalesce(1).write.mode("overwrite").parquet(target)
        return target

    def steps(self) -> list[int]:
        """Steps that have a folder, complete or not, ascending; none if nothing was written yet."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [f.getPath().getName() for f in files.listStatus(root)]
        return sorted(int(n[5:]) for n in names if n.startswith("step="))

    def _complete(self, step: int):
        """The checkpoint of ``step``, or ``None`` if it was only partly written.  Other errors are raised."""
        try:
            arrays, meta = self.load(step)
        except (PySparkException, Py4JJavaError) as e:
            if any(sign in str(e) for sign in _DAMAGED):
                return None
            raise
        return (step, arrays, meta) if meta.get("declared") == len(arrays) + 1 else None

    def complete_steps(self) -> list[int]:
        """Steps whose checkpoint is completely written, ascending."""
        return [s for s in self.steps() if self._complete(s)]

    def load(self, step: int) -> tuple[dict[str, np.ndarray], dict[str, float]]:
        rows = self.spark.read.schema(_SCHEMA).parquet(self.path(step)).collect()
        arrays, meta = {}, {}
        for r in rows:
            if r["name"].startswith(_META):
                keys = [k for k in r["name"].split("|", 1)[1].split(",") if k]
                meta = {"step": r["values"][0], "declared": r["values"][1], **dict(zip(keys, r["values"][2:]))}
            else:
                arrays[r["name"]] = np.asarray(r["values"], dtype=np.float64)
        return arrays, meta

    def latest(self):
        """``(step, arrays, meta)`` of the newest complete checkpoint, or ``None``."""
        return next(filter(None, map(self._complete, reversed(self.steps()))), None)
