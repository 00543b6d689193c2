"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases by deterministic coin tossing: each symbol gets
a small label from the lowest bit in which it differs from its left neighbour,
the labels are shrunk the same way a few times, and every local maximum starts a
phrase.  A phrase is named by the hash of its symbols, and the names are parsed
again, level by level.  Where a phrase begins depends on a few neighbours only,
so equal substrings get the same interior names wherever they stand.

The fingerprint keeps the smallest names of two sets: phrases of the first level
(for short texts) and phrases of all higher levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.textarrays import PIECE_CHARS, U64, code_points, distinct, mix, pieces, powers
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

FINE, COARSE = 16, 48
"""Names kept of the first level and of the levels above it."""


def _labels(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below 6 for each symbol, unlike its left neighbour's; ``first`` marks where texts start."""
    for _ in range(4):
        left = np.empty_like(x)
        left[1:] = x[:-1]
        left[first] = x[first] ^ x.dtype.type(1)
        differ = x ^ left
        low = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1))
        x = ((low << np.uint8(1)) | ((x >> low.astype(x.dtype)) & x.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return x


def parse_level(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of symbol sequences ``x[at[i]:at[i + 1]]``, and where each sequence's phrases start.

    A run of one repeated symbol counts as a single symbol, named by the symbol and the run's length.
    """
    starts = at[:-1][np.diff(at) > 0]
    edge = np.empty(len(x), bool)
    edge[1:] = x[1:] != x[:-1]
    edge[starts] = True
    run = np.flatnonzero(edge)
    length = np.diff(np.append(run, len(x)))
    x = x[run]
    long = length > 1
    x[long] = mix(x[long] + length[long].astype(U64))
    first = np.searchsorted(run, starts)
    label = _labels(x.astype(np.uint32), first)
    top = np.zeros(len(x), bool)
    top[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    top[first[1:] - 1] = False  # whether a text's last symbol starts a phrase must not depend on the next text
    top[first] = True
    phrase = np.flatnonzero(top)
    up, down = powers(len(x) + 1)
    names = mix(np.add.reduceat(x * up[: len(x)], phrase) * down[phrase])
    return names, np.searchsorted(run[phrase], at)


def _smallest(names: np.ndarray, owner: np.ndarray, n: int, keep: int) -> list[np.ndarray]:
    """For each of ``n`` texts its ``keep`` smallest distinct names, cut to 32 bits, in order."""
    short = distinct((owner.astype(U64) << U64(32)) | (mix(names) >> U64(32)))
    at = np.searchsorted(short, np.arange(n + 1, dtype=U64) << U64(32))
    low = (short & U64(0xFFFFFFFF)).astype(np.uint32)
    return [low[a : min(a + keep, b)] for a, b in zip(at[:-1], at[1:], strict=True)]


def sketches(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's smallest names of the first level and of the higher levels."""
    out = []
    for a, b in pieces(texts):
        points, at = code_points(texts[a:b])
        n = b - a
        if not len(points):
            out += [(np.zeros(0, np.uint32),) * 2] * n
            continue
        x, at = parse_level(mix(points.astype(U64) + U64(1)), at)
        fine = _smallest(x, np.repeat(np.arange(n), np.diff(at)), n, FINE)
        higher, owners = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        while True:
            count = np.diff(at)
            open_ = count > 1  # a text that is a single phrase is done
            if not open_.any():
                break
            x = x[np.repeat(open_, count)]
            at = np.concatenate([[0], np.cumsum(count * open_)])
            x, at = parse_level(x, at)
            higher.append(x)
            owners.append(np.repeat(np.arange(n), np.diff(at)))
        coarse = _smallest(np.concatenate(higher), np.concatenate(owners), n, COARSE)
        out += list(zip(fine, coarse, strict=True))
    return out


def as_text(sketch: tuple[np.ndarray, np.ndarray]) -> str:
    """Hexadecimal names of the first level, a dot, and those of the higher levels."""
    return ".".join(part.astype(">u4").tobytes().hex() for part in sketch)


def _shared(a: np.ndarray, b: np.ndarray, keep: int) -> float:
    """Estimated share of common names, from the smallest of the union."""
    a, b = set(a.tolist()), set(b.tolist())
    union = sorted(a | b)[:keep]
    if not union:
        return 1.0
    overlap = len(a.intersection(union, b)) / len(union)
    return 2 * overlap / (1 + overlap)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """About the share of text in common, 0 to 1; 1 for equal fingerprints, two empty texts included.

    The more higher phrases both texts have, the more these count: their weight is the square of their number, against
    ``FINE`` for the first level."""
    weight = min(len(a[1]), len(b[1])) ** 2
    return (FINE * _shared(a[0], b[0], FINE) + weight * _shared(a[1], b[1], COARSE)) / (FINE + weight)


def in_key_order(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` dealt into slices of the key order, each sorted and closed by its successor.

    Columns: ``slice``, ``after`` (0 for a slice's own rows, 1 for the row that follows its last one),
    then ``columns``.  The last slice is followed by the first row of all.  Slice bounds are quantiles of
    the key; rows that start a slice go to the one before as well, so each row moves once and every
    slice can be worked through alone.  Rows with equal keys follow in the order of ``columns``.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = ",".join(f"{i / slices}D" for i in range(1, slices))
    found = docs.select(F.expr(f"percentile_approx({key}, array({shares}), 10000)").alias("at"), F.min(key).alias("low")).first()
    low = found["low"]
    bounds = np.array(sorted({x for x in found["at"] or [] if x != low}), np.int64)

    @F.pandas_udf("bigint")
    def placed(keys: pd.Series) -> pd.Series:
        value = keys.to_numpy()
        own = np.searchsorted(bounds, value, side="right")
        starts = np.isin(value, bounds)
        return pd.Series(own * 2 + starts)

    own = F.col("place").bitwiseAND(F.lit(-2)) / 2
    row = lambda to, after: F.struct(to.cast("int").alias("slice"), F.lit(after).alias("after"))
    lowest = F.col(key).isNull() | (F.col(key) == F.lit(low))
    to = F.array(
        row(own, 0),
        F.when(F.col("place") % 2 == 1, row(own - 1, 1)),
        F.when(lowest, row(F.lit(len(bounds)), 1)),
    )
    placed_docs = docs.withColumn("place", placed(F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63)))))
    dealt = placed_docs.select(F.explode(F.filter(to, lambda x: x.isNotNull())).alias("to"), *columns)
    dealt = dealt.select("to.slice", "to.after", *columns).repartition("slice")
    return dealt.sortWithinPartitions("slice", "after", *columns)


SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in key order; each own row is compared with its edited text and with the row after it."""
    held = None
    for batch in batches:
        ids, after, texts = (batch.column(c).to_pylist() for c in ("doc_id", "after", "text"))
        for a, b in pieces(texts, 4 * PIECE_CHARS):
            some = [t or "" for t in texts[a:b]]
            rows = list(zip(ids[a:b], after[a:b], some, sketches(some), strict=True))
            if held:
                rows.insert(0, held)
            held = rows[-1]
            pairs = [(x, y) for x, y in zip(rows[:-1], rows[1:], strict=True) if not x[1]]
            edited = [x[2][: len(x[2]) - len(x[2]) // 4] + y[2][: len(x[2]) // 4] for x, y in pairs]
            marks = sketches(edited)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([x[0] for x, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(x[2]) for x, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array([as_text(x[3]) for x, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array([as_text(m) for m in marks], pa.string()),
                    "near_edited": pa.array([likeness(x[3], m) for (x, _), m in zip(pairs, marks, strict=True)], pa.float64()),
                    "near_next": pa.array([likeness(x[3], y[3]) for x, y in pairs], pa.float64()),
                }
            )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited text and compare both, and the next document's.

    The edited text has its last quarter replaced by the start of the next document in ascending
    ``doc_id``; the first follows the last.  Null texts count as empty.  Rows with equal ids follow each
    other in the order of their texts.  Columns other than ``doc_id`` and ``text`` are not used.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return in_key_order(docs, "doc_id", ["doc_id", "text"]).mapInArrow(_compare, SCHEMA)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they change with an edit of each text's end."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
