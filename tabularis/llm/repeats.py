"""Remove passages that repeat an earlier one, by hashing lines and parts of lines.

Lines are the units; a long line is cut further before each word whose hash is the
smallest of its neighbours', so a passage is cut the same way in the middle of any
line.  Units are compared in lower case without punctuation.  The digests are
grouped over the corpus, and the occurrence that comes first by document id and
place stays.  Later ones go, if together with their neighbours they make a run of at
least ``MIN_WORDS`` repeated words.  The units of a run may have occurred first in
different documents: parts of a copied passage are often older than the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.textarrays import U64, Words, code_points, mix, pieces, plain, powers
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

NEIGHBOURS = 4  # words on either side that a cut must be smaller than
MIN_WORDS = 20
UNITS = "doc_id bigint, copy int, unit int, start int, end int, words int, digest bigint, digest2 bigint"


def units_of(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The units of each text: its index, the unit's number, start, end, words and a 128-bit digest."""
    points, at = code_points(texts)
    words = Words(points, at)
    low = plain(points)
    named = np.concatenate([[0], np.cumsum(low != 0)])
    some = named[words.end] > named[words.start]  # words of punctuation only do not count
    hashes, start, end, text = words.hashes(low)[some], words.start[some], words.end[some], words.text[some]
    line = np.cumsum(points == 10)[start] if len(start) else start
    n = len(hashes)
    same = np.ones(n, bool)
    same[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    place = np.cumsum(same)
    cut = np.ones(n, bool)
    for j in range(1, NEIGHBOURS + 1):
        together = place[j:] == place[:-j]
        cut[j:] &= ~together | (hashes[j:] < hashes[:-j])
        cut[:-j] &= ~together | (hashes[:-j] <= hashes[j:])
    first = np.flatnonzero(cut | same)
    last = np.append(first[1:], n) - 1 if len(first) else first
    up, down = powers(n + 1)
    total = lambda h: np.add.reduceat(h * up[:n], first) * down[first] if n else h
    owner = text[first]
    return {
        "text": owner,
        "unit": np.arange(len(first)) - np.searchsorted(owner, owner),
        "start": start[first] - at[owner],
        "end": end[last] - at[owner],
        "words": last - first + 1,
        "digest": mix(total(hashes) + (last - first).astype(U64)),
        "digest2": mix(total(mix(hashes + U64(1)))),
    }


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.select(["doc_id", "copy"]), batch.column("text").to_pylist()
        for a, b in pieces(texts):
            found = units_of(texts[a:b])
            columns = ids.slice(a, b - a).take(pa.array(found.pop("text"))).columns
            columns += [pa.array(x.astype(np.int64) if x.dtype == U64 else x.astype(np.int32)) for x in found.values()]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", *found])


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    """The passages of ``repeated_spans``, with ``copy``, a hash that tells texts under one id apart."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("copy"), "text")
    units = docs.mapInArrow(_units, UNITS)
    place = F.struct("doc_id", "copy", "unit")
    first = units.groupBy("digest", "digest2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    later = units.join(first.filter("n > 1").drop("n"), ["digest", "digest2"]).filter(~place.eqNullSafe(F.col("first")))
    later = later.select("doc_id", "copy", "unit", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id"))
    order = Window.partitionBy("doc_id", "copy").orderBy("unit")
    later = later.withColumn("before", F.lag("unit").over(order)).filter("before is null or before < unit")  # repeated rows count once
    runs = later.withColumn("run", F.col("unit") - F.row_number().over(order)).groupBy("doc_id", "copy", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min_by("first_doc_id", "unit").alias("first_doc_id"), F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"),
    )
    return runs.filter(F.col("words") >= min_words).drop("run")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: doc_id, start, end (code points, end exclusive), words, first_doc_id and first_doc_ids.

    ``first_doc_ids`` are the documents that keep the passage's units, ``first_doc_id`` the one that keeps its
    first.  Runs of fewer than ``min_words`` words stay; with 0, every repeated unit goes.  Null and empty texts have none.  Rows with equal id and text count as one document; a null id comes first.
    """
    return _spans(docs, min_words).drop("copy")


def kept_parts(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """What stays of each document: all its columns, and ``parts``, an array of (start, text) at the original offsets.

    Documents with nothing to remove have one part; null texts have a null there.
    """
    of, copy, removed = (f"repeats: {c}" for c in ("doc_id", "copy", "removed"))  # names that no table has
    spans = _spans(docs, min_words).groupBy(F.col("doc_id").alias(of), F.col("copy").alias(copy)).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(removed))
    rows = docs.join(spans, docs["doc_id"].cast("bigint").eqNullSafe(F.col(of)) & (F.hash(docs["text"]) == F.col(copy)), "left")
    gone = F.coalesce(removed, F.array().cast("array<struct<start:int,end:int>>"))
    ends = F.concat(F.array(F.lit(0)), gone["end"])
    starts = F.concat(gone["start"], F.array(F.length("text")))
    part = lambda x: F.struct(x["0"].alias("start"), F.substr(docs["text"], x["0"] + 1, F.greatest(x["1"] - x["0"], F.lit(0))).alias("text"))
    parts = F.filter(F.transform(F.arrays_zip(ends.alias("0"), starts.alias("1")), part), lambda p: F.length(p["text"]) > 0)
    return rows.select(*[docs[c] for c in docs.columns if c != "parts"], parts.alias("parts"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of the documents that repeat an earlier document's."""
    return repeated_spans(read_table(spark, tables_dir, "documents"))
