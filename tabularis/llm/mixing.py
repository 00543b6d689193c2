"""Mix sources to target weights by exact word budgets.

Each document gets a random key from the hash of its id.  Within a source the
keys define the order; distributed prefix sums of the word counts tell where the
source's budget ends.  A budget beyond the source's size takes whole repeats
first.  The order is cut into slices of about ``SLICE_ROWS`` documents by key
range, so no task holds a whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.sources.tables import read_table

WEIGHTS = (1, 2, 3)  # of the sources in order, repeating
MAX_REPEATS = 3
SLICE_ROWS = 2000
WORD = r"[^\x20\x09-\x0D]+"


def _key():
    """A random-looking number from 0 to 1 that depends on the id alone; a null id has one too."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id")), 11) / F.lit(float(2**53))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Share all words among the sources by weight; columns source, n_docs, source_size, target.

    Sources are ordered by code point, null last, and take ``weights`` in turn.  No target exceeds
    ``MAX_REPEATS`` times its source's size; what is left over goes to the others by weight.  With sources
    ordered by size per weight, the first ones are capped, and one common rate fills the rest.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    by_cap = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    cap = MAX_REPEATS * F.col("source_size")
    sources = sources.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(by_cap), F.lit(0))
    rate = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0)))
    sources = sources.withColumn("rate", rate)
    common = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate"))).over(everything)["rate"]
    target = F.least(common * F.col("weight"), cap.cast("double"))
    return sources.select("source", "n_docs", "source_size", target.alias("target"))


def budgets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken, key and middle.

    ``size`` counts words; a null text has none.  ``taken`` counts the words taken, repeats included, and
    sums to the source's target, rounded.  ``middle`` tells whether the last repeat reaches half the document.
    Repeated rows count as documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    sizes = saved(sizes.withColumn("key", _key()), "mix")
    share = targets(sizes, weights).withColumnRenamed("source", "of")
    rows = sizes.join(share, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("slice", F.floor(F.col("key") * F.ceil(F.col("n_docs") / SLICE_ROWS)))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    offsets = offsets.select(F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset"))
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.least(F.round("target").cast("bigint"), MAX_REPEATS * F.col("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rows = rows.withColumns({"before": before, "repeats": repeats}).withColumn("rest", budget - F.col("repeats") * F.col("source_size"))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return rows.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + last).cast("bigint").alias("taken"),
        "key", "repeats", ((last > 0) & (2 * last >= F.col("size"))).alias("middle"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Documents stay whole: the one at which a source's budget ends is taken if at least half of it fits.
    Only one cut a source is needed for that, so the texts are not shuffled.  Null texts have no words and stay if
    their place is before the cut; repeated rows share their fate, and an empty table stays empty.
    """
    of, times, cut, copy = (f"mix: {c}" for c in ("source", "repeats", "cut", "copy"))  # names that no table has
    cuts = budgets(docs, weights).groupBy("source").agg(
        F.max("repeats").alias(times), F.max(F.when(F.col("middle"), F.col("key"))).alias(cut)
    )
    cuts = saved(cuts.withColumnRenamed("source", of), "mix")
    copies = F.col(times) + F.when(_key() <= F.col(cut), 1).otherwise(0)
    rows = docs.join(cuts, docs["source"].cast("string").eqNullSafe(F.col(of))).filter(copies > 0)
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's share in a mix of all sources."""
    return budgets(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
