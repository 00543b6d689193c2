"""Test passages in training documents, found through a positional inverted index; DataFrame functions only.

A test item is cut into windows of ``WIDTH`` consecutive words.  The index lists the
documents and positions of the terms that are rarest, over all documents, in some
window.  For each window the list of its rarest term gives the places where the
window may begin; the list of the next term, moved by its offset, must agree.  What
is left is compared with the document's own words: exact phrases count as hits, and
windows most of whose words stand close together as proximity matches.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTH = 10
SLOP = 3
"""So many words may the two rarest terms of a proximity match be off."""
SHARE = 0.8
"""Least share of a window's different words that a proximity match has."""
BROADCAST_TERMS = 1_000_000
"""The terms to look up are sent to all tasks if they are no more than this; else they are joined by shuffling."""


def words(text: str) -> Column:
    """The words of a column; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def windows(items: DataFrame) -> DataFrame:
    """The different windows of all items: window (its words) and items (sorted ids); short items are one window."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).filter(F.size("words") > 0)
    begin = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WIDTH + 1))
    cut = F.transform(begin, lambda i: F.slice("words", i, F.lit(WIDTH)))
    return rows.select("item_id", F.explode(cut).alias("window")).groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def with_rare_terms(tests: DataFrame, docs: DataFrame) -> DataFrame:
    """``tests`` with the two terms of each window that are rarest in ``docs``, as term, offset, next and next_offset.

    ``next`` is null where a window has but one term.  Windows with a term that no document has are left out.
    """
    terms = tests.select("window", F.posexplode("window").alias("offset", "term"))
    terms = terms.groupBy("window", "term").agg(F.min("offset").alias("offset"))
    counts = docs.select(F.explode(words("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    ranked = terms.join(counts.join(terms.select("term").distinct(), "term", "left_semi"), "term", "left")
    ranked = ranked.groupBy("window").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("by_count"))
    first, second = F.col("by_count")[0], F.get("by_count", F.lit(1))
    ranked = ranked.filter(first["n"] > 0).select(
        "window", first["term"].alias("term"), first["offset"].alias("offset"), second["term"].alias("next"), second["offset"].alias("next_offset")
    )
    return tests.join(ranked, "window")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of ``terms``: term, row (of ``row_key``) and pos, from 0."""
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
    return docs.select(row_key(), F.posexplode(words("text")).alias("pos", "term")).join(terms, "term")


def row_key() -> Column:
    """Tells documents apart; should two share a key, their words still decide."""
    return F.xxhash64("doc_id", "text").alias("row")


def candidates(index: DataFrame, tests: DataFrame) -> DataFrame:
    """Where windows may stand: row, start (may be negative near a text's beginning) and id of the window."""
    begun = index.join(tests.select("id", "term", "offset", "next", "next_offset"), "term")
    begun = begun.select("row", (F.col("pos") - F.col("offset")).alias("start"), "id", "next", "next_offset")
    single = begun.filter("next is null").select("row", "start", "id")
    span = 2 * SLOP + 1
    expected = F.col("start") + F.col("next_offset")
    bins = F.array_distinct(F.array(F.floor((expected - SLOP) / span), F.floor((expected + SLOP) / span)))
    begun = begun.filter("next is not null").select("row", "start", "id", F.col("next").alias("term"), expected.alias("expected"), F.explode(bins).alias("bin"))
    other = index.select("row", "term", F.floor(F.col("pos") / span).alias("bin"), "pos")
    met = begun.join(other, ["row", "term", "bin"]).filter(F.abs(F.col("pos") - F.col("expected")) <= SLOP)
    return single.union(met.select("row", "start", "id")).distinct()


def covered(spans: Column) -> Column:
    """Number of words in the union of spans (start, n), which are sorted."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["n"]
        more = F.greatest(F.lit(0), end - F.greatest(done["end"], span["start"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["total"] + more).alias("total"))

    return F.aggregate(spans, zero, add, lambda x: x["total"])


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with the test items.

    Returns doc_id, n_words, n_hit (words inside an exact window), items (sorted ids of the items with such windows) and
    near_items (those with a proximity match only).  Repeated documents have a result each; null texts have no words.
    Items without an id share the id ''; items with equal ids count as one.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    tests = saved(with_rare_terms(saved(windows(items), "windows"), docs).withColumn("id", F.monotonically_increasing_id()), "tests")
    terms = tests.select("term").union(tests.select("next")).filter("term is not null").distinct()
    found = candidates(saved(postings(docs, saved(terms, "terms")), "postings"), tests)
    found = found.join(tests.select("id", "window", "items"), "id")
    found = saved(found.groupBy("row").agg(F.collect_list(F.struct("start", "window", "items")).alias("found")), "found")

    rows = docs.select("doc_id", row_key(), words("text").alias("words")).join(found, "row", "left")
    part = lambda m, more: F.slice("words", F.greatest(F.lit(0), m["start"] - more) + 1, F.size(m["window"]) + 2 * more)
    exact = F.filter("found", lambda m: (m["start"] >= 0) & (part(m, 0) == m["window"]))
    close = lambda m: F.size(F.array_intersect(m["window"], part(m, SLOP))) >= SHARE * F.size(F.array_distinct(m["window"]))
    ids = lambda found: F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda m: m["items"]))))
    none = F.array().cast("array<string>")
    rows = rows.select("doc_id", F.size("words").cast("bigint").alias("n_words"), exact.alias("exact"), ids(F.filter("found", close)).alias("near"))
    spans = F.array_sort(F.transform("exact", lambda m: F.struct(m["start"].alias("start"), F.size(m["window"]).alias("n"))))
    rows = rows.select("doc_id", "n_words", F.coalesce(covered(spans), F.lit(0)).alias("n_hit"), F.coalesce(ids(F.col("exact")), none).alias("items"), "near")
    return rows.select("doc_id", "n_words", "n_hit", "items", F.coalesce(F.array_except("near", "items"), none).alias("near_items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the test items, and in how many of them."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
