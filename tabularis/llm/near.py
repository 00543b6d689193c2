"""Near-duplicate documents by Order MinHash, verified by alignment.

A text's k-mers are its runs of five words, numbered by occurrence.  A sketch takes
the k-mers with the smallest hashes and keeps them in text order, so it agrees for
texts that share k-mers in the same order.  Texts that share a sketch are compared
with two of them; as near copies resemble each other, this joins most groups without
listing their pairs.  Where a group is still in several parts, each text is compared
with those of the other parts, unless the numbers of their words tell that they differ.
So any two near copies that share a sketch end in one class.  A comparison
aligns the words around the k-mers that both texts have once; where these do not
suffice, as in lists and logs, it takes the longest common subsequence of words.

Words are compared in lower case without punctuation.  Texts with the same words
are one from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.llm.textarrays import U64, Words, code_points, mix, pieces, plain, powers, windows
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

K = 5
SIMILAR = 0.8
SKETCHES = 16
TAKEN = 3  # k-mers in a sketch
BINS = 1024  # for the numbers of words by which unlike texts are told apart
BLOCK = 1 << 21
"""Words, and bins, of the texts that one task compares with another such block of their group."""
SLOTS = 64
"""The members of one group are spread over so many join keys."""
FILTER_BITS = 1 << 26
KEY = "near copies: row"  # a name that no table has
MASK_BITS = 1 << 28  # that an alignment keeps at once
FEW = 8  # places of a word that are marked one by one
SKETCH = "row bigint, doc_id bigint, words bigint, digest bigint, digest2 bigint, keys array<bigint>"


class Compared:
    """The words of a run of texts as hashes; words of punctuation only are left out."""

    def __init__(self, texts: list[str | None]):
        points, at = code_points(texts)
        words = Words(points, at)
        low = plain(points)
        named = np.concatenate([[0], np.cumsum(low != 0)])
        some = named[words.end] > named[words.start]
        self.hashes = words.hashes(low)[some]
        self.first = np.searchsorted(words.text[some], np.arange(len(texts) + 1))


def numbered(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make equal k-mers of one text differ by their occurrence."""
    own = keys ^ mix(text.astype(U64) + U64(1))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    nth = np.empty(len(own), np.int64)
    nth[order] = np.arange(len(own)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mix(keys + nth.astype(U64))


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``SKETCHES`` keys for each text (a row); texts without words have zeros."""
    keys, begin, text = windows(hashes, first, K)
    out = np.zeros((len(first) - 1, SKETCHES), U64)
    if not len(keys):
        return out
    keys = numbered(keys, text)
    at = np.searchsorted(text, np.arange(len(first)))
    has = np.flatnonzero(np.diff(at) > 0)
    starts, top = at[has], U64(2**64 - 1)
    row = np.searchsorted(has, text)
    for s in range(SKETCHES):
        value = mix(keys + U64(s * 0x632BE5AB + 1))
        names, places = [], []
        for _ in range(TAKEN):
            low = np.minimum.reduceat(value, starts)
            hit = np.flatnonzero(value == low[row])
            hit = hit[np.searchsorted(row[hit], np.arange(len(has)))]  # the first, should two be equal
            names.append(np.where(low == top, U64(0), keys[hit]))
            places.append(np.where(low == top, len(keys), hit))
            value[hit] = top
        order = np.argsort(np.stack(places), axis=0, kind="stable")
        ordered = np.take_along_axis(np.stack(names), order, 0)
        total = np.full(len(has), s + 1, U64)
        for name in ordered:
            total = mix(total + name)
        out[has, s] = total
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in pieces(texts):
            words = Compared(texts[a:b])
            up, down = powers(len(words.hashes) + 1)
            ends, sums = words.first, []
            for salt in (0, 1):
                total = np.concatenate([[U64(0)], np.cumsum(mix(words.hashes + U64(salt)) * up[: len(words.hashes)], dtype=U64)])
                sums.append(mix((total[ends[1:]] - total[ends[:-1]]) * down[ends[:-1]]).astype(np.int64))
            keys = sketches(words.hashes, words.first).astype(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, SKETCHES, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(a, b - a), batch.column("doc_id").slice(a, b - a), pa.array(np.diff(ends)), *sums, lists], names=["row", "doc_id", "words", "digest", "digest2", "keys"])


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer text's words that an alignment of the two matches; below ``SIMILAR`` it may be any bound.

    An alignment around anchors is quick and often enough.  If it is not, the words that both texts have,
    in any order, tell whether a better one can be.
    """
    longest = max(len(a), len(b))
    if min(len(a), len(b)) < SIMILAR * longest or min(len(a), len(b)) < K:
        return float(len(a) == len(b) and bool((a == b).all()))
    share = _anchored(a, b) / longest
    if share >= SIMILAR:
        return share
    _, word = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a, in_b = (np.bincount(x, minlength=word.max() + 1) for x in (word[: len(a)], word[len(a) :]))
    share = int(np.minimum(in_a, in_b).sum()) / longest
    return common_words(word[: len(a)], word[len(a) :]) / longest if share >= SIMILAR else share


def _anchored(a: np.ndarray, b: np.ndarray) -> int:
    """Words matched around k-mers that occur once in either text and ascend in both.

    Between two anchors the words are matched along the diagonal of the one before.
    """
    once = []
    for x in (a, b):
        keys, begin, _ = windows(x, np.array([0, len(x)]), K)
        order = np.argsort(keys)
        keys = keys[order]
        alone = np.ones(len(keys), bool)
        alone[1:] &= keys[1:] != keys[:-1]
        alone[:-1] &= keys[1:] != keys[:-1]
        once.append((keys[alone], begin[order][alone]))
    (ka, ia), (kb, ib) = once
    if not len(ka) or not len(kb):
        return int((a[: len(b)] == b[: len(a)]).sum())
    near = np.minimum(np.searchsorted(kb, ka), len(kb) - 1)
    both = kb[near] == ka
    i, j = ia[both], ib[near[both]]
    inside = np.abs(i - j) <= (1 - SIMILAR) * max(len(a), len(b))
    order = np.argsort(i[inside])
    i, j = i[inside][order], j[inside][order]
    while len(j) > 1 and (falling := j[1:] < j[:-1]).any():  # drop anchors that cross, until all ascend
        crossing = np.zeros(len(j), bool)
        crossing[1:] |= falling
        crossing[:-1] |= falling
        i, j = i[~crossing], j[~crossing]
    if not len(i):
        return 0
    place = np.arange(len(a))
    after = np.searchsorted(i, place, side="right")
    other = place + (j - i)[np.maximum(after - 1, 0)]
    ok = (other >= 0) & (other < np.append(j, len(b))[after])  # no word of b is matched twice
    return int((ok & (a == b[np.clip(other, 0, len(b) - 1)])).sum())


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.

    Bit i of ``row`` is 0 where the length grows with word i of ``a``, so one addition advances all of ``a``.
    """
    order = np.argsort(a, kind="stable")
    words, place = np.unique(b, return_inverse=True)
    first, last = (np.searchsorted(a[order], words, side=side).tolist() for side in ("left", "right"))
    every = (1 << len(a)) - 1

    @lru_cache(maxsize=MASK_BITS // len(a) + 1)
    def places(word: int) -> int:
        own = order[first[word] : last[word]]
        if len(own) <= FEW:
            return sum(1 << i for i in own.tolist())
        bits = np.zeros(len(a), np.uint8)
        bits[own] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    row = every
    for word in place.tolist():
        hit = row & places(word)
        row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell whether each text is a near copy of the one it is compared with.

    Rows come in the order of ``first``, so its text is parsed once for all that are compared with it.
    """
    known, words = None, None
    for batch in batches:
        firsts = batch.column("first").to_pylist()
        like = np.zeros(len(firsts), bool)
        texts = batch.column("text").to_pylist()
        for a, b in pieces(texts):
            own = Compared(texts[a:b])
            for k in range(a, b):
                if firsts[k] != known:
                    known, words = firsts[k], Compared([batch.column("first_text")[k].as_py()]).hashes
                like[k] = alignment(own.hashes[own.first[k - a] : own.first[k - a + 1]], words) >= SIMILAR
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("first"), pa.array(like)], names=["row", "first", "like"])


def _other_parts(block: pa.Table) -> pa.Table:
    """Links between near copies in different parts of a group; with two blocks, between one and the other.

    No alignment matches more words than both texts have in common by the numbers in each bin.  Texts that also
    share an earlier sketch are left to the group of that one.
    """
    hashes = []
    texts = block.column("text").to_pylist()
    for a, b in pieces(texts):
        own = Compared(texts[a:b])
        hashes.extend(own.hashes[x:y] for x, y in pairwise(own.first.tolist()))
    order = np.argsort([len(h) for h in hashes], kind="stable")
    hashes = [hashes[k] for k in order]
    size = np.array([len(h) for h in hashes])
    row, part, side = (block.column(c).to_numpy()[order] for c in ("row", "part", "side"))
    part, two = part.copy(), len(np.unique(side)) > 1
    earlier = np.array(block.column("earlier").to_pylist(), np.int64).reshape(len(row), -1)[order]
    bins = np.stack([np.bincount((h % U64(BINS)).astype(np.int64), minlength=BINS).astype(np.min_scalar_type(size[-1])) for h in hashes])
    links = []
    for k, upto in enumerate(np.searchsorted(size, size / SIMILAR + 1, side="right").tolist()):
        other = k + 1 + np.flatnonzero((part[k + 1 : upto] != part[k]) & ((side[k + 1 : upto] != side[k]) | (not two)))
        other = other[~(earlier[other] == earlier[k]).any(axis=1)]
        common = np.minimum(bins[other], bins[k]).sum(axis=1) / size[other]
        best = np.argsort(-common, kind="stable")
        for j in other[best[common[best] >= SIMILAR]].tolist():
            if part[j] != part[k] and alignment(hashes[k], hashes[j]) >= SIMILAR:
                links.append((row[k], row[j]))
                part[part == part[j]] = part[k]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"row": a, "first": b})


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links``, pairs of nodes: one row for each linked node, with the smallest of its component.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest of them; stars remain
    after about as many rounds as the logarithm of the longest chain.
    """
    edges = links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    # rows of one node lie together, so that neither step shuffles them again
    lowest = lambda pairs: pairs.repartition("a").distinct().withColumn("low", F.min("b").over(Window.partitionBy("a")))
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        large = lowest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"), (F.col("low") < F.col("a")).alias("moved"))
        small = lowest(large.select("a", "b", "moved"))
        moved = (F.col("moved") | (F.col("low") < F.col("b"))).alias("moved")
        pairs = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("pair")
        edges = saved(small.select(moved, pairs).select("pair.a", "pair.b", "moved").filter("a <> b"), "links")
        if edges.filter("moved").isEmpty():  # then each node is there once
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``row`` is not in ``ids``, before they are shuffled for an exact join.

    The ids set bits in a table of fixed size that every task gets; the more ids, the more other rows pass.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    set_bits = ids.select(slot("row").alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[set_bits["at"].to_numpy(np.int64)] = set_bits["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return docs.filter(is_set(slot("row")))


def compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (row, first) with ``like``: whether the two texts are near copies."""
    docs = maybe_among(docs, pairs.select("row").union(pairs.select("first"))).select("row", "text")
    both = pairs.join(docs, "row").join(docs.select(F.col("row").alias("first"), F.col("text").alias("first_text")), "first")
    return saved(both.select("row", "first", "text", "first_text").mapInArrow(_verify, "row bigint, first bigint, like boolean"), "compared")


def with_ends(keys: DataFrame) -> DataFrame:
    """Pairs (row, first) of each text with the smallest and the largest row that share one of its keys (row, place, key).

    A popular key's texts are joined with these two in ``SLOTS`` portions.
    """
    keys = keys.withColumn("slot", F.pmod(F.xxhash64("row"), F.lit(SLOTS)))
    portions = keys.groupBy("place", "key", "slot").agg(F.min("row").alias("low"), F.max("row").alias("high"))
    groups = portions.groupBy("place", "key").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list("slot").alias("slots"))
    groups = groups.filter("low < high").select("place", "key", "low", "high", F.explode("slots").alias("slot"))
    inner = F.when(F.col("row") == F.col("high"), F.array("low")).otherwise(F.array("low", "high"))
    return keys.join(groups, ["place", "key", "slot"]).filter("row <> low").select("row", F.explode(inner).alias("first")).distinct()


def between_parts(texts: DataFrame, found: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (row, first) of near copies that share a sketch but lie in different components of ``found``.

    Large groups are cut into blocks, and each two blocks are compared in a task of their own.
    """
    parts = texts.join(found, texts["row"] == found["node"], "left").withColumn("part", F.coalesce("component", "row"))
    members = parts.select("row", "part", "words", "keys", F.posexplode("keys").alias("place", "key"))
    size = F.ceil(F.sum(F.col("words") + BINS) / BLOCK).cast("int").alias("blocks")
    groups = members.groupBy("place", "key").agg(F.min("part").alias("low"), F.max("part").alias("high"), size).filter("low < high")
    members = members.join(groups.select("place", "key", "blocks"), ["place", "key"]).withColumn("side", F.expr("cast(pmod(xxhash64(row), blocks) as int)"))
    members = saved(members.select("row", "part", "place", "key", "side", "blocks", F.expr("slice(keys, 1, place)").alias("earlier")), "parts")
    members = members.join(maybe_among(docs, members.select("row")).select("row", "text"), "row")
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    blocks = members.groupBy("place", "key", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"))
    return saved(blocks.applyInArrow(_other_parts, "row bigint, first bigint"), "between")


def joined(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Components (node, component) of near copies among ``texts`` (row, words and keys); ``docs`` has their row and text."""
    texts = texts.filter(F.col("words") >= K)
    keys = texts.select("row", F.posexplode("keys").alias("place", "key"))
    # two sketches together part the texts that share no more than a passage
    pair = [F.xxhash64(F.col("keys")[i], F.col("keys")[i + 1]) for i in range(0, SKETCHES, 2)]
    keys = keys.union(texts.select("row", F.posexplode(F.array(*pair)).alias("place", "key")).withColumn("place", F.col("place") + SKETCHES))
    found = components(compared(saved(with_ends(keys), "pairs"), docs).filter("like").select("row", "first"))
    more = between_parts(texts, found, docs)
    return found if more.isEmpty() else components(found.union(more))


def _classes(docs: DataFrame) -> DataFrame:
    """Each document's row key, doc_id and class: the smallest id in it (class_id) and the row that stands for it (keep)."""
    ship_package(docs.sparkSession)
    docs = docs.select(_row().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = saved(docs.mapInArrow(_sketch, SKETCH), "sketches")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("least")
    texts = saved(marks.groupBy("digest", "digest2").agg(F.min("row").alias("row"), least, F.first("words").alias("words"), F.first("keys").alias("keys")), "texts")
    found = joined(docs, texts.select("row", "words", "keys"))
    parts = texts.join(found, texts["row"] == found["node"], "left").select("digest", "digest2", "least", F.coalesce("component", "row").alias("part"))
    parts = saved(parts.withColumn("slot", F.pmod("digest", F.lit(SLOTS))), "parts")
    low = parts.groupBy("part", "slot").agg(F.min("least").alias("low")).groupBy("part").agg(F.min("low").alias("low"), F.collect_list("slot").alias("slots"))
    classes = parts.join(low.select("part", "low", F.explode("slots").alias("slot")), ["part", "slot"]).select("digest", "digest2", F.col("low.doc_id").alias("class_id"), F.col("low.row").alias("keep"))
    return marks.join(classes, ["digest", "digest2"]).select("row", "doc_id", "class_id", "keep")


def _row():
    """Tells documents apart by id and text."""
    return F.xxhash64("doc_id", "text")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Each document's class: doc_id and class_id, the smallest id of its group of near copies (its own if alone).

    Null and empty texts form one class, as do texts of marks only.  Texts under five words are joined only if
    their words are equal.  Repeated rows have one result each; so have different texts under one id.
    """
    return _classes(docs).select("doc_id", "class_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id (null last).

    Different texts under one id are judged apart; of rows with equal id and text one is kept.
    """
    rows = docs.withColumn(KEY, _row())
    first = _classes(docs).filter("row = keep").select(F.col("row").alias(KEY)).distinct()
    return rows.join(first, KEY, "left_semi").dropDuplicates([KEY]).select(*[rows[c] for c in docs.columns])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
