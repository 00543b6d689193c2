"""Which tokens of two vocabularies stand for the same bytes of a text.

Every text is encoded whole by both tokenizers.  Where a token that begins with a
space starts at the same byte in both, the text is cut; what lies between two cuts,
mostly a word, is a window.  Windows recur all over a corpus, so a task keeps each
one's alignment under its two tuples of token ids and only aligns new ones.

Two tokens are linked if they share a byte.  A link counts by the number of
documents that have it, which tells the usual counterpart of a token from chance.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.bpe import byte_letters
from tabularis.llm.tables import saved
from tabularis.llm.textarrays import PIECE_CHARS, pieces
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
KEPT_WINDOWS = 300_000
"""A task forgets its windows beyond so many and aligns them anew when they return."""
BROADCAST_PAIRS = 4_000_000
"""The counts of token pairs are sent to all tasks if they are no more than this; else they are joined by shuffling."""
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the split of byte-level vocabularies


class ByteTokens:
    """A byte-level vocabulary: each token's bytes by id, and encoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(t) for t in texts]


class PieceTokens:
    """A vocabulary of pieces that writes a space as U+2581 and puts one before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        piece = [self.model.id_to_piece(i) for i in ids]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, piece, strict=True)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Windows:
    """Alignments of the windows met so far, as flat arrays over all of them."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.length = [np.array([len(t) for t in x.bytes]) for x in (a, b)]
        self.spaced = [np.array([t[:1] == b" " for t in x.bytes]) for x in (a, b)]
        # how a group's list shows each token: before another of its side, and as the last one
        self.shown = [f"{i}{after}" for x, last in ((a, "|"), (b, ";")) for i in range(len(x.bytes)) for after in (",", last)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []  # each group followed by a semicolon
        self.counts = np.zeros((0, 2), np.int64)  # of groups and links
        self.links = np.zeros(0, np.int64)  # token pairs, as a * (ids of the other side) + b

    def learn(self, new: list[tuple[bytes, bytes]]) -> None:
        """Align new windows, laid end to end: each stretch between two token ends, of either side, is one link."""
        a, b = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in zip(*new, strict=True))
        end_a, end_b = np.cumsum(self.length[0][a]), np.cumsum(self.length[1][b])
        ends = np.union1d(end_a, end_b)
        i, j = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        closed = (end_a[i] == ends) & (end_b[j] == ends)  # both tokens end here, and with them a group
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[i[closed]] = last_b[j[closed]] = 1
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        order = np.argsort(group, kind="stable")
        shown = np.concatenate([2 * a + last_a, 2 * (b + len(self.a.bytes)) + last_b])[order]
        shown = list(map(self.shown.__getitem__, shown.tolist()))

        tokens = np.cumsum([(len(x) + len(y)) // 4 for x, y in new])
        of_a = np.cumsum([len(x) // 4 for x, _ in new]) - 1  # each window's last token
        links = np.searchsorted(ends, end_a[of_a], side="right")
        groups = np.cumsum(last_a)[of_a]
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        self.groups.extend("".join(shown[x:y]) for x, y in pairwise([0, *tokens.tolist()]))
        self.counts = np.concatenate([self.counts, np.stack([np.diff(groups, prepend=0), np.diff(links, prepend=0)], 1)])
        self.links = np.concatenate([self.links, a[i] * len(self.b.bytes) + b[j]])

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[tuple[bytes, bytes]]]:
        """Where each window starts in ``a``, and its two tuples of ids; ``a`` and ``b`` spell the same texts end to end."""
        starts, places = [], []
        for ids, length, spaced in zip((a, b), self.length, self.spaced, strict=True):
            start = np.cumsum(length[ids]) - length[ids]
            places.append(np.flatnonzero(spaced[ids]))
            starts.append(start[places[-1]])
        other = np.searchsorted(starts[1], starts[0])
        shared = np.append(starts[1], -1)[other] == starts[0]
        first, tuples = places[0][shared], []
        for ids, at in ((a, first), (b, places[1][other[shared]])):
            raw, ends = ids.astype(np.int32).tobytes(), (4 * np.append(at, len(ids))).tolist()
            tuples.append([raw[x:y] for x, y in pairwise(ends)])
        return first, list(zip(*tuples, strict=True))

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row for each text: numbers of tokens, groups and links, the groups' digest, and its different links."""
        spelt = [f" {t}" if t else "" for t in texts]
        a, b = self.a.encode(spelt), self.b.encode([t or "" for t in texts])
        for k, text in enumerate(spelt):
            if b"".join(map(self.b.bytes.__getitem__, b[k])) != text.encode():  # tokens of ``a`` are cut from the text's own bytes
                a[k], b[k] = [], []
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a, b))
        flat = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b))]
        first, keys = self.cut(*flat)
        if len(self.known) > KEPT_WINDOWS:
            self.forget()
        if new := set(keys).difference(self.known):
            self.learn(list(new))
        window = list(map(self.known.__getitem__, keys))
        at = np.searchsorted(first, np.cumsum(np.append(0, n_a)))  # of each text's first window
        digests = []
        for begin, end in pairwise(at.tolist()):
            digests.append(sha256("".join(map(self.groups.__getitem__, window[begin:end]))[:-1].encode()).hexdigest() if begin < end else "")
        window = np.array(window, np.int64)
        total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(self.counts[window], axis=0)])
        n_groups, n_links = (total[at[1:]] - total[at[:-1]]).T
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(digests), self._links(window, n_links)],
            names=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
        )

    def _links(self, window: np.ndarray, n_links: np.ndarray) -> pa.Array:
        """The different links of each text, with the number of times they occur there."""
        count = self.counts[window, 1]
        start = np.cumsum(self.counts[:, 1]) - self.counts[:, 1]
        place = np.repeat(start[window] - np.cumsum(count) + count, count) + np.arange(count.sum())
        size = len(self.a.bytes) * len(self.b.bytes)
        both = np.sort(np.repeat(np.arange(len(n_links)), n_links) * size + self.links[place])
        begin = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
        times = np.diff(np.append(begin, len(both)))
        text, pair = np.divmod(both[begin], size)
        a, b = np.divmod(pair, len(self.b.bytes))
        ends = np.searchsorted(text, np.arange(len(n_links) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(a << 32 | b), pa.array(times, pa.int64())], names=["pair", "times"])
        return pa.ListArray.from_arrays(ends, values)


@lru_cache(maxsize=1)
def _windows(a: str, b: str) -> Windows:
    """The two vocabularies that were sent to this executor; kept for the worker's later tasks."""
    return Windows(ByteTokens(SparkFiles.get(a)), PieceTokens(SparkFiles.get(b)))


def align(docs: DataFrame, folder: str | None = None, a: str = BYTE_VOCABULARY, b: str = PIECE_VOCABULARY) -> DataFrame:
    """Align the tokens of both vocabularies in each text.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of ``a1,a2|b1;a3|b2``, ids between common ends) and
    links, an array of (pair, times) with the pair of ids as a << 32 | b.  Null and empty texts, and those that a
    vocabulary cannot spell exactly, have no tokens.  Repeated rows have a result each.

    ``folder`` holds both vocabulary files; by default it is the one that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    for name in (a, b):
        docs.sparkSession.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(a, b)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in pieces(texts, 4 * PIECE_CHARS):
                made = windows.align(texts[begin:end])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, end - begin), *made.columns], names=["doc_id", *made.schema.names])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    return docs.mapInArrow(run, f"{counts}, links array<struct<pair:bigint,times:bigint>>")


def pair_counts(rows: DataFrame) -> DataFrame:
    """For each linked pair of ids the number of documents that have it, and whether its first id has none in more: pair, n, best."""
    counts = rows.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = saved(counts, "pairs")
    top = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("top"))
    return counts.withColumn("a", F.shiftright("pair", 32)).join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def rate_links(rows: DataFrame) -> DataFrame:
    """Rows of ``align`` with n_best, the links that are their first id's most usual one, and count_sum over all links."""
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = saved(pair_counts(rows), "pairs")
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    links = rows.select("row", F.inline("links")).join(counts, "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    return rate_links(align(read_table(spark, tables_dir, "documents")))
