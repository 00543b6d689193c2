"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` file.

Texts are split into words as the file's pre-tokenizer does.  All words that a
task has not met yet are merged together: an index maps each pair of neighbouring
tokens to all its positions, the pairs present are taken in ascending rank, and
each merge updates only the lists of the pairs around it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.textarrays import PIECE_CHARS, distinct, pieces
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
KEPT_WORDS = 700_000
"""A task forgets its encoded words beyond so many and encodes them anew when they return."""
# the split pattern of byte-level vocabularies; \s is spelt out as Unicode's White_Space
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of one file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain_added = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in spec["added_tokens"])
        if (model["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None) or not plain_added:
            raise ValueError("only byte-level BPE without normaliser, prefix space or special matching rules is supported")
        letters = byte_letters()
        byte = {c: bytes([b]) for b, c in enumerate(letters)}
        ids = model["vocab"]
        self.first = np.array([ids[c] for c in letters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left, self.right, self.whole = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).T
        pair = self.left << 32 | self.right
        self.rank = np.argsort(pair)
        self.pair = pair[self.rank]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: b"".join(byte[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.bytes = [self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)]
        names = sorted(self.special, key=lambda t: -len(t))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}  # ids of a space and what follows it up to the next space

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        token = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        positions: dict[int, list[np.ndarray]] = {}  # of each pair, by its rank
        ranks: list[int] = []

        def note(at: np.ndarray) -> None:
            """Put the pairs that start at these positions into the index."""
            pair = token[at] << 32 | token[after[at]]
            near = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            found = self.pair[near] == pair
            rank, at = self.rank[near[found]], at[found]
            order = np.argsort(rank, kind="stable")
            rank, at = rank[order], at[order]
            cut = np.flatnonzero(np.diff(rank)) + 1
            for begin, end in zip([0, *cut.tolist()], [*cut.tolist(), len(at)], strict=True):
                if begin < end:
                    r = int(rank[begin])
                    if r not in positions:
                        positions[r] = []
                        heappush(ranks, r)
                    positions[r].append(at[begin:end])

        note(np.flatnonzero(after >= 0))
        while ranks:
            r = heappop(ranks)
            at = distinct(np.concatenate(positions.pop(r)))
            at = at[(token[at] == self.left[r]) & (after[at] >= 0)]  # an earlier merge may have taken one of the two
            at = at[token[after[at]] == self.right[r]]
            if self.left[r] == self.right[r] and len(at) > 1:  # of overlapping pairs every other one, from the left
                start = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run = np.flatnonzero(start)[np.cumsum(start) - 1]
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            taken = after[at]
            token[at], token[taken] = self.whole[r], -1
            after[at] = follow = after[taken]
            before[follow[follow >= 0]] = at[follow >= 0]
            ahead = before[at]
            note(np.concatenate([at[follow >= 0], ahead[ahead >= 0]]))
        alive = token >= 0
        ids = token[alive].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(alive)[ends - 1]).tolist()] if words else [0]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _words(self, text: str) -> list[str]:
        if self.cut and self.cut.search(text):
            return [w for i, part in enumerate(self.cut.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]
        return WORD.findall(text)

    def learn(self, texts: list[str]) -> None:
        """Encode all that ``encode`` will look up for these texts and that is not known yet."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(text.split(" ")[1:])
        new = [x for x in new.difference(self.known) if x and not x[0].isspace() and not x[-1].isspace()]
        split = [WORD.findall(" " + x) for x in new]
        words = list(set().union(*split))
        ids = dict(zip(words, self.merge(words), strict=True))
        self.known.update((x, b"".join(map(ids.__getitem__, words))) for x, words in zip(new, split, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers.

        A space between two characters that are no white space always starts a word.  So what stands between
        two such spaces is looked up whole, and only texts with other white space around a space, or with
        special tokens, are split word by word.
        """
        self.learn(texts)
        out, split = [], {}
        for i, text in enumerate(texts):
            head, *rest = text.split(" ")
            ids = list(map(self.known.get, rest))
            if None in ids or head[-1:].isspace() or (self.cut and self.cut.search(text)):
                ids, head = [], None
            split[i] = self._words(text) if head is None else WORD.findall(head)
            out.append(b"".join(ids))
        words = list(set().union(*split.values()).difference(self.special))
        ids = dict(zip(words, self.merge(words), strict=True)) | {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        return [b"".join(map(ids.__getitem__, split[i])) + rest for i, rest in enumerate(out)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    """The vocabulary that was sent to this executor; kept for the worker's later tasks."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _each(name: str, make: Callable[[Vocabulary, list[str]], list[pa.Array]], columns: list[str], met: int):
    """Put ``make``'s columns in place of ``text``, a run of texts at a time.

    New words are encoded together for about ``met`` characters of text: more take less time, but more memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in pieces(texts, met):
                vocabulary.learn([t for t in texts[begin:end] if t])
                for a, b in pieces(texts[begin:end], 16 * PIECE_CHARS):
                    kept = [batch.column(c).slice(begin + a, b - a) for c in batch.schema.names if c != "text"]
                    made = make(vocabulary, [t or "" for t in texts[begin + a : begin + b]])
                    yield pa.RecordBatch.from_arrays([*kept, *made], names=[c for c in batch.schema.names if c != "text"] + columns)

    return run


def _send(spark: SparkSession, folder: str | None, name: str) -> None:
    ship_package(spark)
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encode(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids`` (array of int); null texts have no ids.

    ``folder`` holds the vocabulary file ``name``; by default it is the one that TOKENIZER_DIR names.
    A column that is already called ``ids`` is replaced.
    """
    _send(docs.sparkSession, folder, name)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ids")], "text")

    def make(vocabulary: Vocabulary, texts: list[str]) -> list[pa.Array]:
        found = vocabulary.encode(texts)
        ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))]

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(_each(name, make, ["ids"], 32 * PIECE_CHARS), ", ".join([*fields, "ids array<int>"]))


def round_trip(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Encode each text, decode its ids, and return the digests of both; null texts count as empty."""
    _send(docs.sparkSession, folder, name)

    def make(vocabulary: Vocabulary, texts: list[str]) -> list[pa.Array]:
        found = vocabulary.encode(texts)
        return [
            pa.array([len(x) // 4 for x in found], pa.int64()),
            pa.array([sha256(x).hexdigest() for x in found]),
            pa.array([sha256(vocabulary.decode(x).encode()).hexdigest() for x in found]),
        ]

    columns = ["n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_each(name, make, columns, 256 * PIECE_CHARS), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip(read_table(spark, tables_dir, "documents"))
