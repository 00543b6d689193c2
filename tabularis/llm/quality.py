"""Quality rules: counts per document, and distance from how each language is normally written.

A text is described by two histograms: the classes its characters fall in, and
how often it uses its language's most common words.  Language references are the
average histograms of all labelled documents.  A text is kept when, for the
closest language, both histograms lie near the reference (Jensen-Shannon
distance).  Short texts scatter more, so the limits widen with ``1/sqrt(n)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.textarrays import U64, Words, code_points, mix, pieces, windows
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

CLASSES = ("other", "lower case", "upper case", "digit", "space", "sentence mark", "symbol")
SENTENCE_MARKS = ".,;:!?'\"()-"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
COMMON_WORDS = 50  # per language
CLASS_LIMIT, WORD_LIMIT, SPREAD = 0.17, 0.35, 1.0


@cache
def class_of() -> np.ndarray:
    """The class of each code point below 65,536."""
    table = np.zeros(65536, np.uint8)
    for i in range(65536):
        c = chr(i)
        if c.isspace():
            table[i] = 4
        elif c.isdigit():
            table[i] = 3
        elif c.isalpha():
            table[i] = 2 if c.isupper() else 1
        elif c in SENTENCE_MARKS:
            table[i] = 5
        elif i < 128:
            table[i] = 6
    return table


class Piece:
    """A run of texts with its words, and the class histogram of each text."""

    def __init__(self, texts: list[str | None]):
        self.n = len(texts)
        self.points, self.at = code_points(texts)
        self.words = Words(self.points, self.at)
        self.n_words = np.diff(self.words.first)
        self.hashes = self.words.hashes(self.points + np.uint32(1))
        kind = class_of()[np.minimum(self.points, 65535)]
        text = np.repeat(np.arange(self.n) * len(CLASSES), np.diff(self.at))
        self.classes = np.bincount(text + kind, minlength=self.n * len(CLASSES)).reshape(self.n, len(CLASSES))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many characters of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[self.at[1:]] - total[self.at[:-1]]

    def repeated_words(self) -> np.ndarray:
        """Words of each text that lie in a three-word window found twice or more in it."""
        hashes, begin, text = windows(self.hashes, self.words.first, 3)
        key = hashes ^ mix(text.astype(U64) + U64(1))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        covered = np.zeros(len(self.hashes), bool)
        for j in range(3):
            covered[begin[again] + j] = True
        return np.bincount(self.words.text[covered], minlength=self.n)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: each word's and character class's share of a text, summed over texts.  Classes are keys below 0."""
    for batch in batches:
        all_texts, all_langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for a, b in pieces(all_texts):
            piece = Piece(all_texts[a:b])
            names = sorted({x for x in all_langs[a:b] if x is not None})
            lang = np.array([names.index(x) if x is not None else -1 for x in all_langs[a:b]])
            keys, langs, shares = [], [], []
            for k in range(len(names)):
                mine = (lang == k) & (piece.n_words >= MIN_WORDS)
                part = piece.classes[mine] / piece.classes[mine].sum(1, keepdims=True)
                pick = mine[piece.words.text]
                word = piece.hashes[pick] >> U64(1)
                order = np.argsort(word)
                word = word[order]
                if not len(word):
                    continue
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                weight = (1 / np.maximum(piece.n_words, 1))[piece.words.text[pick]][order]
                keys.append(np.concatenate([-1 - np.arange(len(CLASSES)), [-100], word[first].astype(np.int64)]))
                shares.append(np.concatenate([part.sum(0), [mine.sum()], np.add.reduceat(weight, first)]))
                langs += [names[k]] * len(keys[-1])
            if keys:
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array(langs, pa.string()), "key": np.concatenate(keys), "share": np.concatenate(shares)}
                )


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: mean class histogram, the hashes of its common words in order, and their mean shares.

    Every document with a language and ``MIN_WORDS`` words counts once, whatever its length.  Every labelled
    language has a reference of fewer than 60 rows, so thousands of them are still small.
    """
    ship_package(docs.sparkSession)
    usage = docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(_usage, "lang string, key bigint, share double")
    usage = usage.groupBy("lang", "key").agg(F.sum("share").alias("share"))
    best = Window.partitionBy("lang", F.col("key") < 0).orderBy(F.desc("share"), "key")
    rows = usage.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= COMMON_WORDS).collect()
    size = {r["lang"]: r["share"] for r in rows if r["key"] == -100}
    usual = {lang: {} for lang in sorted(size, key=lambda x: (-size[x], x))}
    for r in rows:
        usual[r["lang"]][r["key"]] = r["share"] / size[r["lang"]]
    out = {}
    for lang, mine in usual.items():
        words = np.array(sorted(k for k in mine if k >= 0), np.int64)
        out[lang] = (np.array([mine.get(-1 - i, 0.0) for i in range(len(CLASSES))]), words, np.array([mine[k] for k in words.tolist()]))
    return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of ``p`` from the histogram ``q``."""
    q = np.broadcast_to(q, p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(bits.sum(1) / 2, 0, 1))


def distances(piece: Piece, references: dict) -> tuple[np.ndarray, np.ndarray]:
    """Each text's class and word distance from the closest language; 1 where nothing compares."""
    n = piece.n
    by_class, by_word = np.ones(n), np.ones(n)
    shares = piece.classes / np.maximum(piece.classes.sum(1, keepdims=True), 1)
    hashes = (piece.hashes >> U64(1)).astype(np.int64)
    for classes, words, usual in references.values():
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        counts = np.bincount(piece.words.text[hit] * len(words) + at[hit], minlength=n * len(words)).reshape(n, len(words))
        own = counts / np.maximum(piece.n_words, 1)[:, None]
        own = np.column_stack([own, 1 - own.sum(1)])
        word = jensen_shannon(own, np.append(usual, max(0, 1 - usual.sum())))
        kind = jensen_shannon(shares, classes)
        closer = word + kind < by_class + by_word
        by_class[closer], by_word[closer] = kind[closer], word[closer]
    return by_class, by_word


COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
VERDICT = f"{COUNTS}, base_failed boolean, kept boolean, class_distance double, word_distance double"


def judged(texts: list[str | None], references: dict) -> list[np.ndarray]:
    """The columns of ``VERDICT`` for each text."""
    piece = Piece(texts)
    symbol = np.zeros(129, np.int64)
    symbol[[ord(c) for c in SYMBOLS]] = 1
    letters = np.bincount(piece.words.text, weights=piece.words.end - piece.words.start, minlength=piece.n).astype(np.int64)
    repeats = piece.repeated_words().astype(np.int64)
    lines = np.array([repeated_lines(t) for t in texts], np.int64)
    failed = (piece.n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED * piece.n_words)
    by_class, by_word = distances(piece, references)
    wider = SPREAD / np.sqrt(np.maximum(piece.n_words, 1))
    usual = (by_class <= CLASS_LIMIT + wider) & (by_word <= WORD_LIMIT + wider) | (not references)
    symbols = piece.per_text(symbol[np.minimum(piece.points, 128)])
    return [piece.n_words, letters, symbols, lines, repeats, failed, usual & ~failed, by_class, by_word]


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, its distances and whether it is kept.

    Null texts have no words and fail; so does every text under ``MIN_WORDS`` words or with over half its
    words in repeated windows.  A null or unknown ``lang`` is no fault: any language's reference may match.
    Without any labelled document only the counts decide.  Other columns are not used.
    """
    references = language_references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in pieces(texts):
                names = [x.split()[0] for x in VERDICT.split(", ")]
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), *judged(texts[a:b], references)], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(judge, f"doc_id bigint, {VERDICT}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    references = language_references(docs)
    place = [x.split()[0] for x in VERDICT.split(", ")].index("kept")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            kept = [judged(texts[a:b], references)[place] for a, b in pieces(texts)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *kept])))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and the verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
