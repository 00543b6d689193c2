"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model over the letters of single
words.  The models lie in sorted arrays of n-gram hashes, with one column of
probabilities a language.  A text goes to the language with the lowest
cross-entropy per letter; as the models see one word at a time, each distinct
word of a run of texts is scored once.

The models learn from a bounded sample: ``SAMPLE`` labelled documents a language,
those with the smallest hashed ids.  Every labelled language has a model; each
``TOGETHER`` languages share arrays, as most n-grams are unknown to most languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.llm.textarrays import PIECE_CHARS, U64, Words, code_points, lower_letters, mix, pieces, powers, symbol_values
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

ORDER = 4
SAMPLE = 300
TOGETHER = 16
DISCOUNT = 0.75
ALPHABET = 1000  # an unseen letter is one of so many
EVIDENCE = 40  # letters that the score is based on, at most
REJECT_BITS = 1.0  # a text is accepted if a letter costs at most so much more than usual in its language
_STEP = 0x9E3779B97F4A7C15


@cache
def _letters() -> np.ndarray:
    """For each code point below 65,536 its lower case if it is a letter, else 0."""
    return np.where([chr(i).isalpha() for i in range(65536)], lower_letters(), 0).astype(np.uint32)


class Spelling:
    """The distinct words of a run of texts, letters only and in lower case, and which text uses which."""

    def __init__(self, texts: list[str | None]):
        points, at = code_points(texts)
        words = Words(points, at)
        low = _letters()[np.minimum(points, 65535)]
        for i in np.flatnonzero(points > 65535):
            low[i] = points[i] if chr(points[i]).isalpha() else 0
        kept = low != 0
        rank = np.concatenate([[0], np.cumsum(kept)])
        first, size = rank[words.start], rank[words.end] - rank[words.start]
        some = size > 0
        first, size, self.text, low = first[some], size[some], words.text[some], low[kept]
        up, down = powers(len(low) + 1)
        total = np.concatenate([[U64(0)], np.cumsum(symbol_values()[np.minimum(low, 65535)] * up[: len(low)], dtype=U64)])
        key = mix((total[first + size] - total[first]) * down[first])
        order = np.argsort(key)
        new = np.ones(len(key), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        self.use = np.empty(len(key), np.int64)
        self.use[order] = np.cumsum(new) - 1
        first, size = first[order[new]], size[order[new]]
        self.steps = size + 1  # letters and the word's end
        # each word after ORDER - 1 blanks (0) and closed by an end mark (1)
        begin = np.cumsum(self.steps + ORDER - 1) - size - 1
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        self.letters = np.zeros(int((self.steps + ORDER - 1).sum()), U64)
        self.letters[np.repeat(begin, size) + inside] = low[np.repeat(first, size) + inside]
        self.letters[begin + size] = 1
        self.word = np.repeat(np.arange(len(size)), self.steps)
        self.place = np.repeat(begin - np.cumsum(self.steps) + self.steps, self.steps) + np.arange(self.steps.sum())

    def grams(self) -> list[np.ndarray]:
        """For sizes 0 to ``ORDER``: a hash of the n-gram that ends at each place of ``letters``."""
        total = np.zeros(len(self.letters), U64)
        out = [total.astype(np.int64)]
        value, step = mix(self.letters + U64(1)), 1
        for k in range(1, ORDER + 1):
            total[k - 1 :] += value[: len(value) - k + 1] * U64(step)
            step = step * _STEP % 2**64
            out.append((mix(total + U64(k)) >> U64(1)).astype(np.int64))
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams per language, each with the hashes of its context and of its end."""
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            mine = [t for t, x in zip(texts, langs, strict=True) if x == lang]
            for a, b in pieces(mine, 8 * PIECE_CHARS):
                spelling = Spelling(mine[a:b])
                if not len(spelling.use):
                    continue
                times, grams, at = np.bincount(spelling.use)[spelling.word], spelling.grams(), spelling.place
                for k in range(1, ORDER + 1):
                    rows = pd.DataFrame({"gram": grams[k][at], "context": grams[k - 1][at - 1], "shorter": grams[k - 1][at], "n": times})
                    rows = rows.groupby(["gram", "context", "shorter"], as_index=False).sum()
                    yield pa.RecordBatch.from_pandas(rows.assign(lang=lang, size=np.int32(k))[["lang", "size", "gram", "context", "shorter", "n"]], preserve_index=False)


class Models:
    """Kneser-Ney models of all languages over common sorted arrays of hashes."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, size, gram, context, shorter and n."""
        self.langs = sorted(counts["lang"].unique())
        n_langs = len(self.langs)
        lang = counts["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy()
        self.grams, self.prob, self.contexts, self.rest = [], [], [], []
        if not n_langs:
            return
        below = np.full((1, n_langs), 1 / ALPHABET)
        below_keys = np.zeros(1, np.int64)
        for k in range(1, ORDER + 1):
            mine = (counts["size"] == k).to_numpy()
            rows, col = counts[mine], lang[mine]
            keys, first, at = np.unique(rows["gram"].to_numpy(), return_index=True, return_inverse=True)
            count = np.zeros((len(keys), n_langs))
            if k == ORDER:
                np.add.at(count, (at, col), rows["n"].to_numpy())
            else:  # how many different letters stand before it
                longer = (counts["size"] == k + 1).to_numpy()
                np.add.at(count, (np.searchsorted(keys, counts["shorter"].to_numpy()[longer]), lang[longer]), 1)
            contexts, place = np.unique(rows["context"].to_numpy()[first], return_inverse=True)
            total, kinds = np.zeros((len(contexts), n_langs)), np.zeros((len(contexts), n_langs))
            np.add.at(total, place, count)
            np.add.at(kinds, place, count > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower = below[np.searchsorted(below_keys, rows["shorter"].to_numpy()[first])]
            below = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[place] + rest[place] * lower
            below_keys = keys
            self.grams.append(keys)
            self.prob.append(np.log2(below))
            self.contexts.append(contexts)
            self.rest.append(np.log2(rest))
        top = np.zeros((len(below), n_langs))
        np.add.at(top, (at, col), rows["n"].to_numpy())
        self.usual = -(top * self.prob[-1]).sum(0) / np.maximum(top.sum(0), 1)  # bits a letter

    def bits(self, spelling: Spelling) -> np.ndarray:
        """Per distinct word and language: minus the bits that the word costs."""
        grams, at = spelling.grams(), spelling.place
        out = np.zeros((len(at), len(self.langs)))
        left = np.arange(len(at))
        for k in range(ORDER, 0, -1):
            keys = grams[k][at[left]]
            near = np.minimum(np.searchsorted(self.grams[k - 1], keys), len(self.grams[k - 1]) - 1)
            found = self.grams[k - 1][near] == keys
            out[left[found]] += self.prob[k - 1][near[found]]
            left = left[~found]
            context = grams[k - 1][at[left] - 1]
            near = np.minimum(np.searchsorted(self.contexts[k - 1], context), len(self.contexts[k - 1]) - 1)
            known = self.contexts[k - 1][near] == context
            out[left[known]] += self.rest[k - 1][near[known]]
        out[left] -= np.log2(ALPHABET)
        return np.add.reduceat(out, np.cumsum(spelling.steps) - spelling.steps)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: its language's index (-1 without letters), a score from 0 to 1, and whether it is accepted."""
        n = len(texts)
        best, score, accepted = np.full(n, -1), np.zeros(n), np.zeros(n, bool)
        spelling = Spelling(texts)
        if not len(spelling.use) or not self.langs:
            return best, score, accepted
        bits = self.bits(spelling)[spelling.use]
        letters = np.bincount(spelling.text, weights=spelling.steps[spelling.use], minlength=n)
        rate = np.stack([np.bincount(spelling.text, weights=b, minlength=n) for b in bits.T], 1) / np.maximum(letters, 1)[:, None]
        some = letters > 0
        top = rate.argmax(1)
        odds = np.exp2((rate - rate.max(1, keepdims=True)) * np.minimum(letters, EVIDENCE)[:, None])
        best[some] = top[some]
        score[some] = (1 / odds.sum(1))[some]
        accepted[some] = ((-rate.max(1) <= self.usual[top] + REJECT_BITS) & (score >= 0.5))[some]
        return best, score, accepted


class ManyModels(Models):
    """The models of several groups of languages as one."""

    def __init__(self, groups: list[Models]):
        self.groups = groups
        self.langs = [lang for g in groups for lang in g.langs]
        self.usual = np.concatenate([np.zeros(0), *[g.usual for g in groups]])

    def bits(self, spelling: Spelling) -> np.ndarray:
        return np.hstack([g.bits(spelling) for g in self.groups])


def fit(docs: DataFrame) -> Models:
    """Learn from the rows of ``docs`` with a text and a ``lang``; see the module for the sample's bound."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE)
    ids = ids.select("doc_id", "lang").distinct()
    sample = docs.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").select("text", "lang")
    counts = sample.mapInArrow(_count, "lang string, size int, gram bigint, context bigint, shorter bigint, n bigint")
    counts = saved(counts.groupBy("lang", "size", "gram", "context", "shorter").agg(F.sum("n").alias("n")), "letters")
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    groups = [langs[i : i + TOGETHER] for i in range(0, len(langs), TOGETHER)]
    return ManyModels([Models(counts.filter(F.col("lang").isin(g)).toPandas()) for g in groups])


def _predict(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.langs, "und"], object)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in pieces(texts, 2 * PIECE_CHARS):
                best, score, accepted = models.predict(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("held_out").slice(a, b - a), pa.array(names[best], pa.string()), score, accepted],
                    names=["doc_id", "held_out", "lang_pred", "score", "accepted"],
                )

    return predict


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict each text's language with models learnt from the documents that are not held out.

    ``und`` stands for a null text, one without letters, and any text if nothing could be learnt.  A null
    ``held_out`` counts as false.  Repeated rows are predicted alike.  Other columns are not used.
    """
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    models = docs.sparkSession.sparkContext.broadcast(fit(docs.filter(~F.col("held_out"))))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", "text")
    return rows.mapInArrow(_predict(models), "doc_id bigint, held_out boolean, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter, chosen by a checksum of the id, is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
