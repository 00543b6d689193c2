"""Operators on single texts, against brute force, exact round trips and held-out accuracy.

All texts here, credentials included, are made up for the tests.
"""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabularis.llm import bpe, fingerprints, language, quality, secrets

ODD = [None, "", " ", "a", "\n\n", "word", "a  b \n c", "<|endoftext|> x", "日本語 😀 text", "aaaaaaaa " * 40, "the cat sat. " * 3000, "same text", "same text"]
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, spans string, ids string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and columns whose names the operators use themselves."""
    rows = [(i, t, None, None, "x", "x", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "en", "s", "x", "x", "x")], SCHEMA)


def test_fingerprints_of_edited_texts(odd):
    docs = odd.filter("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, text in enumerate(ODD):
        text, after = text or "", ODD[(i + 1) % len(ODD)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1
    assert got[11]["fingerprint"] == got[12]["fingerprint"] and got[11]["near_next"] == 1


def test_phrases_do_not_depend_on_their_offset():
    rng = np.random.default_rng(1)
    shared = "".join(rng.choice(list("abcdefgh "), 4000))
    a, b = fingerprints.sketches([shared, "some other start " + shared])
    assert fingerprints.likeness(a, b) > 0.9


def test_likeness_changes_steadily_with_the_number_of_phrases():
    fine, names = np.arange(16, dtype=np.uint32), np.arange(48, dtype=np.uint32)
    likes = [fingerprints.likeness((fine, names[:n]), (fine + 100, names[:n])) for n in range(1, 49)]
    assert np.all(np.diff(likes) > 0) and max(np.diff(likes[4:])) < 0.1 and likes[-1] > 0.99


def test_long_keys_count_wherever_their_digit_stands(spark):
    """The credentials are made up for this test."""
    key = "q" * 150 + "B" * 20 + "7"
    rows = spark.createDataFrame([(1, f"user=someone {key}"), (2, f"user=someone {key[:-1]}")], "doc_id int, text string")
    assert {r["doc_id"]: len(r["spans"]) for r in secrets.scan(rows).collect()} == {1: 2, 2: 0}


def test_tokens_equal_the_library(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    got = bpe.encode(odd).select("doc_id", "ids").collect()
    assert len(got) == len(ODD) + 2
    for r in got:
        if r["doc_id"] is not None:
            assert r["ids"] == library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
    for r in bpe.round_trip(odd.filter("doc_id is not null")).collect():
        assert r["decoded_sha256"] == hashlib.sha256((ODD[r["doc_id"]] or "").encode()).hexdigest()


def test_quality_counts(odd):
    got = {r["doc_id"]: r for r in quality.judge_documents(odd).collect()}
    for i, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        three = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {t for t in three if three.count(t) > 1} if len(three) < 99 else set(three)
        covered = {k + j for k, t in enumerate(three) if t in twice for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert not got[i]["kept"]


def test_languages_of_held_out_documents(spark, tables, odd):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 2
    got = language.identify(docs, held).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.95
    assert {r["lang_pred"] for r in language.identify(odd.filter("text is null or trim(text) = ''"), F.lit(False)).collect()} == {"und"}


def test_linked_credentials_are_reported_only_together(spark):
    key = "Zk3vQ9xT7bLm2Rw8Yc5Np1Hd6Jf4Gs0A"
    texts = [f"user_id = robot1 and {key} for https://db.example.org/main", f"only {key} here", "token=abc secret:token:abcdefg", None, "api_key = 'abcdef123'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in secrets.scan(rows.union(rows)).collect()}
    names = lambda i: [secrets.KINDS[s["kind"]] for s in got[i]["spans"]]
    assert names(0) == ["identifier", "key", "endpoint"]
    assert (names(1), names(2), names(3), names(4)) == ([], [], [], ["assign"])
    clean = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert (clean[1], clean[3], clean[4]) == (texts[1], None, "[SECRET]'")
