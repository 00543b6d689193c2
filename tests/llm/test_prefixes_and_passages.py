"""Conversation tries, test passages and token alignment, against plain Python.  All texts are made up for the tests."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabularis.llm import alignment, benchmarks, trie

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(ids) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def plain_trie(rows) -> dict:
    """Every node's values by (conv_id, depth), found by walking all prefixes."""
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in convs.items()}
    shared = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        shared[c] = turns.get(c - c % 20, [])[:h] + own[h:]
    members = defaultdict(list)
    for c in sorted(shared):
        for d in range(len(shared[c]) + 1):
            members[tuple(shared[c][:d])].append(c)
    out, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        kids = [k for k in members if len(k) == len(node) + 1 and k[:-1] == node]
        own = (len(members[node]) - 1) * len(SPACED.findall(node[-1][1])) if node else 0
        below[node] = (sum(below[k][0] for k in kids) or 1, own + sum(below[k][1] for k in kids))
        parent = members[node[:-1]][0] if node else None
        ends = digest(c for c in members[node] if len(shared[c]) == len(node))
        out[members[node][0], len(node)] = (parent, len(members[node]), len(kids), *below[node], ends)
    return out


@pytest.mark.parametrize("slice_turns", [trie.SLICE, 4])
def test_trie_of_conversations(spark, monkeypatch, slice_turns):
    monkeypatch.setattr(trie, "SLICE", slice_turns)
    rng = np.random.default_rng(5)
    rows = [(c, t, "user" if t % 2 else None, f"say {rng.integers(2)} again") for c in range(45) if c != 20 for t in range(rng.integers(1, 7))]
    rows += [(60, t, "user", f"long talk {t}") for t in range(40)]  # one long chain
    rows += [(61, None, "b", None), (61, None, "a", "x  y"), (61, 3, "a", "z"), (61, 3, "a", "z"), (7, 0, "user", "")]
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, node string, place string")
    table = table.union(table.limit(1).withColumn("conv_id", F.lit(None).cast("bigint")))
    got = {(r[0], r[1]): tuple(r)[2:] for r in trie.prefix_trie(table).collect()}
    assert got == plain_trie(rows)


def test_totals_along_a_chain_with_side_branches(spark):
    """Chain nodes leave in several rounds; what those between two of them had must not get lost."""
    chain = [((0, d), (0, d - 1) if d else None, d) for d in range(60)]
    nodes = spark.createDataFrame([*chain, *[((1, d), (0, d), 100) for d in range(59)]], "node struct<conv_id: bigint, depth: bigint>, parent struct<conv_id: bigint, depth: bigint>, size bigint")
    got = {tuple(r["node"]): (r["size"], r["n_leaves"]) for r in trie.subtree_totals(nodes, ["size"]).collect()}
    want = {(0, d): (sum(range(d, 60)) + 100 * (59 - d), 60 - d) for d in range(60)}
    assert got == want | {(1, d): (100, 1) for d in range(59)}


def test_trie_of_nothing(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def plain_hits(text, items) -> tuple:
    words = TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    hit, found = set(), set()
    for name, item in items:
        item = TERM.findall((item or "").translate({i: i + 32 for i in range(65, 91)}))
        for w in {tuple(item[i : i + 10]) for i in range(max(1, len(item) - 9))} if item else ():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add("" if name is None else str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast", [benchmarks.BROADCAST_TERMS, 0])
def test_items_in_documents(spark, monkeypatch, broadcast):
    monkeypatch.setattr(benchmarks, "BROADCAST_TERMS", broadcast)
    rng = np.random.default_rng(6)
    prose = lambda n: " ".join(rng.choice([f"w{i}" for i in range(60)] + ["Été", "the"], n))
    items = [(i, prose(25)) for i in range(6)] + [(6, "the"), (7, "the the w1"), (8, None), (9, ""), (None, prose(12)), (3, prose(11)), (10, "neverseen word")]
    docs = [(i, prose(80) + ", " + items[i % 6][1].upper()[5:90] + " " + prose(30)) for i in range(12)]
    docs += [(20, None), (21, ""), (22, "The"), (23, items[0][1] * 40), (24, items[2][1]), (24, items[2][1]), (None, items[1][1])]
    words = items[4][1].split()
    docs.append((30, prose(20) + " " + " ".join([*words[:14], "other", *words[15:]]) + " " + prose(20)))
    table = spark.createDataFrame([(*d, "x", "x") for d in docs], "doc_id bigint, text string, row string, words string")
    tests = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, term string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    got = benchmarks.find_items(table, tests).collect()
    assert sorted([tuple(r)[:4] for r in got], key=key) == sorted([(d, *plain_hits(t, items)) for d, t in docs], key=key)


def test_proximity_matches(spark):
    words = [f"w{i}" for i in range(10)]
    edited = [*words[:4], "new", *words[4:]]  # a word put in: no ten words in a row are left
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, " ".join(words)), (3, " ".join(words[::2] + ["x"] * 9 + words[1::2]))], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in benchmarks.find_items(docs, spark.createDataFrame([(5, " ".join(words))], "item_id bigint, text string")).collect()}
    assert [(got[i]["items"], got[i]["near_items"]) for i in (1, 2, 3)] == [([], ["5"]), (["5"], []), ([], [])]
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r["n_hit"] for r in benchmarks.find_items(docs, none).collect()] == [0, 0, 0]
    assert benchmarks.find_items(docs.limit(0), none).count() == 0


ODD = [None, "", " ", "  two  spaces ", "The cats sat.\n\nOn mats", "the cats", "日本語 😀 naïve café", "<|endoftext|> <s> x", "a▁b", "x" * 5000, "tab\tand\r\n", "the cats"]


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_of_two_vocabularies(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_VOCABULARY}")
    spell_a = alignment.ByteTokens(f"{folder}/{alignment.BYTE_VOCABULARY}").bytes
    spell_b = alignment.PieceTokens(f"{folder}/{alignment.PIECE_VOCABULARY}").bytes
    rows, documents = [], Counter()
    for text in ODD:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and any(b"".join(s[i] for i in x) != (" " + text).encode() for s, x in zip((spell_a, spell_b), ids, strict=True)):
            ids = ([], [])
        owner = [[k for k, i in enumerate(x) for _ in s[i]] for s, x in zip((spell_a, spell_b), ids, strict=True)]
        linked = sorted(set(zip(*owner, strict=True)))  # token places that share a byte
        groups = []
        for i, j in linked:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(([], []))
            for place, part in zip((i, j), groups[-1], strict=True):
                if place not in part:
                    part.append(place)
        links = [(ids[0][i], ids[1][j]) for i, j in linked]
        shown = ";".join("|".join(",".join(str(x[k]) for k in part) for x, part in zip(ids, g, strict=True)) for g in groups)
        rows.append((len(ids[0]), len(ids[1]), len(groups), links, sha256(shown.encode()).hexdigest() if links else ""))
        documents.update(set(links))
    top = defaultdict(int)
    for (i, _), n in documents.items():
        top[i] = max(top[i], n)
    expected = [(x, y, g, len(k), sum(documents[p] == top[p[0]] for p in k), sum(documents[p] for p in k), h) for x, y, g, k, h in rows]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(ODD)], "doc_id bigint, text string, links string, pair string")
    got = sorted(tuple(r) for r in alignment.rate_links(alignment.align(docs)).collect())
    assert got == [(i, *e) for i, e in enumerate(expected)]
    assert alignment.rate_links(alignment.align(docs.limit(0))).count() == 0


def test_both_vocabularies_split_white_space_alike():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    own = alignment.ByteTokens(f"{folder}/{alignment.BYTE_VOCABULARY}")
    texts = [f"a{chr(c)}{chr(c)}b {chr(c)}1" for c in range(1, 0x3100)]
    assert own.encode(texts) == [x.ids for x in a.encode_batch(texts, add_special_tokens=False)]
