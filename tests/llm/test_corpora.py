"""Operators that compare documents with each other.  The texts are made up for the tests."""

from itertools import pairwise

import numpy as np
import pytest

from pyspark.sql import functions as F

from tabularis.llm import bpe, fingerprints, language, mixing, near, quality, repeats, secrets, urls

VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "lo", "mi")]


def prose(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(VOCABULARY, n).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(0, 300), prose(1, 60)
    texts = {i: " ".join(prose(100 + i, 200)) for i in range(10)}
    for i in range(10, 50):  # near copies: each with six words of its own
        words = list(base)
        for k in np.random.default_rng(i).choice(300, 6, replace=False):
            words[k] = f"own{i}x{k}"
        texts[i] = " ".join(words)
    texts |= {50 + i: " ".join([*prose(200 + i, 150), *passage, *prose(300 + i, 150)]) for i in range(5)}
    texts |= {60: texts[3], 61: texts[3].upper(), 62: None, 63: "", 64: "two words"}
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, keys string")


def test_near_copies_share_a_class(docs):
    got = {r["doc_id"]: r["class_id"] for r in near.duplicate_classes(docs).collect()}
    assert {got[i] for i in range(10, 50)} == {10}
    assert got[60] == got[61] == 3 and got[62] == got[63] == 62
    assert all(got[i] == i for i in [*range(10), *range(50, 55), 64])
    kept = sorted(r["doc_id"] for r in near.keep_first(docs.union(docs)).collect())
    assert kept == [*range(11), *range(50, 55), 62, 64]


def test_links_that_no_first_text_carries(spark):
    words, versions = prose(2, 700), []
    for i in range(12):  # each version drops 25 words in front and adds 25: only neighbours are near copies
        versions.append(" ".join(words[25 * i : 25 * i + 200]))
    docs = spark.createDataFrame([*enumerate(versions), (50, " ".join(prose(3, 200)))], "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in near.duplicate_classes(docs).collect()}
    assert got == {i: 0 for i in range(12)} | {50: 50}


def drifted():
    """120 edits of one text, and for each the first that it hangs together with, through texts that share a sketch.

    Many are just too different from one another, so a sketch's texts often differ from both ends of their group.
    """
    rng, base, texts = np.random.default_rng(1), prose(5, 200), []
    for i in range(120):
        words = list(base)
        for k in rng.choice(200, rng.integers(16, 30), replace=False):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    own = near.Compared(texts)
    hashes, keys = [own.hashes[a:b] for a, b in pairwise(own.first)], near.sketches(own.hashes, own.first)
    classes = list(range(120))
    for i in range(120):
        for j in range(i):
            if classes[i] != classes[j] and (keys[i] == keys[j]).any() and near.alignment(hashes[i], hashes[j]) >= near.SIMILAR:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    return texts, classes


def test_all_near_copies_that_share_a_sketch_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 40_000)  # several blocks in a group
    texts, classes = drifted()
    got = near.duplicate_classes(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(classes))


def test_one_text_is_kept_of_all_that_hang_together(spark):
    texts, classes = drifted()
    kept = near.keep_first(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(classes))


def test_near_copies_against_all_pairs(spark):
    """Texts that share passages and are edited to different degrees, against every pair's five-word runs and alignment."""
    rng, texts = np.random.default_rng(9), []
    shared = [prose(900 + k, 120) for k in range(4)]
    for i in range(240):
        words = [*prose(1000 + i // 8, 150), *shared[i % 4]]
        for k in rng.choice(len(words), rng.integers(0, 9), replace=False):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    hashes = [near.Compared([t]).hashes for t in texts]
    links = [(i, j) for i in range(240) for j in range(i) if near.alignment(hashes[i], hashes[j]) >= near.SIMILAR]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in near.duplicate_classes(docs).collect()}
    runs = [set(zip(*[t.split()[k:] for k in range(near.K)], strict=False)) for t in texts]
    near_copies = [(i, j) for i in range(240) for j in range(i) if len(runs[i] & runs[j]) >= near.SIMILAR * len(runs[i] | runs[j])]
    assert len(near_copies) > 40 and np.mean([got[i] == got[j] for i, j in near_copies]) >= 0.98
    whole = {i: i for i in range(240)}  # classes that links make
    for i, j in sorted(links):
        low, high = sorted((whole[i], whole[j]))
        whole = {k: low if v == high else v for k, v in whole.items()}
    assert all(whole[i] == whole[c] for i, c in got.items())


def test_different_texts_under_one_id(spark):
    rows = [(1, " ".join(prose(s, 50)), s) for s in (1, 2)] * 2 + [(2, " ".join(prose(s, 50)), s) for s in (3, 4)] + [(None, " ".join(prose(5, 50)), 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, of int")
    assert sorted(r["of"] for r in near.keep_first(docs).collect()) == [1, 2, 3, 4, 5]
    assert near.keep_first(docs.limit(0)).count() == 0


def test_alignment_of_repetitive_texts():
    lines = " ".join(prose(4, 8) * 30)
    a, b, c = (near.Compared([lines + " " + " ".join(prose(k, 9))]).hashes for k in (5, 6, 7))
    assert near.alignment(a, b) >= 240 / 249 and near.alignment(a, np.concatenate([c[100:], c[:100]])) >= near.SIMILAR
    assert near.alignment(a, np.random.default_rng(0).permutation(a)) < near.SIMILAR


def test_common_words_against_the_full_table():
    rng = np.random.default_rng(8)
    for _ in range(50):
        a, b = (rng.integers(0, 6, rng.integers(5, 90)).astype(np.uint64) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for k, y in enumerate(b):
                new.append(row[k] + 1 if x == y else max(new[-1], row[k + 1]))
            row = new
        assert near.common_words(a, b) == row[-1] >= near._anchored(a, b)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(1, 2)]
    got = {r["node"]: r["component"] for r in near.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {2: 1} | {i: 100 for i in range(101, 161)}


def test_later_copies_of_a_passage_are_removed(docs):
    some = docs.filter("doc_id < 10 or doc_id >= 50")
    spans = {r["doc_id"]: r for r in repeats.repeated_spans(some).collect()}
    assert set(spans) == {51, 52, 53, 54, 60, 61} and spans[52]["first_doc_id"] == 50
    texts = {r["doc_id"]: r["text"] for r in some.collect()}
    parts = {r["doc_id"]: r["parts"] for r in repeats.kept_parts(some).collect()}
    passage = " ".join(prose(1, 60))
    assert texts[52][spans[52]["start"] : spans[52]["end"]] in passage
    assert all(texts[52][p["start"] :].startswith(p["text"]) for p in parts[52]) and len(parts[52]) == 2
    assert parts[5][0]["text"] == texts[5]


def test_a_passage_with_older_parts_is_removed_whole(spark):
    lines = [" ".join(prose(400 + i, 8)) for i in range(8)]
    passage = "\n".join(lines)
    texts = [(i, " ".join(prose(500 + i, 60)) + "\n" + lines[2 * i + 1]) for i in range(4)]  # every second line is older
    texts += [(10, passage), (11, " ".join(prose(510, 60)) + "\n" + passage), (None, passage), (None, " ".join(prose(511, 60)))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    (got,) = repeats.repeated_spans(docs.filter("doc_id is not null")).filter("doc_id = 11").collect()
    assert texts[5][1][got["start"] : got["end"]] == passage and got["words"] == 64
    assert (got["first_doc_id"], got["first_doc_ids"]) == (10, [0, 1, 2, 3, 10])
    parts = {r["text"]: [p["text"] for p in r["parts"]] for r in repeats.kept_parts(docs).filter("doc_id is null").collect()}
    assert parts == {t: [t] for i, t in texts if i is None}


def test_mix_meets_its_targets(docs):
    rows = mixing.budgets(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    by = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by.setdefault(r["source"], [0, r["target"]])[0] += r["taken"]
    assert all(abs(taken - target) <= 0.5 for taken, target in by.values())
    assert abs(sum(target for _, target in by.values()) - total) < 1e-6
    assert mixing.mix(docs).columns == docs.columns


def test_every_labelled_language_counts(spark):
    rows = []
    for k in range(70):  # made-up languages, each with letters and words of its own; the last is the rarest
        letters = [chr(0x4E00 + 20 * k + j) for j in range(20)]
        words = ["".join(np.random.default_rng([k, j]).choice(letters, 4)) for j in range(60)]
        rows += [(10 * k + j, " ".join(np.random.default_rng([k, j, 1]).choice(words, 400)), f"l{k:02}") for j in range(3 if k < 69 else 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").coalesce(2)
    assert len(quality.language_references(docs)) == 70
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, F.col("doc_id") % 10 == 1).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_url_rules_and_learnt_templates(spark):
    rows = [(i, f"https://a.example.com/en/{i}") for i in range(50)] + [(50 + i, f"http://x.com/de/{i}") for i in range(50)]
    rows += [(200, "HTTP://WWW.Example.com/en/1?q"), (201, "https://b.org/en/7"), (202, "https://b.org/de/7"), (203, None), (204, "no url"), (205, "ftp://x.com")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert len(got) == len(rows)
    assert (got[0]["rule"], got[60]["rule"], got[200]["rule"], got[205]["rule"]) == ("example.com/en/", "com/", "www.example.com/en/", None)
    assert (got[200]["host"], got[200]["path"]) == ("www.example.com", "/en/1")
    assert (got[201]["verdict"], got[202]["verdict"]) == ("block", "allow")
    assert got[203]["host"] == got[203]["path"] == got[204]["host"] == ""


def test_url_templates_use_all_segments_and_shares(spark):
    rules = (("block", "a.org/x/x/x/x/bad/"), ("allow", "a.org/x/x/x/x/good/"))
    rows = [(f"https://{h}.org/x/x/x/x/{kind}/{i}/s{i}q",) for h in "ab" for kind in ("bad", "good") for i in range(40)]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.lit(1))
    got = {r["path"]: r for r in urls.judge_urls(pages, rules).filter("host = 'b.org'").collect()}
    assert len(got) == 80
    assert all(r["verdict"] == ("block" if "/bad/" in path else "allow") for path, r in got.items())
    assert {r["template"] for r in got.values()} == {"/x/x/x/x/bad/*/s*q", "/x/x/x/x/good/*/s*q"}
    slugs = spark.createDataFrame([(1, f"http://c.org/{'news' if i % 2 else 'shop'}/{chr(97 + i % 20)}{chr(97 + i // 20)}") for i in range(400)], "page_id int, url string")
    many = slugs.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(5))))
    once, often = ({(r["path"], r["template"]) for r in urls.judge_urls(rows).collect()} for rows in (slugs, many))
    assert once == often and {t for _, t in once} == {"/news/*", "/shop/*"}
    assert urls.judge_urls(slugs.limit(0)).count() == 0


def test_every_repeated_unit_goes_without_a_minimum(spark):
    docs = spark.createDataFrame([(1, "one short line\nanother"), (2, "only here\nOne short line"), (3, "another")], "doc_id int, text string")
    assert repeats.repeated_spans(docs).count() == 0
    assert {(r["doc_id"], r["start"], r["end"]) for r in repeats.repeated_spans(docs, 0).collect()} == {(2, 10, 24), (3, 0, 7)}


def test_empty_tables(docs):
    none = docs.filter("false")
    assert near.duplicate_classes(none).count() == repeats.repeated_spans(none).count() == mixing.budgets(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == secrets.scan(none).count() == 0
    labelled = none.withColumn("lang", F.lit("en"))
    assert quality.judge_documents(labelled).count() == language.identify(labelled, F.lit(False)).count() == 0


def test_clashing_column_names_and_empty_tables(spark, docs):
    """Columns with names that the operators could use themselves stay as they are; empty tables give empty results."""
    names = ("of", "spans", "repeats", "copy", "of_copy", "row", "cut", "keep", "start", "n_chars", "gone")
    wide = docs.filter("doc_id < 12 or doc_id > 58").withColumns({c: F.lit(7) for c in names} | {"lang": F.lit("x")})
    for stage in (quality.keep_good, near.keep_first, secrets.mask_secrets, mixing.mix, repeats.kept_parts, bpe.encode):
        rows = stage(wide)
        assert set(wide.columns) - {"text"} <= set(rows.columns)
        assert all(r["of"] == r["spans"] == r["copy"] == 7 for r in rows.collect())
        assert stage(wide.limit(0)).count() == 0
