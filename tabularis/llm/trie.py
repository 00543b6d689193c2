"""Prefix trie of conversations, with subtree totals by parallel tree contraction.

Each distinct sequence of first turns is a node.  Conversations that begin alike
share nodes, so the trie tells how many tokens a prefix cache saves.

Subtree totals do not walk the trie level by level, as one conversation may be as
long as the table.  Rounds of joins contract it instead: leaves are added to their
parents and removed (rake), and nodes with a single child left are taken out of
their chains (compress), about a third of them at a time.  The rounds grow with
the logarithm of the node count.  Then the removed nodes come back in reverse
order, each with the total of the child it had when it left.

No task holds a whole conversation or all members of a node: turns are numbered
by ranges, and ids are hashed as a stream of short blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.session import ship_package
from tabularis.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 20
"""Conversation c shares the beginning of conversation ``c - c % GROUP``."""
MOST_SHARED = 3
SLICE = 1000  # turns whose keys one window sums up; ids in a hashed block
HEAD = 24  # characters that order turns of equal number and role


def turns_in_order(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns without their texts (conv_id, part, place, digests a and b, words), and where each conversation lies.

    Turns are ordered by ``turn`` (null first), then role, the first ``HEAD`` characters of the text and a digest.
    ``place`` ascends over the whole table, which is cut into parts by range.  The second table tells for each part of a
    conversation its ``first`` place and the number of turns ``before`` it and in it (``n``).
    Null roles and texts count as empty; rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(HEAD)).alias("head"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(text, role, F.lit(2)).alias("b"),
        F.regexp_count(text, F.lit(WORD)).alias("words"), F.monotonically_increasing_id().alias("copy"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "head", "a", "copy"]
    light = light.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(light.select("conv_id", F.monotonically_increasing_id().alias("place"), "a", "b", "words"), "turns")
    rows = rows.withColumn("part", F.shiftright("place", 33))
    ahead = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    return rows, saved(runs.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0))), "runs")


def with_shared_beginnings(rows: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let conversations begin like the first one of their group of ``GROUP`` ids.

    Conversation c takes the first crc32(c) % 4 turns of the group's first conversation (all if it has fewer, none
    if it does not exist) in place of as many of its own.  Returns the turns (conv_id, depth, a, b, words, end) and the
    conversations (conv_id, place, length).  ``end`` is the conversation's place at its last turn, else null.
    """
    pos = (F.col("place") - F.col("first") + F.col("before") + 1).alias("pos")
    begin = rows.filter(F.col("conv_id") % GROUP == 0).join(runs.filter(F.col("before") < MOST_SHARED), ["conv_id", "part"])
    begin = begin.select(F.col("conv_id").alias("lead"), pos, "a", "b", "words").filter(F.col("pos") <= MOST_SHARED)
    begin = begin.groupBy("lead").agg(F.array_sort(F.collect_list(F.struct("pos", "a", "b", "words"))).alias("begin"))
    replaced = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)).cast("int").alias("replaced")
    convs = runs.groupBy("conv_id").agg(F.min("first").alias("start"), F.sum("n").alias("n"))
    convs = convs.select("*", replaced, (F.col("conv_id") - F.col("conv_id") % GROUP).alias("lead")).join(begin, "lead", "left")
    begun = F.coalesce(F.slice("begin", F.lit(1), F.col("replaced")), F.array().cast(begin.schema["begin"].dataType))
    convs = convs.select("conv_id", "start", "n", "replaced", begun.alias("begun"))
    length = F.size("begun") + F.greatest(F.lit(0), F.col("n") - F.col("replaced"))
    convs = saved(convs.withColumn("length", length), "conversations")

    rest = runs.join(convs.filter("n > replaced").select("conv_id", "start", "replaced", F.size("begun").alias("taken"), "length"), "conv_id")
    own = rows.join(rest.drop("n"), ["conv_id", "part"]).select("*", pos).filter("pos > replaced")
    own = own.select("conv_id", (F.col("pos") - F.col("replaced") + F.col("taken")).alias("depth"), "a", "b", "words", "start", "length")
    shared = convs.select("conv_id", F.explode("begun").alias("t"), "start", "length").select("conv_id", "t.*", "start", "length")
    end = F.when(F.col("depth") == F.col("length"), F.col("start")).alias("end")
    return own.union(shared).select("conv_id", "depth", "a", "b", "words", end), convs.select("conv_id", "start", "length")


def trie_nodes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """The trie's nodes: node, parent (null at the root), n_convs, words (of the last turn) and ends_sha256.

    A node is named by its smallest member and its depth.  A prefix has the key of its turns' digests, each mixed with
    its depth, under exclusive or.  So a long conversation's keys come from slices, and a parent's key is one step away.
    """
    first = convs.agg(F.min("conv_id"), F.count("*")).first()
    key, above = ["a_key", "b_key"], ["a_above", "b_above"]
    own = [F.xxhash64(F.lit(i), "depth", "a", "b").alias(c) for i, c in enumerate("ab")]
    rows = turns.select("conv_id", "depth", *own, "words", "end", F.floor(F.col("depth") / SLICE).alias("slice"))
    within = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = saved(rows.select("*", *[F.bit_xor(c).over(within).alias(f"{c}_key") for c in "ab"]), "prefixes")
    so_far = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    full = rows.filter(F.col("depth") % SLICE == SLICE - 1).select("conv_id", (F.col("slice") + 1).alias("slice"), *key)
    full = full.select("conv_id", "slice", *[F.bit_xor(k).over(so_far).alias(f"{k}_before") for k in key])
    rows = rows.join(full, ["conv_id", "slice"], "left")
    rows = rows.select("conv_id", "depth", "a", "b", "words", "end", *[F.col(k).bitwiseXOR(F.coalesce(f"{k}_before", F.lit(0))).alias(k) for k in key])

    parent_key = [F.min(F.col(k).bitwiseXOR(F.col(c))).alias(u) for k, c, u in zip(key, "ab", above, strict=True)]
    nodes = rows.groupBy("depth", *key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"), *parent_key)
    root = convs.limit(1).select(F.lit(0).cast("bigint"), *[F.lit(0).cast("bigint")] * 2, F.lit(first[0]), F.lit(first[1]), F.lit(0), *[F.lit(None)] * 2)
    nodes = saved(nodes.union(root), "nodes")
    none = convs.filter("length = 0").select(*[F.lit(0).cast("bigint").alias(c) for c in ("depth", *key)], "conv_id", F.col("start").alias("end"))
    digests = ids_digest(rows.filter("end is not null").select("depth", *key, "conv_id", "end").union(none), ["depth", *key])
    nodes = nodes.join(digests, ["depth", *key], "left").withColumn("node", F.struct("conv_id", "depth"))
    # a popular beginning has many continuations; adaptive execution splits such a join key, and the root needs no join
    parents = nodes.filter("depth > 0").select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), *[F.col(k).alias(u) for k, u in zip(key, above, strict=True)])
    shown = ["node", "parent", "n_convs", "words", "ends_sha256"]
    low = nodes.filter("depth > 1").join(parents, ["depth", *above]).select(shown)
    root = F.struct(F.lit(first[0]).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"))
    high = nodes.filter("depth < 2").withColumn("parent", F.when(F.col("depth") == 1, root)).select(shown)
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return saved(low.union(high).withColumn("ends_sha256", F.coalesce("ends_sha256", empty)), "tree")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """For each node its number of children, and the sum of each value over the node and all below it.

    ``nodes`` has ``node``, ``parent`` (null at a root) and the value columns.  Returns node, n_children and the sums.
    The number of leaves below each node is counted too, as ``n_leaves``.
    """
    values = [*values, "n_leaves"]
    edge = [f"{v}_edge" for v in values]  # what compressed nodes add on the way to the parent
    kids = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    state = nodes.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0)))
    state = state.withColumn("n_leaves", (F.col("kids") == 0).cast("bigint"))
    first = saved(state.select("node", "parent", "kids", *values, *[F.lit(0).cast("bigint").alias(e) for e in edge]), "contract")
    rounds, state = [], first
    while True:
        step = _contracted(state, values, edge, len(rounds))
        if step.isEmpty():
            break
        rounds.append(step)
        out = step.filter("spliced").select(
            F.col("child").alias("node"), F.col("parent").alias("above"), *[(F.col(v) + F.col(e)).alias(f"{v}_more") for v, e in zip(values, edge, strict=True)]
        )
        state = step.filter("not spliced").join(out, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "kids", *values,
            *[(F.col(e) + F.coalesce(f"{v}_more", F.lit(0))).alias(e) for v, e in zip(values, edge, strict=True)],
        )
    total = None
    for step in reversed(rounds):
        back = step.filter("kids = 0").select("node", *values)
        known = back if total is None else total.union(back)
        child = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
        inner = step.filter("spliced").join(child, "child").select("node", *[(F.col(v) + F.col(f"{v}_between") + F.col(f"{v}_below")).alias(v) for v in values])
        total = known.union(saved(inner, "expand"))
    leaves = first.filter("kids = 0").select("node", *values)
    total = leaves if total is None else total.union(leaves)
    return first.select("node", F.col("kids").alias("n_children")).join(total, "node")


def _contracted(state: DataFrame, values: list[str], edge: list[str], turn: int) -> DataFrame:
    """One round: leaves join their parents; of chains, the nodes that outrank both neighbours are marked to leave.

    ``_between`` is what nodes that left earlier had, between a node of a chain and its child.
    Ranks are hashes that change with each round, so no two neighbours leave together.
    """
    leaf = F.col("kids") == 0
    up = state.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(leaf).alias("raked"), F.min(F.when(~leaf, F.col("node"))).alias("child"),
        *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(e))), F.lit(0)).alias(f"{v}_up") for v, e in zip(values, edge, strict=True)],
        *[F.coalesce(F.sum(F.when(~leaf, F.col(e))), F.lit(0)).alias(f"{v}_between") for v, e in zip(values, edge, strict=True)],
    )
    rank = lambda c: F.xxhash64(F.lit(turn), F.col(c))
    step = state.filter(~leaf).join(up, "node").select(
        "node", "parent", (F.col("kids") - F.col("raked")).alias("kids"), "child", *[(F.col(v) + F.col(f"{v}_up")).alias(v) for v in values], *edge,
        *[f"{v}_between" for v in values],
    )
    alone = (F.col("kids") == 1) & F.col("parent").isNotNull()
    return saved(step.withColumn("spliced", alone & (rank("node") > rank("child")) & (rank("node") > rank("parent"))), "contract")


def ids_digest(ends: DataFrame, key: list[str]) -> DataFrame:
    """SHA-256 of the ids that end at each ``key``, ascending and comma-joined; ``end`` ascends with them.

    The ids are joined in blocks of at most ``SLICE``; one task then hashes the blocks of a key as a stream.
    """
    ship_package(ends.sparkSession)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy(*key, F.floor(F.col("end") / SLICE).alias("block")).agg(ids)
    blocks = blocks.repartition(*key).sortWithinPartitions(*key, "block").drop("block")
    names = [*key, "ends_sha256"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        for batch in batches:
            done = []
            for *new, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if new == own:
                    digest.update(b"," + ids.encode())
                    continue
                if own:
                    done.append((*own, digest.hexdigest()))
                own, digest = new, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
        if own:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*own, digest.hexdigest())], names=names)

    return blocks.mapInArrow(hashed, ", ".join([*[f"{k} bigint" for k in key], "ends_sha256 string"]))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conv_id`` is the node's smallest member and ``n_convs`` their number.  ``saved_tokens`` sums over the subtree the
    words that the members of a node need not store again; ``ends_sha256`` digests the ids of those that end there.
    Repeated rows are turns of their own; an empty table has no nodes.
    """
    nodes = trie_nodes(*with_shared_beginnings(*turns_in_order(conversations)))
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    totals = subtree_totals(nodes.select("node", "parent", own), ["saved_tokens"])
    shown = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.join(totals, "node").select("node.*", F.col("parent.conv_id").alias("parent_conv_id"), *shown)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations: members, children, leaves and the tokens that shared prefixes save."""
    return prefix_trie(read_table(spark, tables_dir, "conversations"))
