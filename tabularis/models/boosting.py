"""Second-order gradient boosting of shallow trees (Chen and Guestrin, 2016), exact greedy.

Rows carry their present features as arrays: ``(indices, values)`` for sparse
rows, or one dense ``features`` array where NULL means missing.  For each tree
level the job

1. explodes present values with each row's node, gradient and hessian
   (pipelined, no shuffle) and sums ``g, h`` per ``(node, feature, value)``;
   the shuffle carries distinct triples, never rows, and a hot feature costs
   no more than a rare one after the partial aggregation;
2. adds the running sums left of each midpoint threshold, over value ranges so
   that no task holds a whole feature, tries missing rows on either side, and
   keeps splits whose children both have hessian ``>= min_child``;
3. reduces to the best split per node, so only one row per node reaches the
   driver;
4. places rows in their children with a ``CASE`` expression; rows are written
   once per tree.

Leaves hold ``-G/(H + lambda)``.  A fitted tree is a handful of rows and is
applied to any DataFrame (batch or stream) as a nested ``CASE`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.stats import running_sums

@dataclass
class Tree:
    """``splits[node] = (feature, threshold, default_left)``; ``leaves[node] = value``.
    Children of node ``n`` are ``2n+1`` (left) and ``2n+2`` (right)."""

    splits: dict[int, tuple[int, float, bool]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)  # of the splits; not needed to predict

    def rows(self) -> list[tuple]:
        out = [(n, f, t, d, None) for n, (f, t, d) in sorted(self.splits.items())]
        out += [(n, None, None, None, v) for n, v in sorted(self.leaves.items())]
        return out


def sparse_value(feature: int) -> Column:
    """The row's value of ``feature`` from ``(indices, values)`` arrays, NULL when absent."""
    pos = F.array_position(F.col("indices"), F.lit(feature))
    return F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))


def dense_value(feature: int) -> Column:
    """The row's value of ``feature`` from a dense ``features`` array (NULL = missing)."""
    return F.get(F.col("features"), F.lit(feature))


def route(tree: Tree, value_of, node: int = 0) -> Column:
    """The leaf value reached by each row, as one nested ``CASE`` expression."""
    if node in tree.leaves:
        return F.lit(float(tree.leaves[node]))
    f, t, default_left = tree.splits[node]
    v = value_of(f)
    left, right = route(tree, value_of, 2 * node + 1), route(tree, value_of, 2 * node + 2)
    go_left = F.when(v.isNull(), F.lit(bool(default_left))).otherwise(v < F.lit(float(t)))
    return F.when(go_left, left).otherwise(right)


def _child(tree_splits: dict, value_of) -> Column:
    expr = F.col("node")
    for n, (f, t, d) in tree_splits.items():
        v = value_of(f)
        go_left = F.when(v.isNull(), F.lit(bool(d))).otherwise(v < F.lit(float(t)))
        expr = F.when(F.col("node") == F.lit(n), F.when(go_left, F.lit(2 * n + 1)).otherwise(F.lit(2 * n + 2))).otherwise(expr)
    return expr


class BoostedTrees:
    """``objective``: ``logistic`` (labels in [0, 1], margins start at ``base_margin``)
    or ``squared`` (predictions start at ``base_score``)."""

    def __init__(self, rounds: int = 2, depth: int = 2, shrinkage: float = 1.0, lam: float = 1.0,
                 min_child: float = 1.0, objective: str = "logistic", base_score: float = 0.5,
                 layout: str = "sparse"):
        if objective not in ("logistic", "squared"):
            raise ValueError("objective is logistic or squared")
        self.rounds, self.depth, self.shrinkage = rounds, depth, shrinkage
        self.lam, self.min_child, self.objective = lam, min_child, objective
        self.base_score = base_score
        self.layout = layout
        self.value_of = sparse_value if layout == "sparse" else dense_value

    def base_margin(self) -> float:
        if self.objective == "logistic":
            return math.log(self.base_score / (1 - self.base_score))
        return self.base_score

    def _present(self, rows: DataFrame) -> DataFrame:
        if self.layout == "sparse":
            pairs = F.explode(F.arrays_zip(F.col("indices").alias("f"), F.col("values").alias("v")))
            return rows.select("node", "g", "h", pairs.alias("p")).select(
                "node", "g", "h", F.col("p.f").cast("int").alias("feature"), F.col("p.v").alias("value")
            )
        pv = F.posexplode(F.col("features"))
        return rows.select("node", "g", "h", pv.alias("feature", "value")).where(F.col("value").isNotNull())

    def _grad(self, rows: DataFrame) -> DataFrame:
        m = F.col("margin")
        if self.objective == "logistic":
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
            return rows.withColumn("g", p - F.col("label")).withColumn("h", p * (F.lit(1.0) - p))
        return rows.withColumn("g", m - F.col("label")).withColumn("h", F.lit(1.0))

    def _best_splits(self, rows: DataFrame, nodes: dict[int, tuple[float, float]]) -> dict[int, tuple]:
        lam, mc = self.lam, self.min_child
        hist = self._present(rows).groupBy("node", "feature", "value").agg(F.sum("g").alias("sg"), F.sum("h").alias("sh"))
        totals = rows.sparkSession.createDataFrame(
            [(n, float(g), float(h)) for n, (g, h) in nodes.items()], "node int, G double, H double"
        )
        run = (
            running_sums(hist, ["node", "feature"], ["value"], ["sg", "sh"])
            .where(F.col("next").isNotNull())
            .join(F.broadcast(totals), "node")
        )
        gl, hl = F.col("upto_sg"), F.col("upto_sh")
        gm, hm = F.col("G") - F.col("all_sg"), F.col("H") - F.col("all_sh")

        def gain(gl, hl):
            gr, hr = F.col("G") - gl, F.col("H") - hl
            g = F.lit(0.5) * (gl * gl / (hl + F.lit(lam)) + gr * gr / (hr + F.lit(lam)) - F.col("G") * F.col("G") / (F.col("H") + F.lit(lam)))
            return F.when((hl >= F.lit(mc)) & (hr >= F.lit(mc)), g)

        cand = run.select(
            "node", "feature", ((F.col("value") + F.col("next")) / F.lit(2.0)).alias("threshold"),
            gain(gl + gm, hl + hm).alias("gain_left"),
            gain(gl, hl).alias("gain_right"),
        )
        cand = cand.select(
            "node", "feature", "threshold",
            F.greatest("gain_left", "gain_right").alias("gain"),
            (
                F.coalesce(F.col("gain_left"), F.lit(float("-inf")))
                >= F.coalesce(F.col("gain_right"), F.lit(float("-inf"))) * F.lit(1 - 1e-12)  # sums differ in their last digits
            ).alias("default_left"),
        ).where(F.col("gain") > F.lit(0.0))
        # Equal gains differ in their last digits: compare twelve, then take the lowest feature and threshold.
        rank = F.struct(-F.format_string("%.11e", "gain").cast("double"), "feature", "threshold", "default_left", "gain")
        best = cand.groupBy("node").agg(F.min(rank).alias("best")).select("node", "best.*")
        return {r["node"]: (r["feature"], r["threshold"], r["default_left"], r["gain"]) for r in best.collect()}

    def fit_tree(self, rows: DataFrame) -> Tree:
        """Grow one tree on rows with ``label, margin`` and the feature arrays."""
        tree = Tree()
        from tabularis.session import materialize

        rows = materialize(self._grad(rows))
        placed = rows.withColumn("node", F.lit(0))
        try:
            open_nodes = {0}
            for level in range(self.depth + 1):
                active = placed.where(F.col("node").isin(sorted(open_nodes)))
                stats = {int(r["node"]): (float(r["G"]), float(r["H"])) for r in
                         active.groupBy("node").agg(F.sum("g").alias("G"), F.sum("h").alias("H")).collect()}
                found = self._best_splits(active, stats) if level < self.depth else {}
                splits = {n: split for n, (*split, _) in found.items()}
                for n, (g, h) in stats.items():
                    if n not in splits:
                        tree.leaves[n] = -g / (h + self.lam) * self.shrinkage
                if not splits:
                    break
                tree.splits.update({n: tuple(split) for n, split in splits.items()})
                tree.gains.update({n: gain for n, (*_, gain) in found.items()})
                open_nodes = {c for n in splits for c in (2 * n + 1, 2 * n + 2)}
                placed = placed.withColumn("node", _child(splits, self.value_of))
        finally:
            rows.unpersist()
        return tree

    def fit(self, rows: DataFrame) -> list[Tree]:
        """Rows need ``label`` and ``indices, values`` (sparse) or ``features`` (dense)."""
        trees: list[Tree] = []
        margin = F.lit(self.base_margin())
        for _ in range(self.rounds):
            staged = rows.withColumn("margin", margin)
            tree = self.fit_tree(staged)
            trees.append(tree)
            margin = margin + route(tree, self.value_of)
        return trees

    def margin(self, trees: list[Tree]) -> Column:
        m = F.lit(self.base_margin())
        for t in trees:
            m = m + route(t, self.value_of)
        return m

    def predict(self, trees: list[Tree]) -> Column:
        """Probability (logistic) or value (squared) for each row."""
        m = self.margin(trees)
        if self.objective == "logistic":
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
        return m


def save_trees(spark: SparkSession, trees: list[Tree], path: str) -> None:
    rows = [(i, *r) for i, t in enumerate(trees) for r in t.rows()]
    spark.createDataFrame(
        rows, "tree int, node int, feature int, threshold double, default_left boolean, leaf double"
    ).coalesce(1).write.mode("overwrite").parquet(path)


def load_trees(spark: SparkSession, path: str) -> list[Tree]:
    out: dict[int, Tree] = {}
    for r in spark.read.parquet(path).collect():
        t = out.setdefault(r["tree"], Tree())
        if r["leaf"] is not None:
            t.leaves[r["node"]] = r["leaf"]
        else:
            t.splits[r["node"]] = (r["feature"], r["threshold"], r["default_left"])
    return [out[i] for i in sorted(out)]
