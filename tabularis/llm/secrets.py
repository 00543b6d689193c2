"""Secret scan with linking of credential parts, in DataFrame functions only.

Three patterns always count: assignments to names like ``password``, cloud access
identifiers, and long hexadecimal runs.  Weaker candidates (account identifiers,
bare random-looking keys, endpoints) occur in harmless text too.  They are
reported only where the parts of one credential stand together: an interval join
within ``SCOPE`` characters looks for an identifier beside a key, and for both
beside an endpoint.  Intervals meet in bins of that width, so a long text is
spread over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.tables import saved
from tabularis.sources.tables import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BASE = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
WEAK = {
    "identifier": r"""(?i:(?<![a-z0-9])(?:user(?:name)?|login|account|client)(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}",
    "endpoint": r"(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._~:@/-]{4,}|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{2,5})?(?![0-9.])",
}
MIN_VALUE = 6  # characters of an assigned value
SCOPE = 200
MASK = "[SECRET]"
KINDS = [*BASE, *WEAK]
SPAN = "struct<start:int,kind:int,end:int>"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The pattern's matches as an array of (start, kind, end), in code points, the end exclusive.

    What lies between the matches is split off, so that lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    between = F.split(text, pattern, -1)
    piece = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["0"])
        end = start + F.length(pair["1"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        keep = F.length(F.regexp_extract(pair["1"], ASSIGN, 2)) >= MIN_VALUE if kind == "assign" else F.lit(True)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("0"), found.alias("1"))
    spans = F.aggregate(pairs, piece, step, lambda x: x["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _row() -> Column:
    """Tells documents apart by id and text; equal rows have equal secrets."""
    return F.md5(F.concat_ws(":", F.lit("row"), F.col("doc_id").cast("string"), F.coalesce("text", F.lit(""))).cast("binary"))


def scan(docs: DataFrame) -> DataFrame:
    """Spans of each document's secrets: doc_id, row, base and spans (both sorted arrays of start, kind, end).

    ``kind`` counts in ``KINDS``.  Null texts count as empty.  Repeated rows each have a result.
    """
    found = lambda patterns: F.array_sort(F.concat(*[matches(F.coalesce("text", F.lit("")), k, p) for k, p in patterns.items()]))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _row().alias("row"), found(BASE).alias("base"), found(WEAK).alias("weak"))
    rows = saved(rows, "secrets")
    added = F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))
    return rows.join(_linked(rows), "row", "left").select("doc_id", "row", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _linked(rows: DataFrame) -> DataFrame:
    """Weak candidates, by row, whose scope holds the parts that complete them."""
    apart = lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))
    parts = rows.filter(F.size("weak") > 0).select("row", F.explode(F.concat("base", F.filter("weak", apart))).alias("part"))
    role = F.when(F.col("kind").isin(KINDS.index("access"), KINDS.index("identifier")), "identifier")
    role = role.when(F.col("kind") == KINDS.index("endpoint"), "endpoint").otherwise("key")
    parts = parts.select("row", "part.*").withColumns({"role": role, "bin": F.floor(F.col("start") / SCOPE)})
    beside = parts.filter("role <> 'endpoint'").select(
        "row", F.col("role").alias("need"), F.explode(F.array(*[F.col("bin") + i for i in (-1, 0, 1)])).alias("bin"), F.col("start").alias("at")
    )
    needs = F.when(F.col("role") == "identifier", F.array(F.lit("key"))).when(F.col("role") == "key", F.array(F.lit("identifier")))
    needs = needs.otherwise(F.array(F.lit("identifier"), F.lit("key")))
    weak = parts.filter(F.col("kind") >= len(BASE)).withColumn("needs", F.size(needs)).withColumn("need", F.explode(needs)).alias("w")
    near = beside.alias("b")
    same = [F.col(f"w.{c}") == F.col(f"b.{c}") for c in ("row", "need", "bin")]
    met = weak.join(near, same[0] & same[1] & same[2] & (F.abs(F.col("w.start") - F.col("b.at")) <= SCOPE), "left_semi")
    met = met.groupBy("row", "start", "kind", "end", "needs").agg(F.count_distinct("need").alias("n")).filter("n = needs")
    return met.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by ``MASK``; spans that overlap become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        between = F.concat(done["out"], F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        out = F.when(span["start"] >= done["at"], between).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, step, lambda x: F.concat(x["out"], F.substr(text, x["at"] + 1)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all reported secrets masked in ``text``, and ``n_chars``, if there, counted anew.

    Null texts stay null.  Repeated rows are masked alike; an empty table stays empty, and other columns stay as they are.
    """
    row, spans = "secrets: row", "secrets: spans"  # names that no table has
    found = scan(docs).filter(F.size("spans") > 0).select(F.col("row").alias(row), F.col("spans").alias(spans)).dropDuplicates([row])
    rows = docs.join(found, _row() == F.col(row), "left")
    text = F.when(F.col(spans).isNull(), docs["text"]).otherwise(masked(docs["text"], F.col(spans)))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(spans).isNull(), docs["n_chars"]).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, BASE), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
