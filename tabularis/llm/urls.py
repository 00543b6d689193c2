"""URL filter: fixed host and path rules, and a path-template tree for all other URLs.

Path segments become templates: runs of digits turn into wildcards, and so does
a segment that only a small share of its host's branch has.  The tree counts, for every
template prefix over all hosts and within each host, how many pages the rules
have labelled and how many of them they block.  A URL walks down the tree from the
corpus to its host's own template.  A branch whose labels agree with what holds
above it is merged with it; one that differs takes its own purity, smoothed by the
estimate above.  A URL is blocked when its last estimate reaches ``BLOCK_AT``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.sources.tables import read_table

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
MIN_SHARE = 0.01  # a segment that fewer of its branch's pages have is variable
SALTS = 32  # parts of a branch's segments that tasks compare with its size separately
SMOOTHING = 5.0  # labelled pages that the estimate above counts as
ALIKE = 2.0  # standard errors within which a branch is merged with the one above
BLOCK_AT = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is a host and the start of a path.  It fits the host itself and all its subdomains.
    """
    fits, verdicts = [], []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        ok = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(ok, F.lit(rule)))
        verdicts.append(F.when(ok, F.lit(verdict)))
    return F.coalesce(*fits, F.lit(None).cast("string")), F.coalesce(*verdicts, F.lit(None).cast("string"))


def _levels(host: Column, template: Column) -> Column:
    """The tree nodes from the corpus down to the host's own template: whether the host's own, depth, host or '', prefix."""

    def nodes(own: bool, at: Column) -> Column:
        prefix = lambda depth: F.xxhash64(F.slice(template, F.lit(1), depth)).alias("prefix")
        node = lambda depth: F.struct(F.lit(own).alias("own"), depth.alias("depth"), at.alias("at"), prefix(depth))
        return F.transform(F.sequence(F.lit(0), F.size(template)), node)

    return F.concat(nodes(False, F.lit("")), nodes(True, host))


def _templates(shapes: DataFrame) -> DataFrame:
    """Host, parts and template of each distinct path: a segment stays if enough pages of its host's branch have it.

    Shares do not depend on the table's size.  At most ``1 / MIN_SHARE`` segments of a branch stay."""
    branch = F.xxhash64(F.slice("parts", F.lit(1), F.col("depth")))
    seen = shapes.select("host", "parts", "n", F.posexplode("parts").alias("depth", "part")).withColumn("branch", branch)
    place = ["host", "depth", "branch"]
    pages = seen.groupBy(*place, "part").agg(F.sum("n").alias("n")).withColumn("salt", F.pmod(F.hash("part"), F.lit(SALTS)))
    sizes = pages.groupBy(place).agg(F.sum("n").alias("all")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    fixed = pages.join(sizes, [*place, "salt"]).filter(F.col("n") >= MIN_SHARE * F.col("all"))
    seen = seen.join(fixed.select(*place, "part", F.lit(True).alias("fixed")), [*place, "part"], "left")
    part = F.when(F.col("fixed"), F.col("part")).otherwise("*")
    return seen.groupBy("host", "parts").agg(F.array_sort(F.collect_list(F.struct("depth", part.alias("part"))))["part"].alias("template"))


def template_verdicts(paths: DataFrame) -> DataFrame:
    """The tree's verdict for each host and template.

    ``paths``: host, template (array), n pages, labelled and blocked ones.  Returns host, template and
    ``impurity``, the estimated share of blocked pages.
    """
    node = F.explode(_levels(F.col("host"), F.col("template"))).alias("node")
    walks = paths.select("host", "template", "labelled", "blocked", node).select("host", "template", "labelled", "blocked", "node.*")
    place = ["own", "depth", "at", "prefix"]
    counts = walks.groupBy(place).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    steps = walks.select("host", "template", *place).join(counts, place)
    steps = steps.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("own", "depth", "n", "bad"))).alias("steps"))

    def down(above: Column, step: Column) -> Column:
        error = F.sqrt((above * (1 - above) + 0.01) / step["n"])
        own = (step["bad"] + SMOOTHING * above) / (step["n"] + SMOOTHING)
        return F.when((step["n"] > 0) & (F.abs(step["bad"] / step["n"] - above) > ALIKE * error), own).otherwise(above)

    root = F.col("steps")[0]
    start = (root["bad"] + SMOOTHING * 0.25) / (root["n"] + SMOOTHING)
    return steps.select("host", "template", F.aggregate("steps", start.cast("double"), down).alias("impurity"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of each page's URL.

    Null URLs and those without a host are judged like any other, with host and path empty.  Repeated
    rows are counted and returned each.  Columns other than ``page_id`` and ``url`` are not used.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rule, said = rule_of(F.col("host"), F.col("path"), rules)
    parts = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "*"), "/"), lambda x: x != "")
    rows = rows.withColumns({"rule": rule, "said": said, "parts": parts}).drop("url")
    shapes = rows.groupBy("host", "parts").agg(
        F.count("*").alias("n"), F.count("said").alias("labelled"), F.count(F.when(F.col("said") == "block", 1)).alias("blocked")
    )
    shapes = shapes.join(_templates(shapes), ["host", "parts"], "left").withColumn("template", F.coalesce("template", F.array().cast("array<string>")))
    paths = shapes.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "blocked")])
    found = shapes.select("host", "parts", "template").join(template_verdicts(paths), ["host", "template"])
    judged = rows.join(found, ["host", "parts"])
    own = F.when(F.col("impurity") >= BLOCK_AT, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("said", own).alias("verdict"),
        F.concat(F.lit("/"), F.concat_ws("/", "template")).alias("template"), "impurity",
    )


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
