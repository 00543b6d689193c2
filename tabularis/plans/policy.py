"""Jobs over the insurance-policy tables: features, statistics, splits and answers.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing is collected except small fitted state (levels, one
number per column).  ``*_SQL`` constants state the same results in plain SQL
over the raw tables; the test suite compares both.

"Distinct rows" means one row per ``id``: rows sharing an id are verbatim
copies, so dropping them is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators import features as feat
from tabularis.operators import levels as lv
from tabularis.operators import metrics, sampling, stats
from tabularis.operators.encoders import LevelOneHot, sentinel_count as count_code
from tabularis.session import new_work_dir, stored
from tabularis.sources import answers
from tabularis.sources.ordinal import fixed_chunks as chunk_rows
from tabularis.sources.ordinal import head_rows as first_rows
from tabularis.sources.ordinal import read_in_file_order
from tabularis.sources.policy import DOUBLE_FEATURES, FEATURE_NAMES
from tabularis.sources.tables import column_types, feature_columns, is_integral, read_table, table_path

SEED = 20240229


def _policy(spark, tables_dir, name="policy_train"):
    return read_table(spark, tables_dir, name)


def _distinct(spark, tables_dir, name="policy_train"):
    return feat.distinct_rows(_policy(spark, tables_dir, name))


def _ordered(spark, tables_dir, name="policy_train"):
    return read_in_file_order(spark, table_path(tables_dir, name))


def _in(cols):
    return ", ".join(cols)


_DISTINCT_TRAIN = "(SELECT DISTINCT ON (id) * FROM policy_train)"
_DISTINCT_TEST = "(SELECT DISTINCT ON (id) * FROM policy_test)"
_NONBIN = [c for c in FEATURE_NAMES if "_bin" not in c]


def _x(c):
    """A feature cell as double with NaN as NULL (SQL)."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


# ------------------------------------------------------------------ counts


def sentinel_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct policy of both tables, how many features hold the -1 code."""
    feats = feature_columns(_policy(spark, tables_dir, "policy_test"))
    both = _policy(spark, tables_dir, "policy_train").select("id", *feats).unionByName(
        _policy(spark, tables_dir, "policy_test").select("id", *feats)
    )
    # Copies are verbatim, so count first and dedupe (id, count): the shuffle
    # carries two columns instead of every feature.
    return feat.distinct_rows(both.select("id", count_code(feats).alias("negative_one_vals")))


SENTINEL_COUNT_SQL = (
    "SELECT id, CAST("
    + " + ".join(f"(CASE WHEN CAST({c} AS DOUBLE) = -1 THEN 1 ELSE 0 END)" for c in FEATURE_NAMES)
    + f" AS INTEGER) AS negative_one_vals FROM (SELECT DISTINCT ON (id) id, {_in(FEATURE_NAMES)} FROM "
    f"(SELECT id, {_in(FEATURE_NAMES)} FROM policy_train UNION ALL SELECT id, {_in(FEATURE_NAMES)} FROM policy_test))"
)


def interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ps_car_13 * ps_reg_03`` per distinct training policy."""
    return _distinct(spark, tables_dir).select("id", feat.interaction("ps_car_13", "ps_reg_03"))


INTERACTION_SQL = (
    f"SELECT id, ({_x('ps_car_13')}) * ({_x('ps_reg_03')}) AS ps_car_13_x_ps_reg_03 FROM {_DISTINCT_TRAIN}"
)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training policies with NULL/NaN feature cells replaced by -1."""
    df = _distinct(spark, tables_dir)
    return feat.fill_missing(df, feature_columns(df))


FILL_MISSING_SQL = (
    "SELECT id, target, "
    + ", ".join(
        f"CAST(CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN -1 ELSE {c} END AS "
        f"{'DOUBLE' if c in DOUBLE_FEATURES else 'INTEGER'}) AS {c}"
        for c in FEATURE_NAMES
    )
    + f" FROM {_DISTINCT_TRAIN}"
)


# ---------------------------------------------------------------- levels


def distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: number of levels and, under 20, the levels in first-seen order."""
    df = _ordered(spark, tables_dir)
    feats = feature_columns(df, exclude=("row_idx", "id", "target"))
    types = column_types(df)
    # One row per column with at most 19 levels each: small by construction.
    found = lv.collect_levels(df, feats, "row_idx", list_below=20)
    rows = []
    for c in feats:
        n, values = found.get(c, (0, None))
        texts = None if values is None else [lv.level_text(v, is_integral(types[c])) for v in values]
        rows.append((c, n, texts))
    return spark.createDataFrame(rows, "column string, n_levels bigint, levels array<string>")


def _one_hot_long(model, df: DataFrame) -> DataFrame:
    pairs = model.matched_indicator()
    if not pairs:
        return df.sparkSession.createDataFrame([], "id bigint, column string, indicator string")
    wide = df.select("id", *[e.alias(f"__{i}") for i, (_, e) in enumerate(pairs)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__{i}").alias("indicator")) for i, (c, _) in enumerate(pairs)])
    )
    return wide.select("id", stacked.alias("s")).select("id", "s.column", "s.indicator")


def one_hot_train_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators fitted on training levels (3..19), applied to distinct rows of both tables."""
    train = _ordered(spark, tables_dir)
    feats = feature_columns(train, exclude=("row_idx", "id", "target"))
    model = LevelOneHot(inputCols=feats, orderCol="row_idx", minLevels=3, maxLevels=19).fit(train)
    both = _policy(spark, tables_dir, "policy_train").select("id", *feats).unionByName(
        _policy(spark, tables_dir, "policy_test").select("id", *feats)
    )
    return _one_hot_long(model, feat.distinct_rows(both))


def one_hot_self_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_oh_`` indicators for test columns with 3..6 levels, fitted on the test table itself."""
    test = _ordered(spark, tables_dir, "policy_test")
    feats = feature_columns(test, exclude=("row_idx", "id", "target"))
    model = LevelOneHot(inputCols=feats, orderCol="row_idx", minLevels=3, maxLevels=6, infix="_oh_",
                        indicatorType="int").fit(test)
    return _one_hot_long(model, _distinct(spark, tables_dir, "policy_test"))


def _one_hot_sql(source_levels: str, targets: str, lo: int, hi: int, infix: str) -> str:
    parts = []
    for c in FEATURE_NAMES:
        text = f"CAST({c} AS VARCHAR)"
        gate = (
            f"(SELECT count(DISTINCT {c}) + max(CASE WHEN {_x(c)} IS NULL THEN 1 ELSE 0 END) FROM {source_levels})"
        )
        parts.append(
            f"SELECT id, '{c}' AS column, CASE WHEN {c} IN (SELECT {c} FROM {source_levels} WHERE {_x(c)} IS NOT NULL) "
            f"AND {_x(c)} IS NOT NULL THEN '{c}{infix}' || {text} ELSE NULL END AS indicator FROM {targets} "
            f"WHERE {gate} BETWEEN {lo} AND {hi}"
        )
    return " UNION ALL ".join(parts)


ONE_HOT_TRAIN_FITTED_SQL = _one_hot_sql(
    "policy_train",
    f"(SELECT DISTINCT ON (id) * FROM (SELECT id, {_in(FEATURE_NAMES)} FROM policy_train "
    f"UNION ALL SELECT id, {_in(FEATURE_NAMES)} FROM policy_test))",
    3, 19, "_",
)
ONE_HOT_SELF_FITTED_SQL = _one_hot_sql("policy_test", _DISTINCT_TEST, 3, 6, "_oh_")


def policy_level_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoded column, how many distinct test policies have a level that training never had."""
    train = _policy(spark, tables_dir)
    found = lv.collect_levels(train, feature_columns(train), "id", list_below=20)
    levels = {c: values for c, (n, values) in found.items() if 3 <= n <= 19}
    test = _distinct(spark, tables_dir, "policy_test")

    def unseen(c):
        cell = stats.clean(F.col(c))
        return F.when(cell.isNull(), F.lit(None not in levels[c])).otherwise(~cell.isin([v for v in levels[c] if v is not None]))

    counts = test.agg(F.count("*").alias("n"), *[F.count_if(unseen(c)).alias(c) for c in levels])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("unseen_rows"), F.try_divide(F.col(c), "n").alias("unseen_share")) for c in levels]
    if not rows:
        return spark.createDataFrame([], "column string, unseen_rows bigint, unseen_share double")
    return counts.select(F.inline(F.array(*rows)))


POLICY_LEVEL_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (unseen) AS unseen_rows, count(*) FILTER (unseen) / nullif(count(*), 0) AS unseen_share "
    f"FROM (SELECT COALESCE({_x(c)}, 'infinity') NOT IN (SELECT COALESCE({_x(c)}, 'infinity') FROM policy_train) AS unseen FROM {_DISTINCT_TEST}) "
    f"HAVING (SELECT count(DISTINCT COALESCE({_x(c)}, 'infinity')) FROM policy_train) BETWEEN 3 AND 19"
    for c in FEATURE_NAMES
)


# -------------------------------------------------------------- pipelines


def _basic_model(spark, tables_dir, train_ordered=None):
    train = train_ordered if train_ordered is not None else _ordered(spark, tables_dir)
    feats = feature_columns(train, exclude=("row_idx", "id", "target"))
    return feat.basic_pipeline(feats).fit(train), feats


def basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originals, the -1 count and training-fitted indicators, for both tables' distinct rows."""
    model, feats = _basic_model(spark, tables_dir)
    train = feat.basic_vectors(model, _distinct(spark, tables_dir), feats)
    test = feat.basic_vectors(model, _distinct(spark, tables_dir, "policy_test"), feats)
    return train.unionByName(test)


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, widened columns and model input width of the basic training features."""
    model, feats = _basic_model(spark, tables_dir)
    rows = _distinct(spark, tables_dir).count()
    columns = 2 + len(feat.basic_feature_names(model, feats))
    return spark.createDataFrame([(rows, columns, columns - 2)], "rows bigint, columns int, features int")


def extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product, -1 count, median/mean flags, small one-hot sets, then mean-range scaling."""
    ordered = _ordered(spark, tables_dir)
    distinct = stored(feat.first_copies(ordered), "distinct-policies")  # fitting reads the rows many times
    feats = feature_columns(ordered, exclude=("row_idx", "id", "target"))
    model = feat.fit_extended(distinct, feats, order_col="row_idx")
    return model.transform(distinct)


# ------------------------------------------------------------------ flags


def _flags(spark, tables_dir, stat: str, suffix: str) -> DataFrame:
    df = _distinct(spark, tables_dir)
    cols = feat.non_binary(feature_columns(df))
    values = feat.fitted_stats(df, cols) if stat == "median" else feat.fitted_moments(df, cols)
    flags = [feat.above(c, values[c][stat]).alias(f"{c}{suffix}") for c in cols]
    wide = df.select("id", *flags)
    return wide.unpivot(["id"], [f"{c}{suffix}" for c in cols], "column", "flag")


def above_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy and non-binary feature: value strictly above the feature's median."""
    return _flags(spark, tables_dir, "median", "_median_range")


def above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy and non-binary feature: value strictly above the feature's mean."""
    return _flags(spark, tables_dir, "mean", "_mean_range")


def _flag_sql(agg: str, suffix: str) -> str:
    parts = [
        f"SELECT id, '{c}{suffix}' AS column, CAST(COALESCE({_x(c)} > (SELECT {agg}({_x(c)}) FROM {_DISTINCT_TRAIN}), "
        f"FALSE) AS INTEGER) AS flag FROM {_DISTINCT_TRAIN}"
        for c in _NONBIN
    ]
    return " UNION ALL ".join(parts)


ABOVE_MEDIAN_SQL = _flag_sql("median", "_median_range")
ABOVE_MEAN_SQL = _flag_sql("avg", "_mean_range")


# ---------------------------------------------------------------- scaling


def _long_scaled(spark, tables_dir, build, value: str) -> DataFrame:
    df = _distinct(spark, tables_dir)
    cols = feature_columns(df)
    m = feat.fitted_moments(df, cols)
    wide = df.select("id", *[build(c, m[c]).alias(c) for c in cols])
    return wide.unpivot(["id"], cols, "column", value)


def zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature standardised by its mean and sample standard deviation."""
    return _long_scaled(spark, tables_dir, lambda c, m: feat.zscore(c, m["mean"], m["std"]), "z")


def mean_range_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature as (value - mean) / (max - min)."""
    return _long_scaled(spark, tables_dir, lambda c, m: feat.mean_range(c, m["mean"], m["min"], m["max"]), "scaled")


def _scaled_sql(expr, value):
    return " UNION ALL ".join(
        f"SELECT id, '{c}' AS column, {expr(c)} AS {value} FROM {_DISTINCT_TRAIN}" for c in FEATURE_NAMES
    )


ZSCORE_SQL = _scaled_sql(
    lambda c: f"({_x(c)} - (SELECT avg({_x(c)}) FROM {_DISTINCT_TRAIN})) / "
    f"nullif((SELECT stddev_samp({_x(c)}) FROM {_DISTINCT_TRAIN}), 0)",
    "z",
)
MEAN_RANGE_SCALE_SQL = _scaled_sql(
    lambda c: f"({_x(c)} - (SELECT avg({_x(c)}) FROM {_DISTINCT_TRAIN})) / "
    f"nullif((SELECT max({_x(c)}) - min({_x(c)}) FROM {_DISTINCT_TRAIN}), 0)",
    "scaled",
)


def math_expansions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square, repeated square, log(1+|x|) and exp(x)-1 of each non-binary feature."""
    df = _distinct(spark, tables_dir)
    cols = feat.non_binary(feature_columns(df))
    rows = [
        F.struct(F.lit(c).alias("column"), *[e.alias(k) for k, e in feat.math_expansions(c).items()]) for c in cols
    ]
    return df.select("id", F.explode(F.array(*rows)).alias("s")).select("id", "s.*")


MATH_EXPANSIONS_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS column, {_x(c)} * {_x(c)} AS sq, {_x(c)} * {_x(c)} AS sqr, ln(1 + abs({_x(c)})) AS log, "
    f"exp({_x(c)}) - 1 AS exp FROM {_DISTINCT_TRAIN}"
    for c in _NONBIN
)


# ------------------------------------------------------------- statistics


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median, sample std, min and max of every feature."""
    df = _distinct(spark, tables_dir)
    return stats.column_stats(df, feature_columns(df)).drop("position")


COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({_x(c)}) AS n_values, avg({_x(c)}) AS mean, median({_x(c)}) AS median, "
    f"stddev_samp({_x(c)}) AS std, min({_x(c)}) AS min, max({_x(c)}) AS max FROM {_DISTINCT_TRAIN}"
    for c in FEATURE_NAMES
)


def feature_claim_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each feature alone ranks policies with a claim above the others."""
    df = feat.distinct_rows(_policy(spark, tables_dir).where(F.col("target").isin(0, 1)))
    return metrics.single_column_auc(df, feature_columns(df), "target")


FEATURE_CLAIM_AUC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(COALESCE(sum(p), 0) AS BIGINT) AS claims, CAST(COALESCE(sum(q), 0) AS BIGINT) AS others, "
    f"sum(p * (below - q / 2)) / nullif(sum(p) * sum(q), 0) AS auc FROM (SELECT p, q, sum(q) OVER (ORDER BY v) AS below FROM "
    f"(SELECT {_x(c)} AS v, sum(target) AS p, sum(1 - target) AS q FROM {_DISTINCT_TRAIN} WHERE target IN (0, 1) AND {_x(c)} IS NOT NULL GROUP BY 1))"
    for c in FEATURE_NAMES
)


def approx_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of every feature from mergeable sketches (rank error 1e-4 n)."""
    df = _distinct(spark, tables_dir)
    cols = feature_columns(df)
    q = stats.approx_quantiles(stats.to_long(df, cols), [0.5], accuracy=10_000)
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(q, "column", "left").select(
        "column", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        F.element_at("q", 1).alias("median"),
    )


def approx_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL presence and approximate distinct count per feature; exact below 100."""
    df = _policy(spark, tables_dir)
    cols = feature_columns(df)
    approx = stats.level_counts_approx(df, cols, rsd=0.02).cache()
    low = [r["column"] for r in approx.where(F.col("levels_approx") < 200).select("column").collect()]
    if low:
        exact = stats.exact_small_counts(df, low, below=1_000_000)
        approx = approx.join(F.broadcast(exact), "column", "left").select(
            "column", "has_null", F.coalesce(F.col("n"), F.col("levels_approx")).cast("bigint").alias("levels_approx")
        )
    return approx


# ---------------------------------------------------------------- rows


def policy_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reject distinct rows whose target is NULL or not 0/1; write accepted rows as a table."""
    df = _distinct(spark, tables_dir)
    reason = (
        F.when(F.col("target").isNull(), F.lit("target_null"))
        .when(~F.col("target").isin(0, 1), F.lit("target_invalid"))
    )
    tagged = df.withColumn("_reason", reason)
    out = output_dir or new_work_dir(spark, "policy-quarantine")
    tagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(f"{out}/accepted")
    rejected = tagged.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


POLICY_QUARANTINE_SQL = (
    "SELECT id, CASE WHEN target IS NULL THEN 'target_null' ELSE 'target_invalid' END AS reason "
    f"FROM {_DISTINCT_TRAIN} WHERE target IS NULL OR target NOT IN (0, 1)"
)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct policy to ``validation`` (probability 1/4) or ``train``, by a seeded hash of its id."""
    ids = _policy(spark, tables_dir).select("id").distinct()
    return sampling.holdout_split(ids, "id", SEED, 0.25)


def bootstrap_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many seeded draws with replacement as there are distinct policies."""
    ids = _policy(spark, tables_dir).select("id").distinct()
    ranked = sampling.dense_ordinal(ids, "id", "pos")
    n = ids.count()
    return sampling.bootstrap(spark, ranked, n, SEED).select("draw", "id")


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000 training rows in file order."""
    return first_rows(_ordered(spark, tables_dir), 1000).select("row_idx", "id", "target")


def fixed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows in file order cut into consecutive chunks of 50,000."""
    return chunk_rows(_ordered(spark, tables_dir, "policy_test"), 50_000).select("row_idx", "id", "chunk")


# --------------------------------------------------------------- metrics


def _labelled(spark, tables_dir):
    return _distinct(spark, tables_dir).where(F.col("target").isin(0, 1))


def binary_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of ``ps_reg_01 > 0.5`` as a stand-in claim probability."""
    df = _labelled(spark, tables_dir).where(stats.clean(F.col("ps_reg_01")).isNotNull())
    return metrics.binary_accuracy(df, F.col("ps_reg_01"), F.col("target"))


BINARY_ACCURACY_SQL = (
    "SELECT avg(CASE WHEN (CASE WHEN ps_reg_01 > 0.5 THEN 1 ELSE 0 END) = target THEN 1.0 ELSE 0.0 END) AS accuracy, "
    f"count(*) AS rows FROM {_DISTINCT_TRAIN} WHERE target IN (0, 1) AND {_x('ps_reg_01')} IS NOT NULL"
)


def sigmoid_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stable log loss of the stand-in logit ``4*ps_car_13 - 5``."""
    z = F.lit(4.0) * stats.clean(F.col("ps_car_13")) - F.lit(5.0)
    df = _labelled(spark, tables_dir).where(z.isNotNull())
    return metrics.mean_sigmoid_logloss(df, z, F.col("target"))


SIGMOID_CROSS_ENTROPY_SQL = (
    "SELECT avg(greatest(z, 0) - z * target + ln(1 + exp(-abs(z)))) AS loss, count(*) AS rows FROM "
    f"(SELECT 4 * ({_x('ps_car_13')}) - 5 AS z, target FROM {_DISTINCT_TRAIN} WHERE target IN (0, 1)) "
    "WHERE z IS NOT NULL"
)


# --------------------------------------------------------------- answers


def risk_baseline_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the constant answer (probability 0 for every distinct test policy); return its lines."""
    ids = _policy(spark, tables_dir, "policy_test").select("id").distinct()
    out = output_dir or new_work_dir(spark, "risk-baseline")
    answers.write_probabilities(ids.select("id", F.lit(0.0).alias("target")), out)
    return answers.read_answer_lines(spark, out, ["id", "target"])


RISK_BASELINE_JOB_SQL = f"SELECT CAST(id AS VARCHAR) AS id, '0.00000' AS target FROM {_DISTINCT_TEST}"


def write_probabilities(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``ps_reg_01`` as stand-in probabilities in the answer format; return the lines."""
    scored = _distinct(spark, tables_dir, "policy_test").select("id", stats.clean(F.col("ps_reg_01")).alias("target"))
    out = output_dir or new_work_dir(spark, "probabilities")
    answers.write_probabilities(scored, out)
    return answers.read_answer_lines(spark, out, ["id", "target"])


WRITE_PROBABILITIES_SQL = (
    "SELECT CAST(id AS VARCHAR) AS id, CASE WHEN p IS NULL THEN NULL ELSE printf('%.5f', p) END AS target "
    f"FROM (SELECT id, {_x('ps_reg_01')} AS p FROM {_DISTINCT_TEST})"
)
