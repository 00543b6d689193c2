"""Feature operators over a policy-style table (key, label, numeric features).

Stateless features are column expressions.  Features that need statistics
(median and mean flags, scaling) take the fitted statistics as a small
driver-side dict: one number per column, gathered by a single aggregation.  The
two pipelines apply everything in one projection each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabularis.operators.encoders import LevelOneHot, LevelOneHotModel, SentinelCounter, sentinel_count
from tabularis.operators.stats import clean, column_stats, moments
from tabularis.sources.tables import POLICY_KEY, POLICY_LABEL, qcol


def distinct_rows(df: DataFrame, key: str = POLICY_KEY) -> DataFrame:
    """One row per key.  Rows that share a key are verbatim copies, so keeping
    any one is exact; the aggregation is partial on every partition."""
    return df.dropDuplicates([key])


def first_copies(df: DataFrame, order_col: str = "row_idx", key: str = POLICY_KEY) -> DataFrame:
    """One row per key: of its verbatim copies the one with the smallest ``order_col``."""
    copy = F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    return df.select(key, order_col, *[qcol(c) for c in df.columns if c not in (key, order_col)], copy.alias("_copy")).where("_copy = 1").drop("_copy")


def non_binary(cols: Sequence[str]) -> list[str]:
    """Columns whose name does not mark them binary (``_bin``)."""
    return [c for c in cols if "_bin" not in c]


def interaction(a: str, b: str):
    """``{a}_x_{b}``: the product of two columns as double; NULL or NaN gives NULL."""
    return (clean(qcol(a)) * clean(qcol(b))).alias(f"{a}_x_{b}")


def above(c: str, threshold: float | None):
    """1 when the cell is strictly above ``threshold``, else 0 (NULL and NaN give 0)."""
    if threshold is None:
        return F.lit(0)
    return F.coalesce(clean(qcol(c)) > F.lit(float(threshold)), F.lit(False)).cast("int")


def zscore(c: str, mean: float | None, std: float | None):
    """``(x - mean) / std`` (sample std); NULL when std is missing or zero."""
    if mean is None or not std:
        return F.lit(None).cast("double")
    return (clean(qcol(c)) - F.lit(mean)) / F.lit(std)


def mean_range(c, mean: float | None, lo: float | None, hi: float | None):
    """``(x - mean) / (max - min)``; NULL for a NULL cell or a zero range."""
    x = clean(qcol(c)) if isinstance(c, str) else c
    if mean is None or lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (x - F.lit(mean)) / F.lit(hi - lo)


def math_expansions(c: str):
    """``sq = x^2``, ``sqr = x^2`` (a repeated square, not a root), ``log = ln(1+|x|)``,
    ``exp = e^x - 1``."""
    x = clean(qcol(c))
    return {"sq": x * x, "sqr": x * x, "log": F.log1p(F.abs(x)), "exp": F.expm1(x)}


def fill_missing(df: DataFrame, cols: Sequence[str], code: int = -1) -> DataFrame:
    """Replace NULL and NaN cells of ``cols`` with the missing code; types are kept."""
    return df.fillna(code, subset=list(cols))


def fitted_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """``{column: {n_values, mean, std, min, max}}`` from one aggregation."""
    return {r["column"]: r.asDict() for r in moments(df, cols).collect()}


def fitted_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Moments plus exact median per column."""
    return {r["column"]: r.asDict() for r in column_stats(df, cols).collect()}


# ---------------------------------------------------------------- pipelines


def basic_pipeline(features: Sequence[str], order_col: str = "row_idx") -> Pipeline:
    """Missing-code count, then training-fitted indicators for columns with 3 to 19 levels."""
    return Pipeline(
        stages=[
            SentinelCounter(inputCols=list(features), outputCol="negative_one_vals"),
            LevelOneHot(inputCols=list(features), orderCol=order_col, minLevels=3, maxLevels=19, infix="_",
                        indicatorType="byte"),
        ]
    )


def basic_feature_names(model: PipelineModel, features: Sequence[str]) -> list[str]:
    enc = [s for s in model.stages if isinstance(s, LevelOneHotModel)][0]
    return list(features) + ["negative_one_vals"] + enc.indicator_names()


def basic_vectors(model: PipelineModel, df: DataFrame, features: Sequence[str], key: str = POLICY_KEY,
                  label: str | None = POLICY_LABEL, fill: float | None = None) -> DataFrame:
    """``(key, label, features)``: originals as double, the count, the indicators.

    Built as one projection: indicators are written inline in the array rather
    than added as columns first.  ``fill`` replaces NULL and NaN originals inside
    the vector (models need it); ``None`` keeps them NULL.
    """
    enc = [s for s in model.stages if isinstance(s, LevelOneHotModel)][0]
    cells = []
    for n in features:
        x = clean(qcol(n))
        cells.append(F.coalesce(x, F.lit(float(fill))) if fill is not None else x)
    cells.append(sentinel_count(list(features)).cast("double"))
    cells += [c.cast("double") for c in enc.indicator_columns()]
    lab = F.col(label).cast("int") if label and label in df.columns else F.lit(None).cast("int")
    return df.select(F.col(key), lab.alias("target"), F.array(*cells).alias("features"))


@dataclass
class ExtendedFeatureModel:
    """Fitted state of the extended feature set: statistics and levels, all small."""

    features: list[str]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    encoder: LevelOneHotModel
    scale: dict[str, tuple] = field(default_factory=dict)
    product: tuple[str, str] = ("ps_car_13", "ps_reg_03")

    def widen(self, df: DataFrame) -> DataFrame:
        a, b = self.product
        cols = [F.col(c) for c in df.columns]
        flags = []
        for c in non_binary(self.features):
            flags.append(above(c, self.medians.get(c)).alias(f"{c}_median_range"))
            flags.append(above(c, self.means.get(c)).alias(f"{c}_mean_range"))
        return df.select(
            *cols,
            interaction(a, b),
            sentinel_count(self.features).alias("negative_one_vals"),
            *flags,
            *self.encoder.indicator_columns(),
        )

    def names(self) -> list[str]:
        a, b = self.product
        flags = []
        for c in non_binary(self.features):
            flags += [f"{c}_median_range", f"{c}_mean_range"]
        return list(self.features) + [f"{a}_x_{b}", "negative_one_vals"] + flags + self.encoder.indicator_names()

    def transform(self, df: DataFrame, key: str = POLICY_KEY, label: str = POLICY_LABEL) -> DataFrame:
        wide = self.widen(df)
        scaled = [mean_range(clean(qcol(n)), *self.scale.get(n, (None, None, None))) for n in self.names()]
        lab = F.col(label).cast("int") if label in df.columns else F.lit(None).cast("int")
        return wide.select(F.col(key), lab.alias("target"), F.array(*scaled).alias("features"))


def fit_extended(df: DataFrame, features: Sequence[str], order_col: str = "row_idx") -> ExtendedFeatureModel:
    """Fit in two passes: raw statistics and levels, then the statistics of the
    widened table used for the final mean-range scaling."""
    features = list(features)
    stats = fitted_stats(df, non_binary(features))
    enc = LevelOneHot(inputCols=features, orderCol=order_col, minLevels=3, maxLevels=6, infix="_oh_",
                      indicatorType="int").fit(df)
    model = ExtendedFeatureModel(
        features=features,
        medians={c: s["median"] for c, s in stats.items()},
        means={c: s["mean"] for c, s in stats.items()},
        encoder=enc,
    )
    wide = model.widen(df)
    mom = fitted_moments(wide, model.names())
    model.scale = {c: (m["mean"], m["min"], m["max"]) for c, m in mom.items()}
    return model
