"""Tukey IQR fences, outlier flags, audit rows and policy comparison.

Fitting is one pass over the table (exact or approximate quartiles of every
feature together); applying the fences is a narrow projection
with the bounds as literals, so flagging, splitting and auditing never
shuffle. Comparisons are strict and a NULL value is never an outlier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.columns import outside, round_half_even
from shipshape.operators.running import running_totals
from shipshape.operators.stats import accuracy_for, exact_quantiles

# Multipliers that differ by no more than this share count as one.
SAME_MULTIPLIER = 1e-9


@dataclass(frozen=True)
class Fence:
    feature: str
    multiplier: float
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.iqr is None else self.q1 - self.multiplier * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.iqr is None else self.q3 + self.multiplier * self.iqr


def quartile_table(
    df: DataFrame, features: Sequence[str], approx_eps: float | None = None
) -> DataFrame:
    """One row per feature with its q1 and q3 (exact, or within ``approx_eps`` rank error)."""
    if approx_eps is None:
        found = exact_quantiles(df, features, (0.25, 0.75))
        return df.sparkSession.createDataFrame([(f, *q) for f, (_, q) in found.items()], "feature string, q1 double, q3 double")
    probs = F.array(F.lit(0.25), F.lit(0.75))
    wide = df.agg(
        *[F.percentile_approx(F.col(f).cast("double"), probs, accuracy_for(approx_eps)).alias(f"q{i}") for i, f in enumerate(features)]
    )
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("q3"),
        )
        for i, f in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*entries)))


def fences_from_quartiles(quartiles: DataFrame, multipliers: Sequence[float]) -> DataFrame:
    """feature, iqr_multiplier, q1, q3, iqr, lower_bound, upper_bound for every multiplier."""
    mult = F.explode(F.array(*[F.lit(float(m)) for m in multipliers])).alias("iqr_multiplier")
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("feature", mult, "q1", "q3").select(
        "feature",
        "iqr_multiplier",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.col("iqr_multiplier") * iqr).alias("lower_bound"),
        (F.col("q3") + F.col("iqr_multiplier") * iqr).alias("upper_bound"),
    )


def iqr_fences(
    df: DataFrame,
    features: Sequence[str],
    multipliers: Sequence[float] = (1.5, 3.0),
    approx_eps: float | None = None,
) -> DataFrame:
    """Tukey fences q1 - k iqr and q3 + k iqr for each feature and multiplier, unrounded."""
    return fences_from_quartiles(quartile_table(df, features, approx_eps), multipliers)


def fit_fences(
    df: DataFrame,
    features: Sequence[str],
    multipliers: Sequence[float] = (1.5, 3.0),
    approx_eps: float | None = None,
) -> dict[tuple[str, float], Fence]:
    """Fit the quartiles once and return the fences as plain numbers."""
    row = quartile_table(df, features, approx_eps).collect()
    q = {r["feature"]: (r["q1"], r["q3"]) for r in row}
    return {(f, float(m)): Fence(f, float(m), *q[f]) for m in multipliers for f in features}


def fences_frame(spark, fences: Mapping[tuple[str, float], Fence]) -> DataFrame:
    rows = [
        (f.feature, f.multiplier, f.q1, f.q3, f.iqr, f.lower, f.upper) for f in fences.values()
    ]
    return spark.createDataFrame(
        rows,
        "feature string, iqr_multiplier double, q1 double, q3 double, iqr double, "
        "lower_bound double, upper_bound double",
    )


def _outside(fence: Fence) -> Column:
    if fence.lower is None:
        return F.lit(False)
    return outside(fence.feature, fence.lower, fence.upper)


def outlier_reason(fences: Sequence[Fence]) -> Column:
    """The features a row lies outside of, in the given order, joined by ', '; NULL if none."""
    parts = [F.when(_outside(f), F.lit(f.feature)) for f in fences]
    return F.nullif(F.concat_ws(", ", *parts), F.lit(""))


def split_outliers(
    df: DataFrame, fences: Sequence[Fence], reason_col: str = "OutlierReason"
) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): removed rows carry the reason column. kept + removed = df, always."""
    any_out = F.lit(False)
    for f in fences:
        any_out = any_out | _outside(f)
    kept = df.where(~any_out)
    removed = df.where(any_out).withColumn(reason_col, outlier_reason(fences))
    return kept, removed


def outlier_summary(
    df: DataFrame,
    fences: Mapping[tuple[str, float], Fence],
    removal_multiplier: float = 3.0,
    places: int = 4,
) -> DataFrame:
    """Rounded fences with the rows outside each (counted with the unrounded bounds)."""
    keys = list(fences)
    counts = df.agg(*[F.count_if(_outside(fences[k])).alias(f"n{i}") for i, k in enumerate(keys)])
    entries = []
    for i, k in enumerate(keys):
        f = fences[k]

        def r(v):
            return round_half_even(F.lit(v).cast("double"), places)

        entries.append(
            F.struct(
                F.lit(i + 1).cast("long").alias("row_order"),
                F.lit(f.feature).alias("feature"),
                F.lit(f.multiplier).alias("iqr_multiplier"),
                r(f.q1).alias("q1"),
                r(f.q3).alias("q3"),
                r(f.iqr).alias("iqr"),
                r(f.lower).alias("lower_bound"),
                r(f.upper).alias("upper_bound"),
                F.col(f"n{i}").alias("outlier_rows"),
                F.lit(f.multiplier == removal_multiplier).alias("used_for_removal"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))


def policy_impact(
    df: DataFrame,
    fences: Mapping[tuple[str, float], Fence],
    label: str,
) -> DataFrame:
    """Per multiplier: rows any feature puts outside, rows kept, mean label of the kept rows."""
    multipliers = sorted({m for _, m in fences})
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(multipliers):
        out = F.lit(False)
        for (_, mult), fence in fences.items():
            if mult == m:
                out = out | _outside(fence)
        aggs += [
            F.count_if(out).alias(f"r{i}"),
            F.avg(F.when(~out, F.col(label).cast("double"))).alias(f"k{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("iqr_multiplier"),
            F.col(f"r{i}").alias("rows_removed"),
            (F.col("rows") - F.col(f"r{i}")).alias("rows_kept"),
            F.col(f"k{i}").alias("rate_kept"),
        )
        for i, m in enumerate(multipliers)
    ]
    return wide.select(F.inline(F.array(*entries)))


def policy_curve(df: DataFrame, quartiles: Mapping[str, tuple[float | None, float | None]], label: str) -> DataFrame:
    """What every possible IQR multiplier removes: iqr_multiplier, rows_removed, rows_kept and the mean label kept.

    A row is removed by all multipliers below its own: the distance of a value to
    the nearer quartile in IQRs, the largest over all features (``quartiles`` has
    q1 and q3 by feature). Rows are counted by multiplier, and running totals over
    the counts give the curve, so it takes one pass for any number of multipliers.
    A value outside quartiles that are equal is removed by all of them.
    """
    own = [F.lit(0.0)]
    for feature, (q1, q3) in quartiles.items():
        if q1 is not None:
            x = F.col(feature).cast("double")
            away = F.greatest(F.lit(q1) - x, x - F.lit(q3), F.lit(0.0))
            own.append(F.when(away > 0, away / F.lit(q3 - q1) if q3 > q1 else F.lit(float("inf"))).otherwise(0.0))
    y = F.col(label).cast("double")
    counts = [F.count(F.lit(1)).alias("rows"), F.count(y).alias("labelled"), F.coalesce(F.sum(y), F.lit(0.0)).alias("positives")]
    # what rounding errors part lies in one cell of a logarithmic grid, or in two cells side by side
    cell = F.when(F.col("m") > 0, F.floor(F.log("m") / SAME_MULTIPLIER))
    rows = df.select(F.greatest(*own, F.lit(0.0)).alias("m"), label).groupBy("m").agg(*counts)
    finite = rows.where(F.col("m") < float("inf")).groupBy(cell.alias("cell")).agg(
        F.min("m").alias("low"), F.max("m").alias("high"), *[F.sum(c).alias(c) for c in ("rows", "labelled", "positives")]
    )
    before = finite.select((F.col("cell") + 1).alias("cell"), F.col("high").alias("before"))
    starts = F.when(F.col("before").isNull() | (F.col("low") - F.col("before") > F.col("low") * SAME_MULTIPLIER), 1).otherwise(0)
    nothing = df.sparkSession.createDataFrame([(0.0, 0, 0, 0.0, 1)], "low double, rows long, labelled long, positives double, starts int")
    classes = finite.join(before, "cell", "left").select("low", "rows", "labelled", "positives", starts.alias("starts")).unionByName(nothing)
    names = ("rows", "labelled", "positives")
    placed = running_totals(classes, [F.col("low"), F.col("rows")], {"class": F.when(F.col("low") > 0, F.col("starts")), **{f"upto_{c}": F.col(c) for c in names}})
    kept = placed.groupBy("class").agg(F.min("low").alias("m"), *[F.max(f"upto_{c}").alias(c) for c in names])
    total = df.count()
    short = F.round("m", 9)  # 1.5 rather than 1.5000000000000002
    return kept.select(
        F.when(F.abs(short - F.col("m")) <= F.col("m") * 1e-12, short).otherwise(F.col("m")).alias("iqr_multiplier"),
        (F.lit(total) - F.col("rows")).alias("rows_removed"),
        F.col("rows").alias("rows_kept"),
        F.try_divide(F.col("positives"), F.col("labelled")).alias("rate_kept"),
    )
