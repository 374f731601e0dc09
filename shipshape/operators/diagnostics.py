"""The tables behind the diagnostic charts: box plots, histograms, label balance.

Each chart needs one or two small fitted numbers (quartiles, min and max)
before the per-row pass; those are fitted by one aggregate and applied as
literals, so the second pass is a plain filtered aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.encode import Scale
from shipshape.operators.joins import localize_small
from shipshape.operators.stats import QUARTILES, exact_quantiles

WHISKER = 1.5


def _quartiles(df: DataFrame, features: Sequence[str]) -> dict[str, tuple]:
    return {f: (n, *q) for f, (n, q) in exact_quantiles(df, features, QUARTILES).items()}


def boxplot_stats(df: DataFrame, features: Sequence[str], stage: str) -> DataFrame:
    """stage, feature, non_null, q1, median, q3, whisker_low, whisker_high, fliers.

    Whiskers reach the furthest values within 1.5 IQR of the box and never end
    inside it; fliers are the values beyond the whiskers, which are exactly the
    values beyond the 1.5 IQR fences.
    """
    qs = _quartiles(df, features)
    aggs, entries = [], []
    for i, f in enumerate(features):
        n, q1, med, q3 = qs[f]
        x = F.col(f).cast("double")
        if q1 is None:
            lo_w = hi_w = F.lit(None).cast("double")
            fl = F.lit(0).cast("long")
        else:
            iqr = q3 - q1
            lo_f, hi_f = q1 - WHISKER * iqr, q3 + WHISKER * iqr
            aggs += [
                F.min(F.when(x >= F.lit(lo_f), x)).alias(f"lo{i}"),
                F.max(F.when(x <= F.lit(hi_f), x)).alias(f"hi{i}"),
                F.count_if((x < F.lit(lo_f)) | (x > F.lit(hi_f))).alias(f"fl{i}"),
            ]
            lo_w = F.least(F.lit(q1), F.col(f"lo{i}"))
            hi_w = F.greatest(F.lit(q3), F.col(f"hi{i}"))
            fl = F.col(f"fl{i}")
        entries.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(f).alias("feature"),
                F.lit(n).cast("long").alias("non_null"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(med).cast("double").alias("median"),
                F.lit(q3).cast("double").alias("q3"),
                lo_w.alias("whisker_low"),
                hi_w.alias("whisker_high"),
                fl.alias("fliers"),
            )
        )
    wide = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("__n"))
    return wide.select(F.inline(F.array(*entries)))


def boxplot_fliers(df: DataFrame, features: Sequence[str], stage: str, key: str) -> DataFrame:
    """One row per value beyond the whiskers: stage, feature, the row's key and the value."""
    qs = _quartiles(df, features)
    parts = []
    for f in features:
        _, q1, _, q3 = qs[f]
        if q1 is None:
            continue
        iqr = q3 - q1
        x = F.col(f).cast("double")
        parts.append(
            df.where((x < F.lit(q1 - WHISKER * iqr)) | (x > F.lit(q3 + WHISKER * iqr))).select(
                F.lit(stage).alias("stage"), F.lit(f).alias("feature"), F.col(key), x.alias("value")
            )
        )
    if not parts:
        return df.sparkSession.createDataFrame([], f"stage string, feature string, {key} bigint, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(
        *[F.min(F.col(f).cast("double")).alias(f"lo{i}") for i, f in enumerate(features)],
        *[F.max(F.col(f).cast("double")).alias(f"hi{i}") for i, f in enumerate(features)],
    ).collect()[0]
    return {f: (row[f"lo{i}"], row[f"hi{i}"]) for i, f in enumerate(features)}


def histogram(
    df: DataFrame, features: Sequence[str], stage: str, bins: int = 25
) -> tuple[DataFrame, dict[str, tuple]]:
    """Equal-width bins from min to max (last bin closed), with empty bins as 0.

    Returns the table (stage, feature, bin, lower_edge, upper_edge, passengers)
    and the (lo, hi) range used per feature. A constant feature is widened by
    0.5 on each side.
    """
    ranges = {}
    for f, (lo, hi) in value_ranges(df, features).items():
        if lo is not None and lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[f] = (lo, hi)
    spark = df.sparkSession
    entries = []
    for f, (lo, hi) in ranges.items():
        if lo is not None:
            x = F.col(f).cast("double")
            b = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("long")
            entries.append(F.struct(F.lit(f).alias("feature"), F.when(x.isNotNull(), b).alias("bin")))
    if entries:
        # all features are counted in one pass, and their few bins are kept
        found = df.select(F.inline(F.array(*entries))).where(F.col("bin").isNotNull())
        counted = found.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("passengers"))
        local = localize_small(counted)
        counted = counted if local is None else local
    parts = []
    for f in features:
        lo, hi = ranges[f]
        if lo is None:
            continue
        counts = counted.where(F.col("feature") == f).drop("feature")
        # edge b is lo + b (hi - lo) / bins, computed in that order for every edge
        span = F.lit(hi - lo)
        grid = spark.range(bins).select(
            F.col("id").alias("bin"),
            (F.lit(lo) + F.col("id") * span / F.lit(float(bins))).alias("lower_edge"),
            (F.lit(lo) + (F.col("id") + 1) * span / F.lit(float(bins))).alias("upper_edge"),
        )
        parts.append(
            grid.join(counts, "bin", "left").select(
                F.lit(stage).alias("stage"),
                F.lit(f).alias("feature"),
                "bin",
                "lower_edge",
                "upper_edge",
                F.coalesce(F.col("passengers"), F.lit(0)).cast("long").alias("passengers"),
            )
        )
    out = parts[0] if parts else spark.createDataFrame(
        [], "stage string, feature string, bin bigint, lower_edge double, upper_edge double, passengers bigint"
    )
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, ranges


def rescaled_histogram(hist: DataFrame, scaler: Mapping[str, Scale], stage: str) -> DataFrame:
    """The same bins after standardisation: edges mapped through (x - mean) / scale, counts kept.

    Standardisation is increasing, so every value stays in its bin; mapping the
    edges avoids re-binning the scaled values, where rounding could move a row.
    """
    out = hist
    for c in ("lower_edge", "upper_edge"):
        expr = F.col(c)
        for f, s in scaler.items():
            if s.mean is None or s.scale is None or not math.isfinite(s.scale):
                continue
            expr = F.when(F.col("feature") == F.lit(f), (F.col(c) - F.lit(s.mean)) / F.lit(s.scale)).otherwise(expr)
        out = out.withColumn(c, expr)
    return out.withColumn("stage", F.lit(stage))


def label_balance(df: DataFrame, label: str, stage: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows per class over the given class list; 0 for an absent class, other labels ignored."""
    spark = df.sparkSession
    domain = spark.range(len(classes)).select(
        F.element_at(F.array(*[F.lit(c) for c in classes]), (F.col("id") + 1).cast("int")).cast("long").alias(label)
    )
    counts = df.where(F.col(label).isin(*classes)).groupBy(label).agg(F.count(F.lit(1)).alias("passengers"))
    return domain.join(counts, label, "left").select(
        F.lit(stage).alias("stage"), F.col(label), F.coalesce(F.col("passengers"), F.lit(0)).cast("long").alias("passengers")
    )
