"""One-hot encoding and standardisation, each split into a fit and an apply half.

Fitting levels is one distributed aggregate of (column, level) counts; its
result, one row per output column, reaches the driver to define the schema. Fitting the scaler is one aggregate of means and
population deviations. Applying either is a single ``select`` (one generated
code block for all dummies), never a ``withColumn`` loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column, level, position (code point order from 1), column_name and rows per level."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("idx"), F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
            for i, c in enumerate(columns)
        ]
    )
    counts = (
        df.select(F.inline(entries))
        .where(F.col("level").isNotNull())
        .groupBy("idx", "column", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The window runs over the aggregated levels only (a handful of rows per column).
    w = Window.partitionBy("idx").orderBy("level")
    return counts.select(
        "idx",
        "column",
        "level",
        F.row_number().over(w).cast("long").alias("position"),
        F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("column_name"),
        "rows",
    )


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels per column, however many there are."""
    levels = category_levels(df, columns)
    rows = levels.select("column", "level", "position").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column"], r["position"])):
        out[r["column"]].append(r["level"])
    names = [f"{c}_{lv}" for c in columns for lv in out[c]]
    if len(set(names)) != len(names):
        raise ValueError("two encoded levels would produce the same column name")
    return out


def one_hot_columns(levels: Mapping[str, Sequence[str]]) -> list[Column]:
    """A 0/1 ``bigint`` column ``<column>_<level>`` per level: 1 when the value equals the level exactly."""
    out = []
    for c, lv in levels.items():
        text = F.col(c).cast("string")
        for level in lv:
            out.append(F.coalesce(text == F.lit(level), F.lit(False)).cast("long").alias(f"{c}_{level}"))
    return out


@dataclass(frozen=True)
class Scale:
    feature: str
    mean: float | None
    scale: float | None


def scaler_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """feature, mean_used_by_scaler, scale_used_by_scaler (population deviation, 1 when it is 0)."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"m{i}").alias("mean_used_by_scaler"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale_used_by_scaler"),
        )
        for i, f in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*entries)))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
    rows = scaler_table(df, features).collect()
    return {r["feature"]: Scale(r["feature"], r["mean_used_by_scaler"], r["scale_used_by_scaler"]) for r in rows}


def standardized(c: str, s: Scale) -> Column:
    """(x - mean) / scale as a double; NULL stays NULL."""
    if s.mean is None or s.scale is None:
        return F.lit(None).cast("double").alias(c)
    return ((F.col(c).cast("double") - F.lit(s.mean)) / F.lit(s.scale)).alias(c)


def scales_frame(spark, scaler: Mapping[str, Scale]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.mean, s.scale) for s in scaler.values()],
        "feature string, mean_used_by_scaler double, scale_used_by_scaler double",
    )
