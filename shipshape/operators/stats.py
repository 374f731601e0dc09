"""Exact and approximate statistics: quantiles, modes, counts over a domain.

Exact quantiles come from value counts spread over tasks by ranges of values,
for whole columns and for groups alike. For few rows, Spark's ``percentile``
aggregate gives the same numbers sooner; its memory follows the number of
*distinct* values in a group. ``percentile_approx`` (Greenwald-Khanna sketches,
mergeable, bounded memory) is the faster variant, with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.columns import nan_to_null, round_half_even
from shipshape.operators.joins import checked_broadcast
from shipshape.operators.running import running_totals
from shipshape.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)

# Different values that are looked through in one place.
FEW_VALUES = 200_000

# With no more rows than this, the distinct values of any group fit into one task.
ONE_TASK_ROWS = 2_000_000


def accuracy_for(eps: float) -> int:
    """``percentile_approx`` accuracy whose rank error 1/accuracy stays well inside ``eps``."""
    return max(100, int(math.ceil(10.0 / eps)))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], discrete: bool = False, weight: str | None = None
) -> dict[str, tuple[int, list[float | None]]]:
    """Per column: how many values it has, and its exact quantiles (None without values).

    Equal values are counted first. Up to ``FEW_VALUES`` different ones are looked
    through at once; more are spread over tasks by ranges. The tasks' totals tell which range holds a wanted rank, and running
    counts inside that range find it, so no task ever holds all distinct
    values. Quantiles are interpolated between the two values around
    (n - 1) p; with ``discrete``, each is the smallest value that at least a share p
    of the values does not exceed. NULL and NaN are ignored. The column ``weight``
    tells how many rows each row stands for.
    """
    entries = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)]
    rows = df.select(F.inline(F.array(*entries)), *([F.col(weight).alias("w")] if weight else []))
    n = F.sum("w") if weight else F.count(F.lit(1))
    counts = rows.where("x is not null and not isnan(x)").groupBy("i", "x").agg(n.alias("n"))
    counts = counts.persist()
    try:
        few = counts.limit(FEW_VALUES + 1).toArrow()
        if few.num_rows <= FEW_VALUES:
            sizes, at = _ranked_locally(few, len(columns))
        else:
            sizes, at = _ranked_by_ranges(counts, len(columns), probs, discrete)
    finally:
        counts.unpersist()

    def value(i: int, p: float) -> float | None:
        if not sizes[i]:
            return None
        low, high = _ranks(sizes[i], p, discrete)
        if at(i, low) == at(i, high):
            return at(i, low)
        middle = (sizes[i] - 1) * p
        return (high - middle) * at(i, low) + (middle - low) * at(i, high)

    return {c: (sizes[i], [value(i, p) for p in probs]) for i, c in enumerate(columns)}


def _ranks(n: int, p: float, discrete: bool) -> tuple[int, int]:
    """Places, from 0, of the values on both sides of a quantile of ``n`` sorted values."""
    if discrete:
        rank = max(math.ceil(Fraction(str(p)) * n) - 1, 0)
        return rank, rank
    return math.floor((n - 1) * p), math.ceil((n - 1) * p)


def _ranked_locally(counts: pa.Table, columns: int) -> tuple[list[int], Callable[[int, int], float]]:
    """Number of values by column, and a function of column and place, from a few counted values."""
    column, x, n = (counts.column(c).to_numpy() for c in ("i", "x", "n"))
    parts = []
    for i in range(columns):
        own = np.flatnonzero(column == i)
        own = own[np.argsort(x[own])]
        parts.append((x[own], np.cumsum(n[own])))
    sizes = [int(upto[-1]) if len(upto) else 0 for _, upto in parts]
    return sizes, lambda i, rank: float(parts[i][0][np.searchsorted(parts[i][1], rank, side="right")])


def _ranked_by_ranges(
    counts: DataFrame, columns: int, probs: Sequence[float], discrete: bool
) -> tuple[list[int], Callable[[int, int], float]]:
    """As ``_ranked_locally`` for any number of values, at the places that the quantiles ask for."""
    # written once, as ranges drawn anew would not fit the totals
    ranges = cut_lineage(counts.repartitionByRange("i", "x").withColumn("part", F.spark_partition_id()))
    totals: list[list[tuple[int, int]]] = [[] for _ in range(columns)]
    for i, part, n in sorted(ranges.groupBy("i", "part").agg(F.sum("n")).collect()):
        totals[i].append((part, n))
    sizes = [sum(n for _, n in parts) for parts in totals]

    wanted = []
    for i, parts in enumerate(totals):
        for rank in sorted({r for p in probs for r in _ranks(sizes[i], p, discrete)} if parts else ()):
            before = 0
            for part, n in parts:
                if rank < before + n:
                    wanted.append((i, part, rank, rank - before))
                    break
                before += n
    places = F.broadcast(counts.sparkSession.createDataFrame(wanted, "i int, part int, rank long, place long"))
    upto = F.sum("n").over(Window.partitionBy("i", "part").orderBy("x"))
    found = (
        ranges.join(places.select("i", "part").distinct(), ["i", "part"], "left_semi")
        .withColumn("upto", upto)
        .join(places, ["i", "part"])
        .where("place < upto and place >= upto - n")
    )
    at = {(r["i"], r["rank"]): r["x"] for r in found.select("i", "rank", "x").collect()}
    return sizes, lambda i, rank: at[i, rank]


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], values: Sequence[str], probs: Sequence[float], row_bound: int | None = None, weight: str | None = None
) -> DataFrame:
    """Per group of ``by``: exact interpolated quantiles of each value column, an array of its name (NULLs without values).

    Equal to the ``percentile`` aggregate, which is used when ``row_bound`` promises few
    rows. Otherwise the values of all groups are counted, put in one order and
    numbered by running totals, so that a group of any size spreads over many
    tasks. NULL keys form groups; NULL and NaN values are ignored. ``weight`` as in
    ``exact_quantiles``.
    """
    times = F.col(weight) if weight else F.lit(1)
    if row_bound is not None and row_bound <= ONE_TASK_ROWS:
        wanted = F.array(*[F.lit(float(p)) for p in probs])
        none = F.array(*[F.lit(None).cast("double") for _ in probs])
        found = [F.percentile(nan_to_null(F.col(v).cast("double")), wanted, times) for v in values]
        return df.groupBy(*by).agg(*[F.coalesce(q, none).alias(v) for q, v in zip(found, values, strict=True)])

    entries = [F.struct(F.lit(i).alias("__i"), nan_to_null(F.col(v).cast("double")).alias("__x")) for i, v in enumerate(values)]
    keys = [*by, "__i"]
    # NULL values come first and count for nothing, but keep their group
    n = F.sum(F.when(F.col("__x").isNotNull(), F.col("__w")).otherwise(0)) if weight else F.count("__x")
    counts = df.select(*by, *([times.alias("__w")] if weight else []), F.inline(F.array(*entries))).groupBy(*keys, "__x").agg(n.alias("__n"))
    placed = cut_lineage(running_totals(counts, [F.asc_nulls_first(k) for k in [*keys, "__x"]], {"__upto": F.col("__n")}))
    groups = placed.groupBy(*keys).agg(F.min(F.col("__upto") - F.col("__n")).alias("__before"), F.sum("__n").alias("__size"))
    groups = checked_broadcast(groups.withColumnsRenamed({k: f"__of_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys]
    end = F.col("__upto") - F.col("__before")
    aggs = []
    for k, p in enumerate(probs):
        middle = (F.col("__size") - 1) * F.lit(float(p))
        for name, rank in (("low", F.floor(middle)), ("high", F.ceil(middle))):
            aggs.append(F.max(F.when((end - F.col("__n") <= rank) & (rank < end), F.col("__x"))).alias(f"__{name}{k}"))
    found = placed.join(groups, same).groupBy(*keys, "__size").agg(*aggs)

    def value(k: int, p: float) -> Column:
        middle, low, high = (F.col("__size") - 1) * F.lit(float(p)), F.col(f"__low{k}"), F.col(f"__high{k}")
        return F.when(low == high, low).otherwise((F.ceil(middle) - middle) * low + (middle - F.floor(middle)) * high)

    quantiles = found.select(*keys, F.array(*[value(k, p) for k, p in enumerate(probs)]).alias("__q"))
    return quantiles.groupBy(*by).agg(*[F.first(F.when(F.col("__i") == i, F.col("__q")), ignorenulls=True).alias(v) for i, v in enumerate(values)])


def numeric_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: non-null count, exact q1 / median / q3, min and max (as doubles)."""
    found = exact_quantiles(df, features, (*QUARTILES, 0.0, 1.0))
    return df.sparkSession.createDataFrame(
        [(f, n, *values) for f, (n, values) in found.items()],
        "feature string, non_null_count bigint, q1 double, median double, q3 double, min double, max double",
    )


def grouped_quartiles(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group of ``by`` (NULL keys dropped): rows, non-null values and exact q1 / median / q3."""
    x = F.col(value).cast("double")
    present = df
    for key in by:
        present = present.where(F.col(key).isNotNull())
    return (
        present.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(x).alias("non_null"),
            F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])).alias("q"),
        )
        .select(
            *by,
            "rows",
            "non_null",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def column_modes(
    df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Most frequent non-null value of each column, as text, with its count and the non-null count.

    Ties go to the smallest value: numerically for ``numeric`` columns, by code
    point for text. The (column, value) counts are aggregated map-side first, so
    a dominant value costs one row per task. An all-null column gives NULL and 0.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias(
                    "num"
                ),
                F.col(c).cast("string").alias("value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    counts = (
        df.select(F.inline(entries))
        .groupBy("position", "num", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    present = F.col("value").isNotNull()
    best = counts.groupBy("position").agg(
        F.min_by(
            F.struct(F.col("value"), F.col("n")),
            F.when(present, F.struct(-F.col("n"), F.col("num"), F.col("value"))),
        ).alias("best"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
    )
    names = df.sparkSession.createDataFrame(
        list(enumerate(columns)), "position int, column string"
    )
    return (
        F.broadcast(names)
        .join(best, "position", "left")
        .select(
            "column",
            F.col("best.value").alias("mode"),
            F.coalesce(F.col("best.n"), F.lit(0)).cast("long").alias("mode_count"),
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null_count"),
        )
    )


def counts_over_domain(
    df: DataFrame, column: str, domain: DataFrame, domain_column: str, name: str = "count"
) -> DataFrame:
    """Rows of ``df`` per value of the ``domain`` table: 0 for absent values, others ignored."""
    counts = df.groupBy(F.col(column).alias(domain_column)).agg(F.count(F.lit(1)).alias(name))
    return domain.join(counts, domain_column, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("long")
    )


def label_rates(df: DataFrame, label: str, stage: str) -> DataFrame:
    """rows, labelled (non-null), positives (= 1), rate and rate rounded to 4 places."""
    y = F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(y).alias("labelled"),
        F.count_if(y == 1).alias("positives"),
    ).select(
        F.lit(stage).alias("stage"),
        "rows",
        "labelled",
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("labelled")).alias("rate"),
    ).withColumn("rate_4", round_half_even("rate", 4))
