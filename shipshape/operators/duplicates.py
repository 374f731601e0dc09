"""Exact-copy detection and removal.

Rows are compared on every column, NULL equal to NULL and NaN equal to NaN
(Spark normalises floating keys when grouping). All of these start with one
partial-then-final aggregate over the full row, so the copies of a row are
collapsed inside each map task before anything is shuffled: a group of
copies holding a third of the table costs one row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.operators.joins import HOT_KEY_ROWS, hot_keys


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, values unchanged."""
    return df.distinct()


def distinct_with_group_sizes(
    df: DataFrame, keys: Sequence[str], size: str, hot_rows: int = HOT_KEY_ROWS, row_bound: int | None = None
) -> DataFrame:
    """The distinct rows, each with the number of them that share its ``keys`` in the column ``size`` (NULL if a key is).

    Copies share their keys, so rows that are sent to their keys can be compared and
    counted there, and every row is shuffled once. Rows of hot keys and of
    NULL keys would crowd one task: they are compared by the whole row, and
    their few counts are broadcast. ``row_bound`` as in ``join_skewed_key_stats``.
    """
    keys = list(keys)
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    sizes = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    if row_bound is not None and row_bound < hot_rows:
        return df.repartition(*keys).distinct().withColumn(size, F.when(known, sizes))
    hot = F.broadcast(hot_keys(df.where(known), keys, hot_rows).withColumn("__hot", F.lit(True)))
    marked = df.join(hot, keys, "left").select(*df.columns, (~known | F.col("__hot").isNotNull()).alias("__hot"))
    spread = marked.where(~F.col("__hot")).drop("__hot").repartition(*keys).distinct().withColumn(size, sizes)
    crowded = marked.where("__hot").drop("__hot").distinct()
    counts = F.broadcast(crowded.where(known).groupBy(*keys).agg(F.count(F.lit(1)).alias(size)))
    return spread.unionByName(crowded.join(counts, keys, "left").select(*df.columns, size))


def copy_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row (over ``columns``, default all) with the number of its copies in ``copies``."""
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """rows, distinct_rows, duplicate_rows (= rows - distinct_rows) and duplicate_groups."""
    counts = copy_counts(df)
    return counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("duplicate_groups"),
    ).select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "duplicate_groups",
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` rows, ``versions`` distinct full rows."""
    counts = copy_counts(df)
    return (
        counts.groupBy(key)
        .agg(F.sum("copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )
