"""Joins of per-key statistics back onto a large table.

Two shapes recur in this library:

* a *small* statistics table (one row per group of a few low-cardinality
  columns, or per voyage). It is broadcast only after its size has been
  checked; beyond the limit it takes the ordinary shuffle join.
* a *large* per-key table whose keys are skewed (one ticket can hold a third
  of all rows). The few hot keys, found from the key counts, are joined by
  broadcast: a key is hot only if it holds a thousandth of all rows, so there
  are at most a thousand of them. Every other key takes the shuffle join,
  where no single key dominates a task any more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a statistics table may have to be broadcast.
SMALL_TABLE_ROWS = 100_000

# Keys with fewer rows than this fit any task and are never hot.
HOT_KEY_ROWS = 100_000

# A hot key holds at least this share of all rows, which bounds how many there can be.
HOT_KEY_SHARE = 1_000

# Groups of keys that are counted first when hot keys are looked for.
KEY_GROUPS = 65_536


def checked_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows (counted, not guessed)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def localize_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame | None:
    """Materialise a small result on the driver and return it as a broadcastable local table.

    Returns None when the result has more than ``max_rows`` rows. Turning a
    small fitted statistic into local data also cuts its lineage, so the
    table it came from is not recomputed by every later join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def join_small_stats(
    df: DataFrame,
    stats: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Join a per-group statistics table: broadcast when its size allows, shuffle join otherwise.

    The join is a plain equi-join, so rows with a NULL key match no group.
    """
    local = localize_small(stats, max_rows)
    return df.join(local if local is not None else stats, list(on), how)


def join_skewed_key_stats(
    df: DataFrame,
    stats: DataFrame,
    key: str | Sequence[str],
    count_col: str,
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
    row_bound: int | None = None,
) -> DataFrame:
    """Join per-key statistics whose key counts (``count_col``) may be heavily skewed.

    The rows of a hot key stay where they are: its statistics are broadcast.
    The result is the same as ``df.join(stats, key, how)`` for an inner or left
    join. When the caller knows an upper bound on the rows (``row_bound``)
    below ``hot_rows``, no key can be hot and the search is skipped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if row_bound is not None and row_bound < hot_rows:
        return df.join(stats, keys, how)
    total, most = stats.agg(F.sum(count_col), F.max(count_col)).first()
    if not most or most < hot_rows:
        return df.join(stats, keys, how)
    is_hot = F.col(count_col) >= max(hot_rows, total // HOT_KEY_SHARE)
    hot = stats.where(is_hot).collect()
    if not hot:
        return df.join(stats, keys, how)
    hot_stats = F.broadcast(df.sparkSession.createDataFrame(hot, stats.schema))
    hot_part = df.join(hot_stats, keys, "inner")
    rest = df.join(hot_stats.select(keys), keys, "left_anti").join(stats.where(~is_hot), keys, how)
    return hot_part.unionByName(rest)


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The keys that at least ``hot_rows`` rows and a thousandth of all rows have, as a local table.

    Rows are counted by groups of keys first, and key by key only in groups that
    are large enough to hold a hot one, so hardly anything is shuffled.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    large = F.collect_list(F.when(F.col("n") >= hot_rows, F.struct("g", "n")))
    total, groups = df.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), large).first()
    least = max(hot_rows, (total or 0) // HOT_KEY_SHARE)
    groups = [g for g, n in groups if n >= least]
    found = []
    if groups:
        found = df.where(group.isin(groups)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(*keys).collect()
    return df.sparkSession.createDataFrame(found, df.select(*keys).schema)
