"""Merging corrected passenger records into the manifest, latest version winning.

All versions of all passengers are unioned and reduced with one maximum
per PassengerId over structs that begin with what orders them (stamp, source
rank, file, line). It aggregates partially in every task, so a passenger with many
versions is reduced before the shuffle, and no join is needed: the voyage
id is carried by the base (manifest) versions through the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shipshape.sources.tables import PASSENGER_COLUMNS

MERGED_COLUMNS = PASSENGER_COLUMNS + ["VoyageId", "UpdatedAt", "Source"]
_VALUES = [c for c in PASSENGER_COLUMNS if c != "PassengerId"]

# Source ranks: on equal stamps a CSV version beats a manifest version.
_RANK = {"manifest": 0, "csv": 1}


def _all_versions(base: DataFrame, csv_rows: DataFrame, base_stamp: str) -> tuple[DataFrame, Column]:
    """Every version of every passenger, and its values behind what orders them, so that the largest wins."""
    merged_before = "Source" in base.columns and base_stamp == "UpdatedAt"
    rank = F.when(F.col("Source") == "csv", _RANK["csv"]).otherwise(_RANK["manifest"]) if merged_before else F.lit(_RANK["manifest"])
    base_v = base.select(
        *PASSENGER_COLUMNS,
        F.col("VoyageId"),
        F.col(base_stamp).alias("__stamp"),
        rank.alias("__rank"),
        F.lit("").alias("__file"),
        F.lit(-1).cast("long").alias("__line"),
    )
    csv_v = csv_rows.select(
        *PASSENGER_COLUMNS,
        F.lit(None).cast("long").alias("VoyageId"),
        F.col("received_at").alias("__stamp"),
        F.lit(_RANK["csv"]).alias("__rank"),
        F.col("file_name").alias("__file"),
        F.col("line_no").cast("long").alias("__line"),
    )
    versions = base_v.unionByName(csv_v).where(F.col("PassengerId").isNotNull())
    return versions, F.struct("__stamp", "__rank", "__file", "__line", *_VALUES)


def merge_latest(base: DataFrame, csv_rows: DataFrame, base_stamp: str = "LoadedAt") -> DataFrame:
    """One row per PassengerId holding the values of its latest version.

    ``base`` is the manifest (stamped by ``base_stamp``, source 'manifest') or a
    previous merge result (stamped by UpdatedAt, keeping its Source), so merging
    the same CSV rows again changes nothing. ``csv_rows`` are parsed CSV rows,
    stamped by received_at; among them the larger file_name, then line_no wins.
    """
    versions, version = _all_versions(base, csv_rows, base_stamp)
    merged = versions.groupBy("PassengerId").agg(F.max(version).alias("w"), F.max("VoyageId").alias("VoyageId"))
    return merged.select(
        "PassengerId",
        *[F.col(f"w.{c}").alias(c) for c in _VALUES],
        "VoyageId",
        F.col("w.__stamp").alias("UpdatedAt"),
        F.when(F.col("w.__rank") == _RANK["csv"], "csv").otherwise("manifest").alias("Source"),
    )


def version_history(manifest: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Every version of every passenger with the period it was valid, over the manifest and parsed CSV rows.

    Of versions with the same stamp the one that wins a merge counts, and a
    version equal to the one before it is not a new one. Versions count from 1;
    valid_to is NULL for the last, which is the row that ``merge_latest`` keeps.
    """
    versions, version = _all_versions(manifest, csv_rows, "LoadedAt")
    # sent to their passenger once, for the versions of a time and for their order
    stamped = versions.repartition("PassengerId").groupBy("PassengerId", F.col("__stamp").alias("valid_from")).agg(F.max(version).alias("w"))
    stamped = stamped.select("PassengerId", "valid_from", F.struct(*[F.col(f"w.{c}").alias(c) for c in _VALUES]).alias("v"))
    in_time = Window.partitionBy("PassengerId").orderBy("valid_from")
    changes = stamped.withColumn("before", F.lag("v").over(in_time)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changes.select(
        "PassengerId", "v.*", F.row_number().over(in_time).cast("long").alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def row_changes(before: DataFrame, after: DataFrame, key: str = "PassengerId") -> DataFrame:
    """(key, change, changed_columns) for every key whose row was added, removed or changed.

    NULL equals NULL, and numbers that differ by at most a relative 1e-9 are
    equal. changed_columns keeps the order of ``before`` and is empty for rows
    that were added or removed.
    """
    names = [c for c in before.columns if c != key]
    old, new = (df.select(F.col(key), F.struct(*names).alias(side)) for df, side in ((before, "old"), (after, "new")))

    def differs(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if isinstance(before.schema[name].dataType, NumericType):
            close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
            return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))
        return ~a.eqNullSafe(b)

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    listed = F.when(change == "changed", F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in names]))).otherwise(F.array().cast("array<string>"))
    changes = old.join(new, key, "full").select(key, change.alias("change"), listed.alias("changed_columns"))
    return changes.where("change <> 'changed' or size(changed_columns) > 0")
