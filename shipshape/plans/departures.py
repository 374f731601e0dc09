"""A training table that knows nothing a ship's departure could not have known.

Each passenger is taken as recorded when the voyage departed; only the label is
today's. Missing ages and ports are filled with what the voyages that departed
earlier show, fitted anew for every departure. For that, equal values are counted
per departure, and a running sum over the departures gives each of them the
counts of all earlier ones. Medians and modes then come from counts alone, so no
passenger row is read again for a later voyage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.columns import with_nan_as_null
from shipshape.operators.joins import checked_broadcast, join_skewed_key_stats, join_small_stats
from shipshape.plans.manifest import AGE_GROUP_KEYS, row_features
from shipshape.sources.tables import PASSENGER_COLUMNS

TRAINING_COLUMNS = [
    "PassengerId", "VoyageId", "DepartedAt", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "Title", "Deck", "CabinKnown", "FamilySize", "IsAlone", "TicketGroupSize", "FarePerPerson",
]


def recorded_at_departure(manifest: DataFrame, history: DataFrame, voyages: DataFrame) -> DataFrame:
    """One row per passenger loaded by the departure of a known voyage: the record valid then, with today's label.

    ``history`` has every version of every record with its valid_from. ``departure``
    numbers the times of departure. An id loaded for several voyages counts for
    the one it was loaded for first.
    """
    # voyages are hundreds of rows, however many passengers there are
    numbered = voyages.where("DepartedAt is not null").select(
        "VoyageId", "DepartedAt", F.dense_rank().over(Window.orderBy("DepartedAt")).alias("departure")
    )
    booked = (
        manifest.select("PassengerId", "VoyageId", "LoadedAt")
        .join(checked_broadcast(numbered), "VoyageId")
        .where(F.col("LoadedAt") <= F.col("DepartedAt"))
        .groupBy("PassengerId")
        .agg(F.min(F.struct("LoadedAt", "VoyageId", "DepartedAt", "departure")).alias("trip"))
    )
    by_then = F.when(F.col("valid_from") <= F.col("trip.DepartedAt"), F.col("valid_from"))
    values = [c for c in PASSENGER_COLUMNS if c not in ("PassengerId", "Survived")]
    found = history.join(booked, "PassengerId").groupBy("PassengerId").agg(
        F.max_by(F.struct(*values), by_then).alias("record"),
        F.max_by("Survived", "valid_from").alias("Survived"),
        F.first("trip").alias("trip"),
    )
    rows = found.select("PassengerId", "Survived", "record.*", "trip.VoyageId", "trip.DepartedAt", "trip.departure")
    return with_nan_as_null(rows, ["Age", "Fare"])


def with_features(rows: DataFrame) -> DataFrame:
    """The rows with their derived columns; a ticket group is the passengers of one voyage on one ticket."""
    group = ["Ticket", "VoyageId"]
    sizes = rows.where("Ticket is not null").groupBy(*group).agg(F.count(F.lit(1)).alias("TicketGroupSize"))
    joined = join_skewed_key_stats(rows.select("*", *row_features()), sizes, group, "TicketGroupSize")
    return joined.withColumn("FarePerPerson", F.try_divide("Fare", "TicketGroupSize"))


def _counts_before(rows: DataFrame, keys: list[str], last: int) -> DataFrame:
    """(keys, departure, n): how many rows with these keys belong to earlier departures, for each up to ``last``."""
    in_time = Window.partitionBy(*keys).orderBy("departure")
    until = F.coalesce(F.lead("departure").over(in_time), F.lit(last))
    return (
        rows.where(F.col("departure") < last)
        .groupBy(*keys, "departure")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*keys, F.sum("n").over(in_time).alias("n"), F.sequence(F.col("departure") + 1, until).alias("later"))
        .select(*keys, "n", F.explode("later").alias("departure"))
    )


def fitted_before(rows: DataFrame, last: int) -> tuple[DataFrame, DataFrame]:
    """What the earlier departures give each departure to fill gaps with.

    The first table has group_median per departure, Sex, Pclass and Title; the
    second, per departure, fallback_age, the median once the groups are filled,
    and port, the most frequent one (of equally frequent ones the smallest).
    """
    ages = _counts_before(rows, [*AGE_GROUP_KEYS, "Age"], last)
    groups = (
        ages.where("Sex is not null and Pclass is not null")
        .groupBy("departure", *AGE_GROUP_KEYS)
        .agg(F.percentile("Age", F.lit(0.5), F.col("n")).alias("group_median"), F.sum(F.when(F.col("Age").isNull(), F.col("n"))).alias("missing"))
        .where("group_median is not null")
    )
    filled = groups.where("missing > 0").select("departure", F.col("group_median").alias("Age"), F.col("missing").alias("n"))
    observed = ages.where("Age is not null").groupBy("departure", "Age").agg(F.sum("n").alias("n"))
    fallback = observed.unionByName(filled).groupBy("departure").agg(F.percentile("Age", F.lit(0.5), F.col("n")).alias("fallback_age"))
    ports = _counts_before(rows.where("Embarked is not null"), ["Embarked"], last)
    modes = ports.groupBy("departure").agg(F.min_by("Embarked", F.struct(-F.col("n"), F.col("Embarked"))).alias("port"))
    return groups.drop("missing"), fallback.join(modes, "departure", "full")


def training_table(rows: DataFrame) -> DataFrame:
    """The featured rows with gaps in Age and Embarked filled from earlier departures; what nothing fills stays NULL."""
    last = rows.agg(F.max("departure")).first()[0] or 0
    groups, overall = fitted_before(rows, last)
    joined = join_small_stats(join_small_stats(rows, groups, ["departure", *AGE_GROUP_KEYS]), overall, ["departure"])
    filled = {"Age": F.coalesce("Age", "group_median", "fallback_age"), "Embarked": F.coalesce("Embarked", "port")}
    return joined.withColumns(filled).select(*TRAINING_COLUMNS)
