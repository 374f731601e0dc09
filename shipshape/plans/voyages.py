"""Passenger rows against the voyage and port lists.

The voyage and port tables are dimension tables (hundreds and a handful of
rows). They are broadcast only after their row count has been checked
against a limit; beyond it the joins fall back to shuffle joins. The
manifest side is de-duplicated first, so every join sees each passenger
row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.operators.joins import checked_broadcast, join_small_stats

SECONDS_PER_PART = {"DAY": 86_400.0, "HOUR": 3_600.0, "MINUTE": 60.0, "SECOND": 1.0}


def with_voyage(rows: DataFrame, voyages: DataFrame, ports: DataFrame) -> DataFrame:
    """Each row with its voyage (ship, departure, departure port) and embarkation port name.

    ``boards_on_route`` tells whether Embarked is one of the voyage's port calls;
    it is NULL when Embarked or the voyage is missing.
    """
    v = checked_broadcast(
        voyages.select("VoyageId", "ShipName", "DepartedAt", "DeparturePort", "PortCalls")
    )
    p = checked_broadcast(ports.select(F.col("PortCode").alias("Embarked"), "PortName"))
    joined = rows.join(v, "VoyageId", "left").join(p, "Embarked", "left")
    on_route = F.when(
        F.col("Embarked").isNotNull() & F.col("PortCalls").isNotNull(),
        F.array_contains(F.col("PortCalls"), F.col("Embarked")),
    )
    return joined.select(
        "PassengerId",
        "VoyageId",
        "Embarked",
        "ShipName",
        "DepartedAt",
        "DeparturePort",
        "PortName",
        on_route.alias("boards_on_route"),
    )


def late_rows(rows: DataFrame, voyages: DataFrame) -> DataFrame:
    """Rows loaded strictly after their (known) voyage departed, with the delay in hours."""
    v = checked_broadcast(voyages.select("VoyageId", "DepartedAt"))
    late = rows.join(v, "VoyageId", "inner").where(F.col("LoadedAt") > F.col("DepartedAt"))
    # the parts of the interval between two local times, which no time zone's clock change can alter
    delay = F.col("LoadedAt").cast("timestamp_ntz") - F.col("DepartedAt").cast("timestamp_ntz")
    hours = sum(F.extract(F.lit(part), delay).cast("double") * seconds for part, seconds in SECONDS_PER_PART.items()) / 3600.0
    return late.select("PassengerId", "VoyageId", "DepartedAt", "LoadedAt", hours.alias("hours_late"))


def orphan_voyages(manifest: DataFrame, voyages: DataFrame) -> DataFrame:
    """Voyage ids of manifest rows that match no voyage: rows (copies included) and distinct passengers."""
    v = checked_broadcast(voyages.select("VoyageId"))
    orphans = manifest.select("VoyageId", "PassengerId").join(v, "VoyageId", "left_anti")
    return orphans.groupBy("VoyageId").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("PassengerId").alias("passengers")
    )


def voyage_profile(rows: DataFrame, voyages: DataFrame) -> DataFrame:
    """Per voyage: passengers, survivors, survival rate, missing ages, exact median fare, load factor.

    The per-voyage aggregate is computed map-side first, so a voyage carrying a
    large share of all passengers does not make one task hold its rows.
    """
    y = F.col("Survived")
    fare = F.when(~F.isnan("Fare"), F.col("Fare"))
    per_voyage = rows.groupBy("VoyageId").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(y == 1).alias("survivors"),
        F.count(y).alias("labelled"),
        F.count_if(F.col("Age").isNull() | F.isnan("Age")).alias("missing_age"),
        F.median(fare).alias("median_fare"),
    )
    v = voyages.select("VoyageId", "ShipName", "Berths")
    joined = v.join(per_voyage, "VoyageId", "left")
    passengers = F.coalesce(F.col("passengers"), F.lit(0)).cast("long")
    return joined.select(
        "VoyageId",
        "ShipName",
        passengers.alias("passengers"),
        F.coalesce(F.col("survivors"), F.lit(0)).cast("long").alias("survivors"),
        F.try_divide(F.col("survivors").cast("double"), F.col("labelled")).alias("survival_rate"),
        F.coalesce(F.col("missing_age"), F.lit(0)).cast("long").alias("missing_age"),
        "median_fare",
        F.try_divide(passengers.cast("double"), F.col("Berths")).alias("load_factor"),
    )


def prior_survival(rows: DataFrame, voyages: DataFrame) -> DataFrame:
    """Survival among passengers of the same Sex and Pclass on voyages that had ended before the row's own departed.

    Passengers are counted per voyage, Sex and Pclass. Arrivals and departures
    of each Sex and Pclass are put in one order of time, where a running sum over
    the arrivals gives every departure what was known by then. So a label never
    reaches its own voyage or one that departed before it was known.
    """
    group = ["VoyageId", "Sex", "Pclass"]
    times = checked_broadcast(voyages.select("VoyageId", "DepartedAt", "ArrivedAt"))
    counts = rows.groupBy(*group).agg(F.count("Survived").alias("n"), F.count_if(F.col("Survived") == 1).alias("s")).join(times, "VoyageId")
    nothing = F.lit(0).cast("long")
    events = F.array(
        F.struct(F.col("DepartedAt").alias("at"), F.lit(0).alias("arrival"), nothing.alias("more_n"), nothing.alias("more_s")),
        F.struct(F.col("ArrivedAt").alias("at"), F.lit(1).alias("arrival"), F.col("n").alias("more_n"), F.col("s").alias("more_s")),
    )
    # of events at one time departures come first, as an arrival must be earlier
    so_far = Window.partitionBy("Sex", "Pclass").orderBy("at", "arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.coalesce(F.col("ArrivedAt") < F.col("DepartedAt"), F.lit(False)).cast("long")
    known = (
        counts.select("*", F.inline(events))
        .where("at is not null")
        .select("*", F.sum("more_n").over(so_far).alias("all_n"), F.sum("more_s").over(so_far).alias("all_s"))
        .where("arrival = 0")
        .select(
            F.struct(*group).alias("group"),
            (F.col("all_n") - own * F.col("n")).alias("prior_passengers"),
            (F.col("all_s") - own * F.col("s")).alias("prior_survivors"),
        )
    )
    passengers, survivors = (F.coalesce(c, nothing) for c in ("prior_passengers", "prior_survivors"))
    return join_small_stats(rows.select("PassengerId", F.struct(*group).alias("group")), known, ["group"]).select(
        "PassengerId",
        passengers.alias("prior_passengers"),
        survivors.alias("prior_survivors"),
        F.try_divide(survivors.cast("double"), passengers).alias("prior_rate"),
    )
