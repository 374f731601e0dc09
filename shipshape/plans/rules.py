"""Basic value rules of a passenger row, checked before any cleaning.

Each rule is a Boolean expression over one row (plus two membership tests
against the port and voyage lists, done as checked-broadcast joins), so
counting violations is one aggregate and quarantining is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import checked_broadcast

# Default highest plausible age in years.
MAX_AGE = 120.0

# Rule names in reporting order.
RULES = [
    "survived_domain",
    "pclass_domain",
    "sex_domain",
    "age_range",
    "fare_range",
    "embarked_domain",
    "voyage_known",
]


def _with_lookups(rows: DataFrame, voyages: DataFrame, ports: DataFrame) -> DataFrame:
    known_ports = checked_broadcast(
        ports.select(F.col("PortCode").alias("Embarked")).distinct().withColumn("__port_known", F.lit(True))
    )
    known_voyages = checked_broadcast(
        voyages.select("VoyageId").distinct().withColumn("__voyage_known", F.lit(True))
    )
    return rows.join(known_ports, "Embarked", "left").join(known_voyages, "VoyageId", "left")


def rule_columns(max_age: float = MAX_AGE) -> dict[str, Column]:
    """rule name -> True when the row breaks it (never NULL)."""
    age, fare = F.col("Age"), F.col("Fare")
    return {
        "survived_domain": F.coalesce(~F.col("Survived").isin(0, 1), F.lit(True)),
        "pclass_domain": F.coalesce(~F.col("Pclass").isin(1, 2, 3), F.lit(True)),
        "sex_domain": F.coalesce(~F.col("Sex").isin("male", "female"), F.lit(True)),
        "age_range": F.coalesce(F.isnan(age) | (age < 0) | (age > F.lit(max_age)), F.lit(False)),
        "fare_range": F.coalesce(F.isnan(fare) | (fare < 0), F.lit(True)),
        "embarked_domain": F.col("Embarked").isNotNull() & F.col("__port_known").isNull(),
        "voyage_known": F.col("__voyage_known").isNull(),
    }


def violation_counts(rows: DataFrame, voyages: DataFrame, ports: DataFrame, max_age: float = MAX_AGE) -> DataFrame:
    """rule, violations, passed: one aggregate over the rows."""
    rules = rule_columns(max_age)
    checked = _with_lookups(rows, voyages, ports)
    wide = checked.agg(*[F.count_if(rules[r]).alias(r) for r in RULES])
    entries = [
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"), (F.col(r) == 0).alias("passed"))
        for r in RULES
    ]
    return wide.select(F.inline(F.array(*entries)))


def with_broken_rules(rows: DataFrame, voyages: DataFrame, ports: DataFrame, max_age: float = MAX_AGE) -> DataFrame:
    """The rows (original columns) plus ``broken_rules``: names of the rules each breaks, in rule order."""
    rules = rule_columns(max_age)
    checked = _with_lookups(rows, voyages, ports)
    broken = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in RULES]))
    return checked.select(*rows.columns, broken.alias("broken_rules"))


def quarantine_split(rows: DataFrame, voyages: DataFrame, ports: DataFrame, max_age: float = MAX_AGE) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean): rows breaking any rule, with the rules, and all other rows unchanged."""
    tagged = with_broken_rules(rows, voyages, ports, max_age)
    bad = F.size("broken_rules") > 0
    return tagged.where(bad), tagged.where(~bad).drop("broken_rules")
