"""Passengers who seem to be booked twice on one voyage under different ids.

Names are compared without regard to case and the amount of white space, and may
differ by one character. One edit leaves two thirds of a name as they are, so names
are looked up by what is left without each third, and only those of a voyage that
share one of these are compared. Where many do, they are looked up by what leaving
out any one character gives, which close names have in common.
Distinct names are matched first and passengers joined to the matches afterwards,
with their ages in the join key: a name that many passengers of a voyage share
costs no more than the pairs it gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.columns import col_of
from shipshape.operators.joins import checked_broadcast
from shipshape.session import cut_lineage

# Up to this many names that share two thirds are compared with each other.
FEW_SHARING = 64

# White space of any script, line breaks and the separators among control characters included.
_SPACES = r"(?U)[\s\x1c-\x1f]+"


def compared_name(name: str | Column) -> Column:
    """The name in lower case, with single spaces and none at its ends; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(col_of(name)), _SPACES, " ")), F.lit(""))


def _forms(name: Column) -> Column:
    """Hashes of the name and of what leaving out any one of its characters gives."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def _two_thirds(name: Column) -> Column:
    """Hashes of the name without each of its thirds; any two names that are one edit apart share at least one.

    Two such names are cut at the thirds of the shorter one, so each name is cut for
    its own length and, as the longer of two, for one character less.
    """
    keys = []
    for n in (F.length(name), F.length(name) - 1):
        cuts = [F.floor(n * i / 3).cast("int") for i in range(4)]
        for start, end in zip(cuts, cuts[1:]):
            keys.append(F.xxhash64(F.substring(name, F.lit(1), start), F.substring(name, F.length(name) - n + end + 1, n - end)))
    return F.array_distinct(F.array(*keys))


def _one_edit_apart(keyed: DataFrame, group: str, name: str, key: str) -> DataFrame:
    """(group, name, other) with name < other, for the names of a group that share a key and are one edit apart."""
    # both sides keep their column names, so that Spark shuffles the rows once for the two of them
    one, two = F.col(f"one.{name}"), F.col(f"two.{name}")
    same = (F.col(f"one.{group}") == F.col(f"two.{group}")) & (F.col(f"one.{key}") == F.col(f"two.{key}"))
    near = keyed.alias("one").join(keyed.alias("two"), same & (one < two) & (F.levenshtein(one, two, 1) == 1))
    return near.select(f"one.{group}", one.alias(name), two.alias("other"))


def close_names(names: DataFrame, group: str, name: str, few: int = FEW_SHARING) -> DataFrame:
    """(group, name, other) for all different names of a group that are one edit apart, in both orders.

    ``names`` has one row per group and name. An edit inserts, removes or replaces one character.
    """
    parts = names.select(group, name, F.explode(_two_thirds(F.col(name))).alias("part"))
    crowded = checked_broadcast(cut_lineage(parts.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > few).drop("n")))
    crowd = parts.join(crowded, [group, "part"], "left_semi").select(group, name).distinct()
    forms = crowd.select(group, name, F.explode(_forms(F.col(name))).alias("form"))
    found = _one_edit_apart(parts.join(crowded, [group, "part"], "left_anti"), group, name, "part")
    pairs = found.unionByName(_one_edit_apart(forms, group, name, "form")).distinct()
    both = F.array(F.struct(F.col(name), F.col("other")), F.struct(F.col("other").alias(name), F.col(name).alias("other")))
    return pairs.select(group, F.inline(both))


def double_bookings(rows: DataFrame) -> DataFrame:
    """One row per pair of passengers of a voyage with close names whose ages are equal or not both known.

    Passengers without a name, a voyage or an id match nobody. A pair whose
    records disagree, so that it matches in several ways, counts once per voyage
    with its fewest edits.
    """
    age = F.when(~F.isnan("Age"), F.col("Age") + F.lit(0.0))
    people = (
        rows.select("PassengerId", "VoyageId", compared_name("Name").alias("name"), age.alias("age"))
        .where("PassengerId is not null and VoyageId is not null and name is not null")
        .distinct()
    )
    names = people.groupBy("VoyageId", "name").agg(F.count(F.lit(1)).alias("n"))
    close = close_names(names.select("VoyageId", "name"), "VoyageId", "name").withColumn("edits", F.lit(1).cast("long"))
    equal = names.where("n > 1").select("VoyageId", "name", F.col("name").alias("other"), F.lit(0).cast("long").alias("edits"))
    matches = cut_lineage(close.unionByName(equal))
    # only passengers whose name has a match go on
    people = cut_lineage(people.join(matches.select("VoyageId", "name").distinct(), ["VoyageId", "name"], "left_semi"))
    left = people.join(matches, ["VoyageId", "name"]).select("PassengerId", "VoyageId", "other", "edits", "age")
    right = people.select(F.col("PassengerId").alias("other_id"), "VoyageId", F.col("name").alias("other"), F.col("age").alias("other_age"))
    # a known age meets the same age and unknown ones; an unknown age meets all
    known_age = left.where("age is not null")
    found = [
        known_age.withColumnRenamed("age", "other_age").join(right, ["VoyageId", "other", "other_age"]),
        known_age.join(right.where("other_age is null"), ["VoyageId", "other"]),
        left.where("age is null").join(right, ["VoyageId", "other"]),
    ]
    key = ["PassengerId", "other_id", "VoyageId"]
    pairs = [df.where("PassengerId < other_id").select(*key, "edits") for df in found]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).groupBy(*key).agg(F.min("edits").alias("edits"))
