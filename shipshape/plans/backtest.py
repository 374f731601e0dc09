"""How well missing ages are filled, measured on ages that are known.

Known ages are hidden in five turns and filled from those left. Rows are first
counted by group, age and turn, and all five turns are computed from these
counts at once, as weighted medians.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.text import title
from shipshape.plans.manifest import AGE_GROUP_KEYS

TURNS = 5


def age_errors(rows: DataFrame) -> DataFrame:
    """(Sex, Pclass, Title, ages_tested, group_error, overall_error): mean absolute errors of two ways to fill an age.

    ``rows`` are distinct manifest rows with NaN as NULL. The group error is that
    of the group median with its fallback, the overall error that of the median
    of all ages left. A row's PassengerId decides in which turn its age is hidden.
    """
    counts = (
        rows.select("Sex", "Pclass", title("Name").alias("Title"), "Age", F.pmod("PassengerId", F.lit(TURNS)).alias("hidden_in"))
        .groupBy(*AGE_GROUP_KEYS, "Age", "hidden_in")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    turns = counts.select("*", F.explode(F.array(*[F.lit(k) for k in range(TURNS)])).alias("turn"))
    turns = turns.withColumn("left", F.when(~F.col("hidden_in").eqNullSafe(F.col("turn")), F.col("Age")))
    medians = (
        turns.where(F.col("Sex").isNotNull() & F.col("Pclass").isNotNull())
        .groupBy("turn", *AGE_GROUP_KEYS)
        .agg(F.percentile("left", 0.5, F.col("n")).alias("group_median"))
    )
    turns = turns.join(medians, ["turn", *AGE_GROUP_KEYS], "left")
    overall = turns.groupBy("turn").agg(
        F.percentile(F.coalesce("left", "group_median"), 0.5, F.col("n")).alias("fallback"), F.percentile("left", 0.5, F.col("n")).alias("overall")
    )
    tested = turns.where("turn = hidden_in and Age is not null").join(F.broadcast(overall), "turn")
    tested = tested.withColumn("filled", F.coalesce("group_median", "fallback")).where("filled is not null")

    def mean_error(guess: str) -> Column:
        return F.sum(F.col("n") * F.abs(F.col(guess) - F.col("Age"))) / F.sum("n")

    return tested.groupBy(*AGE_GROUP_KEYS).agg(
        F.sum("n").alias("ages_tested"), mean_error("filled").alias("group_error"), mean_error("overall").alias("overall_error")
    )
