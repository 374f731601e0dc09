"""How far later passengers have drifted from those a preparation was fitted on.

Every feature is cut into buckets: one for each exact value of a category, and
tenths of the baseline for a measure. The population stability index compares
a month's shares of the buckets with the baseline's. Only bucket counts are
joined, never passengers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.text import deck, title
from shipshape.operators.stats import exact_quantiles

CATEGORIES = ["Pclass", "Sex", "Embarked", "Title", "Deck"]
MEASURES = ["Age", "Fare"]
TENTHS = [k / 10 for k in range(1, 10)]
#: Shares below this count as this, so that an empty bucket has a finite weight.
LEAST_SHARE = 0.0001


def _weight(actual: Column, expected: Column) -> Column:
    a, e = F.greatest(actual, F.lit(LEAST_SHARE)), F.greatest(expected, F.lit(LEAST_SHARE))
    return (a - e) * F.ln(a / e)


def monthly_drift(rows: DataFrame, baseline_end: str) -> DataFrame:
    """(month, feature, rows, psi) for every month from ``baseline_end`` (a date) on.

    ``rows`` are distinct manifest rows with NaN as NULL. A missing value is a
    bucket of its own; psi is NULL if no row was loaded before ``baseline_end``. Rows
    without a load time belong to no month and are left out.
    """
    rows = rows.where(F.col("LoadedAt").isNotNull()).select(
        "LoadedAt", "Pclass", "Sex", "Embarked", title("Name").alias("Title"), deck("Cabin").alias("Deck"), *MEASURES
    )
    in_baseline = F.col("LoadedAt") < F.lit(baseline_end).cast("timestamp_ntz")
    cuts = exact_quantiles(rows.where(in_baseline), MEASURES, TENTHS, discrete=True)
    above = {c: sum((F.when(F.col(c) > v, 1).otherwise(0) for v in cuts[c][1] if v is not None), F.lit(0)) for c in MEASURES}
    buckets = {c: F.col(c).cast("string") for c in CATEGORIES}
    buckets |= {c: F.when(F.col(c).isNotNull(), n.cast("string")) for c, n in above.items()}
    # a text that no value can have stands for a missing one, so that buckets can be joined
    entries = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.concat(F.lit("="), b), F.lit("missing")).alias("bucket")) for c, b in buckets.items()]
    month = F.when(~in_baseline, F.trunc(F.to_date("LoadedAt"), "month"))
    counts = rows.select(month.alias("month"), F.inline(F.array(*entries))).groupBy("month", "feature", "bucket").agg(F.count(F.lit(1)).alias("n"))

    baseline = counts.where("month is null")
    totals = baseline.groupBy("feature").agg(F.sum("n").alias("all"))
    expected = baseline.join(totals, "feature").select("feature", "bucket", (F.col("n") / F.col("all")).alias("e"))
    # what a month would weigh that has none of the baseline's buckets; those it has are corrected below
    absent = expected.groupBy("feature").agg(F.sum(_weight(F.lit(0.0), F.col("e"))).alias("absent"))
    later = counts.where("month is not null")
    sizes = later.groupBy("month", "feature").agg(F.sum("n").alias("rows"))
    share, e = F.col("n") / F.col("rows"), F.coalesce("e", F.lit(0.0))
    present = (
        later.join(sizes, ["month", "feature"])
        .join(expected, ["feature", "bucket"], "left")
        .groupBy("month", "feature", "rows")
        .agg(F.sum(_weight(share, e) - F.when(F.col("e").isNotNull(), _weight(F.lit(0.0), e)).otherwise(0.0)).alias("present"))
    )
    return present.join(absent, "feature", "left").select("month", "feature", "rows", (F.col("present") + F.col("absent")).alias("psi"))
