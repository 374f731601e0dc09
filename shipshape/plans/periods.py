"""Profiles of any run of months from one stored summary per month.

A month's summary holds, for each passenger column, the number of distinct rows
and sketches of its values. Sketches merge, so the profile of a period comes from
its months' summaries, however many rows they stand for. A new month is added
beside the others, which stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.columns import with_nan_as_null
from shipshape.plans import manifest as prep
from shipshape.sources.tables import PASSENGER_COLUMNS

SUMMARY_SCHEMA = "column string, rows bigint, distinct_sketch binary, value_sketch binary, month date"
#: Sizes of the sketches: a standard error below 1% for distinct counts, and ranks within a thousandth of the rows.
DISTINCT_LOG_SIZE, VALUE_SIZE = 14, 8_192


def month_of(loaded_at: str = "LoadedAt"):
    return F.trunc(F.col(loaded_at).cast("date"), "month")


def monthly_summaries(rows: DataFrame) -> DataFrame:
    """One row per month and passenger column, over distinct manifest rows; exact copies always share their month."""
    distinct = with_nan_as_null(rows, ["Age", "Fare"]).distinct()
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).cast("string").alias("text"),
                (F.col(c) if c in prep.OUTLIER_FEATURES else F.lit(None)).cast("double").alias("value"),
            )
            for c in PASSENGER_COLUMNS
        ]
    )
    return distinct.select(month_of().alias("month"), F.inline(cells)).groupBy("month", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("text", DISTINCT_LOG_SIZE).alias("distinct_sketch"),
        F.kll_sketch_agg_double("value", VALUE_SIZE).alias("value_sketch"),
    )


def add_months(manifest: DataFrame, folder: str) -> DataFrame:
    """Summarise the months of ``manifest`` that ``folder`` lacks, store them there, and return all stored summaries."""
    spark = manifest.sparkSession
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("ignore").parquet(folder)
    known = F.broadcast(stored_summaries(spark, folder).select("month").distinct())
    new = manifest.withColumn("__month", month_of()).join(known, F.col("__month") == F.col("month"), "left_anti").drop("__month")
    monthly_summaries(new).repartition("month").write.mode("append").partitionBy("month").parquet(folder)
    return stored_summaries(spark, folder)


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(folder).where(F.col("month").isNotNull())


def all_periods(summaries: DataFrame) -> DataFrame:
    """Every pair of stored months, the first not after the last."""
    months = summaries.select("month").distinct().agg(F.sort_array(F.collect_list("month")).alias("months"))
    firsts = months.select("months", F.posexplode("months").alias("at", "first_month"))
    return firsts.select("first_month", F.explode(F.slice("months", F.col("at") + 1, F.size("months"))).alias("last_month"))


def period_profiles(summaries: DataFrame, periods: DataFrame, multiplier: float = prep.REMOVAL_MULTIPLIER) -> DataFrame:
    """Per period (first_month, last_month) and column: rows, distinct values, and quartiles and fences of Age and Fare."""
    months = periods.select("*", F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month"))
    merged = months.join(summaries, "month").groupBy("first_month", "last_month", "column").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("value_sketch").alias("values"),
    )
    filled = F.kll_sketch_get_n_double("values") > 0
    quartiles = [F.when(filled, F.kll_sketch_get_quantile_double("values", F.lit(p))).alias(q) for q, p in (("q1", 0.25), ("q3", 0.75))]
    reach = multiplier * (F.col("q3") - F.col("q1"))
    return merged.select("first_month", "last_month", "column", "rows", "distinct_values", *quartiles).select(
        "*", (F.col("q1") - reach).alias("lower_bound"), (F.col("q3") + reach).alias("upper_bound")
    )
