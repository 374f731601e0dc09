"""Preparation of a passenger manifest for modelling.

The preset applies the generic operators with the manifest's columns, in a
fixed order whose every step depends on the one before:

1. de-duplicate the twelve passenger columns (NaN in Age and Fare is missing);
2. derive Title, FamilySize, IsAlone, TicketGroupSize, FarePerPerson,
   CabinKnown and Deck;
3. fill Age with the Sex x Pclass x Title median, then with the median of the
   group-filled column; fill Embarked with its mode;
4. fit 1.5 and 3.0 IQR fences for Age and Fare and drop the rows outside the
   3.0 fences (the readable table);
5. fit one-hot levels and standardisation on the readable rows and build the
   model table.

Every learned step has a fit half (a small statistics result, collected to
the driver only after its size is bounded) and an apply half (a projection
with the statistics as literals, or a broadcast join of a checked size), so
the statistics can also be fitted on one set of rows and applied to another.
The de-duplicated base is persisted once and shared by all fits of a run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.columns import outside, with_nan_as_null
from shipshape.functions.text import deck, presence_flag, title, title_token
from shipshape.operators.checks import output_checks, require_passed
from shipshape.operators.duplicates import distinct_with_group_sizes
from shipshape.operators.encode import (
    Scale,
    fit_levels,
    fit_scaler,
    one_hot_columns,
    scales_frame,
    standardized,
)
from shipshape.operators.joins import HOT_KEY_ROWS, localize_small
from shipshape.operators.outliers import Fence, fences_frame, fit_fences, outlier_summary, split_outliers
from shipshape.operators.profile import missing_from_quality, positional, quality_report
from shipshape.operators.stats import ONE_TASK_ROWS, accuracy_for, column_modes, exact_quantiles, grouped_quantiles
from shipshape.sources import sinks
from shipshape.session import case_sensitive
from shipshape.sources.tables import PASSENGER_COLUMNS

# Columns added by feature derivation, in output order after the passenger columns.
DERIVED_COLUMNS = ["Title", "FamilySize", "IsAlone", "TicketGroupSize", "FarePerPerson", "CabinKnown", "Deck"]
FEATURED_COLUMNS = PASSENGER_COLUMNS + DERIVED_COLUMNS

# The readable cleaned table: identifiers, raw measures and derived fields, no raw text.
READABLE_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "Title", "Deck", "CabinKnown", "FamilySize", "IsAlone", "TicketGroupSize", "FarePerPerson",
]

ID = "PassengerId"
LABEL = "Survived"
AGE_GROUP_KEYS = ["Sex", "Pclass", "Title"]
CATEGORICAL = ["Pclass", "Sex", "Embarked", "Title", "Deck"]
NUMERIC = ["Age", "SibSp", "Parch", "Fare", "FamilySize", "TicketGroupSize", "FarePerPerson"]
# Unencoded model columns in output order; the scaled ones are those in NUMERIC.
MODEL_BASE_COLUMNS = [
    "PassengerId", "Survived", "Age", "SibSp", "Parch", "Fare", "CabinKnown",
    "FamilySize", "IsAlone", "TicketGroupSize", "FarePerPerson",
]
OUTLIER_FEATURES = ["Age", "Fare"]
MULTIPLIERS = (1.5, 3.0)
REMOVAL_MULTIPLIER = 3.0


# ----------------------------------------------------------------------------- features


def passenger_rows(manifest: DataFrame) -> DataFrame:
    """The twelve passenger columns with NaN in Age and Fare read as missing."""
    return with_nan_as_null(manifest.select(*PASSENGER_COLUMNS), ["Age", "Fare"])


def row_features() -> list[Column]:
    """The derived columns that a row has by itself: Title, FamilySize, IsAlone, CabinKnown and Deck."""
    family = F.col("SibSp") + F.col("Parch") + F.lit(1)
    return [
        title("Name").alias("Title"),
        family.alias("FamilySize"),
        F.coalesce(family == 1, F.lit(False)).cast("long").alias("IsAlone"),
        presence_flag("Cabin").alias("CabinKnown"),
        deck("Cabin").alias("Deck"),
    ]


def featured_base(manifest: DataFrame, hot_rows: int = HOT_KEY_ROWS, row_bound: int | None = None) -> DataFrame:
    """De-duplicated passenger rows with derived features, before imputation.

    TicketGroupSize counts the rows sharing a non-null ticket. One ticket (staff
    on a company pass) can hold a large share of all rows. ``row_bound`` is an upper
    bound on the rows, if the caller knows one.
    """
    rows = distinct_with_group_sizes(passenger_rows(manifest), ["Ticket"], "TicketGroupSize", hot_rows, row_bound)
    fare = (F.col("Fare") / F.col("TicketGroupSize")).alias("FarePerPerson")
    return rows.select("*", *row_features(), fare).select(*FEATURED_COLUMNS)


def title_tokens(rows: DataFrame) -> DataFrame:
    return rows.select(ID, "Name", title_token("Name").alias("token"), title("Name").alias("Title"))


# ----------------------------------------------------------------------------- imputation


def age_group_medians(base: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Sex, Pclass, Title, rows, missing_age, median_age (exact) for groups with Sex and Pclass; ``row_bound`` as in ``grouped_quantiles``."""
    known = base.where(F.col("Sex").isNotNull() & F.col("Pclass").isNotNull())
    sizes = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Age").isNull()).alias("missing_age")]
    if row_bound is not None and row_bound <= ONE_TASK_ROWS:
        return known.groupBy(*AGE_GROUP_KEYS).agg(*sizes, F.median("Age").alias("median_age"))
    medians = grouped_quantiles(known, AGE_GROUP_KEYS, ["Age"], (0.5,)).select(*AGE_GROUP_KEYS, F.col("Age")[0].alias("median_age"))
    return known.groupBy(*AGE_GROUP_KEYS).agg(*sizes).join(medians, AGE_GROUP_KEYS)


def approx_age_group_medians(base: DataFrame, eps: float = 0.01) -> DataFrame:
    """As ``age_group_medians`` with the median from a mergeable sketch, within ``eps`` rank error."""
    return (
        base.where(F.col("Sex").isNotNull() & F.col("Pclass").isNotNull())
        .groupBy(*AGE_GROUP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("Age").isNull()).alias("missing_age"),
            F.percentile_approx("Age", 0.5, accuracy_for(eps)).alias("median_age"),
        )
    )


def _age_counts(base: DataFrame) -> DataFrame:
    """How many rows, ``n``, each group has of each age, NULL too: all that filling ages has to learn from."""
    return base.groupBy(*AGE_GROUP_KEYS, "Age").agg(F.count(F.lit(1)).alias("n"))


def _group_median_table(ages: DataFrame, row_bound: int | None) -> DataFrame:
    """``group_median`` per group with Sex, Pclass and a known age, from ``_age_counts``."""
    known = ages.where(F.col("Sex").isNotNull() & F.col("Pclass").isNotNull())
    medians = grouped_quantiles(known, AGE_GROUP_KEYS, ["Age"], (0.5,), row_bound, "n")
    medians = medians.select(*AGE_GROUP_KEYS, F.col("Age")[0].alias("group_median")).where(F.col("group_median").isNotNull())
    local = localize_small(medians)
    return local if local is not None else medians


def with_group_median(base: DataFrame, medians: DataFrame) -> DataFrame:
    """Attach each row's group median; a plain join, so rows with a NULL key get none."""
    return base.join(medians, AGE_GROUP_KEYS, "left")


def age_source(fallback: float | None) -> Column:
    return (
        F.when(F.col("Age").isNotNull(), F.lit("observed"))
        .when(F.col("group_median").isNotNull(), F.lit("group"))
        .when(F.lit(fallback).isNotNull(), F.lit("fallback"))
    )


def imputed(base: DataFrame, medians: DataFrame, fallback: float | None, mode: str | None, keep_source: bool = False) -> DataFrame:
    """Featured rows with Age and Embarked filled; other columns and the row set unchanged."""
    g = with_group_median(base, medians)
    age = F.coalesce(F.col("Age"), F.col("group_median"), F.lit(fallback).cast("double"))
    emb = F.coalesce(F.col("Embarked"), F.lit(mode).cast("string"))
    cols = [age.alias(c) if c == "Age" else emb.alias(c) if c == "Embarked" else F.col(c) for c in FEATURED_COLUMNS]
    if keep_source:
        cols += [F.col("Age").alias("Age_raw"), age_source(fallback).alias("age_source")]
    return g.select(*cols)


# ----------------------------------------------------------------------------- statistics


@dataclass
class FittedStats:
    """Everything a preparation learns from its fitting rows."""

    age_medians: DataFrame
    fallback_age: float | None
    embarked_mode: str | None
    fences: dict[tuple[str, float], Fence]
    levels: dict[str, list[str]]
    scaler: dict[str, Scale]
    audit: dict = field(default_factory=dict)

    def removal_fences(self) -> list[Fence]:
        return [self.fences[(f, REMOVAL_MULTIPLIER)] for f in OUTLIER_FEATURES]

    def scalars_json(self) -> str:
        return json.dumps(
            {
                "fallback_age": self.fallback_age,
                "embarked_mode": self.embarked_mode,
                "fences": [[f.feature, f.multiplier, f.q1, f.q3] for f in self.fences.values()],
                "levels": self.levels,
                "scaler": [[s.feature, s.mean, s.scale] for s in self.scaler.values()],
            }
        )

    def write(self, path: str, mode: str = "errorifexists") -> str:
        """Write the statistics below ``path``: group medians as Parquet, the rest as one JSON document."""
        spark = self.age_medians.sparkSession
        sinks.write_table(self.age_medians, f"{path}/age_group_medians", mode)
        doc = spark.createDataFrame([(self.scalars_json(),)], "stats string")
        sinks.write_json_document(doc, f"{path}/scalars", mode)
        return path

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FittedStats:
        medians = spark.read.parquet(f"{path}/age_group_medians")
        local = localize_small(medians)
        doc = json.loads(spark.read.json(f"{path}/scalars").collect()[0]["stats"])
        fences = {(f, float(m)): Fence(f, float(m), q1, q3) for f, m, q1, q3 in doc["fences"]}
        scaler = {f: Scale(f, m, s) for f, m, s in doc["scaler"]}
        return cls(local if local is not None else medians, doc["fallback_age"], doc["embarked_mode"], fences, doc["levels"], scaler)


def fit_imputation(base: DataFrame, row_bound: int | None = None) -> tuple[DataFrame, float | None, str | None, dict]:
    """Group medians, the fallback median of the group-filled ages and the Embarked mode.

    Ages are counted by group once, and everything about them comes from these counts.
    """
    ages = _age_counts(base).persist()
    try:
        medians = _group_median_table(ages, row_bound)
        filled = with_group_median(ages, medians).withColumn("filled", F.coalesce("Age", "group_median"))
        age_null = F.col("Age").isNull()
        row = filled.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(age_null, F.col("n"))).alias("age_missing"),
            F.sum(F.when(age_null & F.col("group_median").isNotNull(), F.col("n"))).alias("age_group_filled"),
        ).first()
        row = {name: n or 0 for name, n in row.asDict().items()}
        fallback = exact_quantiles(filled, ["filled"], (0.5,), weight="n")["filled"][1][0]
    finally:
        ages.unpersist()
    embarked = column_modes(base, ["Embarked"]).first()
    audit = {
        "distinct_rows": row["rows"],
        "age_values_imputed": row["age_missing"],
        "age_group_filled": row["age_group_filled"],
        "age_fallback_filled": (row["age_missing"] - row["age_group_filled"]) if fallback is not None else 0,
        "age_fallback_median": fallback,
        "embarked_values_imputed": row["rows"] - embarked["non_null_count"],
        "embarked_mode": embarked["mode"],
    }
    return medians, fallback, embarked["mode"], audit


def readable_rows(featured: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    return split_outliers(featured, fences)[0]


def removed_rows(featured: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    return split_outliers(featured, fences)[1]


def fit_preparation(base: DataFrame, multipliers: Sequence[float] = MULTIPLIERS, row_bound: int | None = None) -> FittedStats:
    """Fit every statistic, in order, on the given (already featured) rows; ``row_bound`` as in ``grouped_quantiles``."""
    medians, fallback, mode, audit = fit_imputation(base, row_bound)
    featured = imputed(base, medians, fallback, mode)
    fences = fit_fences(featured, OUTLIER_FEATURES, multipliers)
    removal = [fences[(f, REMOVAL_MULTIPLIER)] for f in OUTLIER_FEATURES]
    readable = readable_rows(featured, removal)
    levels = fit_levels(readable, CATEGORICAL)
    scaler = fit_scaler(readable, NUMERIC)
    return FittedStats(medians, fallback, mode, fences, levels, scaler, audit)


def model_columns(stats_levels: Mapping[str, Sequence[str]], scaler: Mapping[str, Scale]) -> list[Column]:
    cols = []
    for c in MODEL_BASE_COLUMNS:
        cols.append(standardized(c, scaler[c]) if c in scaler else F.col(c))
    return cols + one_hot_columns({c: stats_levels.get(c, []) for c in CATEGORICAL})


def model_table(readable: DataFrame, stats: FittedStats) -> DataFrame:
    """PassengerId, Survived, scaled numerics, flags, then one 0/1 column per fitted level."""
    return readable.select(*model_columns(stats.levels, stats.scaler))


# ----------------------------------------------------------------------------- a run


class Preparation:
    """One preparation run over a manifest: fitted statistics and every table derived from them.

    Stages are fitted on first use, in dependency order. The de-duplicated,
    featured base is persisted (memory, spilling to disk) because every fit
    and output reads it; ``release`` frees it.
    """

    def __init__(self, manifest: DataFrame, hot_rows: int = HOT_KEY_ROWS, persist: bool = True):
        self.manifest = manifest
        self.spark = manifest.sparkSession
        self.input_rows: int | None = None
        if not persist:
            self.base = featured_base(manifest, hot_rows)
            return
        # The input row count bounds every ticket's count, so small inputs skip the hot-ticket search.
        self.input_rows = manifest.count()
        self.base = featured_base(manifest, hot_rows, self.input_rows).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def imputation(self) -> tuple[DataFrame, float | None, str | None, dict]:
        return fit_imputation(self.base, self.input_rows)

    @cached_property
    def featured(self) -> DataFrame:
        medians, fallback, mode, _ = self.imputation
        return imputed(self.base, medians, fallback, mode)

    @cached_property
    def fences(self) -> dict[tuple[str, float], Fence]:
        return fit_fences(self.featured, OUTLIER_FEATURES, MULTIPLIERS)

    def removal_fences(self) -> list[Fence]:
        return [self.fences[(f, REMOVAL_MULTIPLIER)] for f in OUTLIER_FEATURES]

    @cached_property
    def readable_full(self) -> DataFrame:
        return readable_rows(self.featured, self.removal_fences())

    @cached_property
    def readable(self) -> DataFrame:
        return self.readable_full.select(*READABLE_COLUMNS)

    @cached_property
    def removed(self) -> DataFrame:
        return removed_rows(self.featured, self.removal_fences())

    @cached_property
    def scaler(self) -> dict[str, Scale]:
        return fit_scaler(self.readable_full, NUMERIC)

    @cached_property
    def stats(self) -> FittedStats:
        medians, fallback, mode, audit = self.imputation
        levels = fit_levels(self.readable_full, CATEGORICAL)
        return FittedStats(medians, fallback, mode, self.fences, levels, self.scaler, audit)

    @cached_property
    def model(self) -> DataFrame:
        return model_table(self.readable_full, self.stats)

    def release(self) -> None:
        self.base.unpersist()

    # reports ---------------------------------------------------------------
    def imputed_with_source(self) -> DataFrame:
        medians, fallback, mode, _ = self.imputation
        return imputed(self.base, medians, fallback, mode, keep_source=True)

    def iqr_fences(self) -> DataFrame:
        return fences_frame(self.spark, self.fences)

    def outlier_summary(self) -> DataFrame:
        return outlier_summary(self.featured, self.fences, REMOVAL_MULTIPLIER)

    def scaler_parameters(self) -> DataFrame:
        return scales_frame(self.spark, self.stats.scaler)

    def checks(self) -> DataFrame:
        return output_checks(self.model, ID)

    @cached_property
    def model_nulls(self) -> tuple[int, list[tuple[str, int]]]:
        """Rows of the model table and NULL cells per column, from one aggregate shared by the outputs."""
        names = self.model.columns
        pos = positional(self.model)
        row = pos.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(f"_c{i}").isNull()).alias(f"n{i}") for i in range(len(names))],
        ).collect()[0]
        return row["rows"], [(n, row[f"n{i}"]) for i, n in enumerate(names)]

    def checked(self) -> list:
        """Evaluate both output checks (completeness from ``model_nulls``) and raise if either fails."""
        _, nulls = self.model_nulls
        unique = (
            positional(self.model)
            .select(F.col(f"_c{self.model.columns.index(ID)}").alias(ID))
            .groupBy(ID)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("violations"))
            .collect()[0]["violations"]
        )
        rows = self.spark.createDataFrame(
            [("complete", sum(n for _, n in nulls)), ("unique_id", unique)], "check string, violations bigint"
        ).withColumn("passed", F.col("violations") == 0)
        return require_passed(rows)

    def model_missing_report(self) -> DataFrame:
        """The missing report of the model table, ranked, from ``model_nulls`` (no further scan)."""
        total, nulls = self.model_nulls
        ranked = sorted(((-n, i, c, n) for i, (c, n) in enumerate(nulls)))
        rows = [
            (c, n, round_half_even_py(100.0 * n / total, 2) if total else None, rank + 1)
            for rank, (_, _, c, n) in enumerate(ranked)
        ]
        return self.spark.createDataFrame(rows, "column string, missing_count bigint, missing_percent double, rank bigint")

    def imputation_audit(self) -> DataFrame:
        a = self.imputation[3]
        raw_rows = self.input_rows if self.input_rows is not None else self.manifest.count()
        return self.spark.createDataFrame(
            [(raw_rows - a["distinct_rows"], a["age_values_imputed"], a["age_group_filled"], a["age_fallback_filled"],
              a["age_fallback_median"], a["embarked_values_imputed"], a["embarked_mode"])],
            "duplicate_rows_removed bigint, age_values_imputed bigint, age_group_filled bigint, "
            "age_fallback_filled bigint, age_fallback_median double, embarked_values_imputed bigint, embarked_mode string",
        )

    def run_summary(self) -> DataFrame:
        """One row: shapes, duplicates, chosen fences, removals, missing counts, rates, imputation facts."""
        raw = passenger_rows(self.manifest)
        raw_aggs = [F.count(F.lit(1)).alias("rows"), F.avg(F.col(LABEL).cast("double")).alias("rate")]
        raw_aggs += [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(PASSENGER_COLUMNS)]
        r = raw.agg(*raw_aggs).collect()[0]
        any_out = F.lit(False)
        for f in self.removal_fences():
            if f.lower is not None:
                any_out = any_out | outside(f.feature, f.lower, f.upper)
        fr = self.featured.agg(
            F.count_if(any_out).alias("removed"),
            F.avg(F.when(~any_out, F.col(LABEL).cast("double"))).alias("after_rate"),
        ).collect()[0]
        removed, after_rate = fr["removed"], fr["after_rate"]
        model_rows, model_nulls = self.model_nulls
        m = {"rows": model_rows, "missing": sum(n for _, n in model_nulls)}
        a = self.stats.audit
        age, fare = self.removal_fences()

        def r4(v):
            return None if v is None else float(round_half_even_py(v, 4))

        row = (
            r["rows"], len(PASSENGER_COLUMNS), r["rows"] - a["distinct_rows"], a["distinct_rows"],
            r4(age.lower), r4(age.upper), r4(fare.lower), r4(fare.upper), removed,
            m["rows"], len(self.model.columns),
            {c: r[f"m{i}"] for i, c in enumerate(PASSENGER_COLUMNS)},
            m["missing"], r4(r["rate"]), r4(after_rate),
            a["age_values_imputed"], a["embarked_values_imputed"], a["embarked_mode"], list(self.model.columns),
        )
        return self.spark.createDataFrame([row], RUN_SUMMARY_SCHEMA)

    # writing ---------------------------------------------------------------
    def write_outputs(self, folder: str) -> dict[str, str]:
        """Run the output checks, then write every table, report and the statistics below ``folder``.

        Nothing is written when a check fails.
        """
        self.checked()
        out = {}
        out["readable"] = sinks.write_table(self.readable, f"{folder}/readable")
        with case_sensitive(self.spark):
            out["model"] = sinks.write_table(self.model, f"{folder}/model")
        out["removed"] = sinks.write_csv(self.removed, f"{folder}/removed_extreme_outliers")
        before = quality_report(self.manifest, order_by=[c for c in ("LoadedAt", ID) if c in self.manifest.columns])
        before = before.persist()
        try:
            out["quality_before"] = sinks.write_csv_report(before, f"{folder}/quality_report_before")
            # the missing report of the passenger columns is a re-ranking of the quality report's counts
            out["missing_before"] = sinks.write_csv_report(
                missing_from_quality(before, PASSENGER_COLUMNS), f"{folder}/missing_values_before"
            )
        finally:
            before.unpersist()
        out["quality_after"] = sinks.write_csv_report(quality_report(self.readable, order_by=[ID]), f"{folder}/quality_report_after")
        out["missing_after"] = sinks.write_csv_report(self.model_missing_report(), f"{folder}/missing_values_after")
        out["outlier_summary"] = sinks.write_csv_report(self.outlier_summary(), f"{folder}/outlier_summary")
        out["scaler_parameters"] = sinks.write_csv_report(self.scaler_parameters(), f"{folder}/scaler_parameters")
        out["run_summary"] = sinks.write_json_document(self.run_summary(), f"{folder}/run_summary")
        out["stats"] = self.stats.write(f"{folder}/stats")
        return out


def round_half_even_py(v: float, places: int) -> float:
    """The driver-side twin of ``round_half_even`` for values already collected."""
    return float(np.rint(v * 10.0**places) / 10.0**places)


RUN_SUMMARY_SCHEMA = (
    "input_rows bigint, input_columns bigint, duplicate_rows_found bigint, rows_after_duplicate_removal bigint, "
    "age_lower double, age_upper double, fare_lower double, fare_upper double, extreme_outlier_rows_removed bigint, "
    "final_rows bigint, final_columns bigint, missing_values_before map<string,bigint>, "
    "missing_values_after_total bigint, survival_rate_before double, survival_rate_after double, "
    "age_values_imputed bigint, embarked_values_imputed bigint, embarked_mode string, "
    "output_feature_columns array<string>"
)
