"""The whole preparation run separately for every voyage, in one distributed job.

Instead of looping over voyages on the driver, every statistic is fitted per
voyage by adding VoyageId to the grouping keys: ticket groups, Age medians
per Sex x Pclass x Title, the fallback median and Embarked mode, the 3.0 IQR
fences, the one-hot levels and the scales. Each per-voyage statistics table
(a few rows per voyage) is joined back, broadcast when its checked size
allows. Voyages of very different sizes cost nothing extra: every aggregate
is combined map-side before its shuffle.

Each voyage passes or fails the output checks by itself. Only the model rows of
voyages that pass are written; the audit tells about all of them.

The one-hot columns are the union of all voyages' levels; a level fitted
only for other voyages is 0 for the voyage's rows, which is the same
encoding the voyage's own levels would give.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.columns import outside_cols, with_nan_as_null
from shipshape.operators.duplicates import distinct_with_group_sizes
from shipshape.operators.encode import fit_levels, one_hot_columns
from shipshape.operators.joins import join_small_stats
from shipshape.operators.stats import grouped_quantiles
from shipshape.plans import manifest as prep
from shipshape.session import case_sensitive
from shipshape.sources import sinks
from shipshape.sources.tables import PASSENGER_COLUMNS

GROUP = "VoyageId"
AUDIT_COLUMNS = [
    "input_rows", "distinct_rows", "age_values_imputed", "embarked_values_imputed", "embarked_mode",
    "age_lower", "age_upper", "fare_lower", "fare_upper", "rows_removed", "final_rows",
    "survival_rate_before", "survival_rate_after", "missing_cells", "repeated_ids",
]


def featured_by_voyage(manifest: DataFrame, row_bound: int | None = None) -> DataFrame:
    """De-duplicated rows with features; ticket groups counted within the voyage."""
    rows = with_nan_as_null(manifest.select(GROUP, *PASSENGER_COLUMNS), ["Age", "Fare"])
    rows = distinct_with_group_sizes(rows, [GROUP, "Ticket"], "TicketGroupSize", row_bound=row_bound)
    fare = (F.col("Fare") / F.col("TicketGroupSize")).alias("FarePerPerson")
    return rows.select("*", *prep.row_features(), fare).select(GROUP, *prep.FEATURED_COLUMNS)


class VoyagePreparation:
    """One preparation per voyage: what was removed, fitted and kept in each, and whether it passed the checks.

    Passengers of a voyage that no voyage list names form a group of their own by
    its id. ``release`` frees the tables that are kept between the steps.
    """

    def __init__(self, manifest: DataFrame) -> None:
        self.manifest = manifest
        self.row_bound = manifest.count()
        self.base = featured_by_voyage(manifest, self.row_bound).persist(StorageLevel.MEMORY_AND_DISK)

    def _medians(self, rows: DataFrame, by: list[str], column: str, name: str) -> DataFrame:
        found = grouped_quantiles(rows, by, [column], (0.5,), self.row_bound)
        return found.select(*by, F.col(column)[0].alias(name))

    @cached_property
    def fences(self) -> DataFrame:
        """Per voyage: the 3.0 IQR fences of Age and Fare, NULL without values."""
        found = grouped_quantiles(self.imputed, [GROUP], prep.OUTLIER_FEATURES, (0.25, 0.75), self.row_bound)
        bounds = []
        for f in prep.OUTLIER_FEATURES:
            q1, q3 = F.col(f)[0], F.col(f)[1]
            reach = prep.REMOVAL_MULTIPLIER * (q3 - q1)
            bounds += [(q1 - reach).alias(f"{f.lower()}_lower"), (q3 + reach).alias(f"{f.lower()}_upper")]
        return found.select(GROUP, *bounds)

    @cached_property
    def modes(self) -> DataFrame:
        """Per voyage: the most frequent port, the smallest of several."""
        counts = self.base.where(F.col("Embarked").isNotNull()).groupBy(GROUP, "Embarked").agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy(GROUP).agg(F.min_by("Embarked", F.struct(-F.col("n"), "Embarked")).alias("embarked_mode"))

    @cached_property
    def imputed(self) -> DataFrame:
        """Featured rows with Age and Embarked filled from their voyage."""
        keys = [GROUP, *prep.AGE_GROUP_KEYS]
        known = self.base.where(F.col("Sex").isNotNull() & F.col("Pclass").isNotNull())
        rows = join_small_stats(self.base, self._medians(known, keys, "Age", "group_median").where("group_median is not null"), keys)
        rows = rows.withColumn("filled", F.coalesce("Age", "group_median"))
        rows = join_small_stats(rows, self._medians(rows, [GROUP], "filled", "fallback"), [GROUP])
        rows = join_small_stats(rows, self.modes, [GROUP])
        new = {"Age": F.coalesce("filled", "fallback"), "Embarked": F.coalesce("Embarked", "embarked_mode")}
        return rows.select(GROUP, *[new.get(c, F.col(c)).alias(c) for c in prep.FEATURED_COLUMNS])

    @cached_property
    def judged(self) -> DataFrame:
        """Imputed rows with ``OutlierReason``: the features outside the voyage's fences, NULL for rows that stay."""

        def reason(feature: str) -> Column:
            low, high = (F.col(f"{feature.lower()}_{side}") for side in ("lower", "upper"))
            return F.when(outside_cols(feature, low, high), F.lit(feature))

        out = F.nullif(F.concat_ws(", ", *map(reason, prep.OUTLIER_FEATURES)), F.lit("")).alias("OutlierReason")
        rows = join_small_stats(self.imputed, self.fences, [GROUP]).select(GROUP, *prep.FEATURED_COLUMNS, out)
        return rows.persist(StorageLevel.MEMORY_AND_DISK)

    @property
    def removed(self) -> DataFrame:
        return self.judged.where(F.col("OutlierReason").isNotNull())

    @property
    def readable(self) -> DataFrame:
        return self.judged.where(F.col("OutlierReason").isNull()).drop("OutlierReason")

    @cached_property
    def scales(self) -> DataFrame:
        """Per voyage and numeric feature: mean and population deviation, 1 where that is 0."""
        x = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in prep.NUMERIC]))
        deviation = F.stddev_pop("x")
        return self.readable.select(GROUP, x).groupBy(GROUP, "feature").agg(
            F.avg("x").alias("mean_used_by_scaler"), F.when(deviation == 0, 1.0).otherwise(deviation).alias("scale_used_by_scaler")
        )

    @cached_property
    def model(self) -> DataFrame:
        """VoyageId plus the model-table columns of all voyages, checked or not."""
        scale = F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean_used_by_scaler", "scale_used_by_scaler"))))
        rows = join_small_stats(self.readable, self.scales.groupBy(GROUP).agg(scale.alias("__scales")), [GROUP])

        def scaled(c: str) -> Column:
            own = F.col("__scales")[c]
            return ((F.col(c).cast("double") - own["mean_used_by_scaler"]) / own["scale_used_by_scaler"]).alias(c)

        columns = [scaled(c) if c in prep.NUMERIC else F.col(c) for c in prep.MODEL_BASE_COLUMNS]
        return rows.select(GROUP, *columns, *one_hot_columns(fit_levels(self.readable, prep.CATEGORICAL)))

    @cached_property
    def audit(self) -> DataFrame:
        """One row per voyage with the numbers of its run and the violations of both output checks."""
        survived, count = F.col(prep.LABEL).cast("double"), F.count(F.lit(1))
        raw = self.manifest.groupBy(GROUP).agg(count.alias("input_rows"), F.avg(survived).alias("survival_rate_before"))
        distinct = self.base.groupBy(GROUP).agg(
            count.alias("distinct_rows"),
            F.count_if(F.col("Age").isNull()).alias("age_values_imputed"),
            F.count_if(F.col("Embarked").isNull()).alias("embarked_values_imputed"),
        )
        stays = F.col("OutlierReason").isNull()
        kept = self.judged.groupBy(GROUP).agg(
            F.count_if(~stays).alias("rows_removed"),
            F.count_if(stays).alias("final_rows"),
            F.avg(F.when(stays, survived)).alias("survival_rate_after"),
        )
        # one-hot cells are never NULL
        cells = F.size(F.filter(F.array(*[F.col(c).cast("double") for c in prep.MODEL_BASE_COLUMNS]), lambda x: x.isNull()))
        missing = self.model.groupBy(GROUP).agg(F.sum(cells).alias("missing_cells"))
        repeated = self.readable.groupBy(GROUP, prep.ID).agg(count.alias("n")).groupBy(GROUP).agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
        found = raw
        for part in (distinct, self.modes, self.fences, kept, missing, repeated):
            found = found.join(part, GROUP, "left")
        return found.select(GROUP, *AUDIT_COLUMNS).fillna(0, ["missing_cells", "repeated_ids"])

    def write(self, folder: str) -> dict[str, str]:
        """Write what was fitted and removed, the audit, and then the model rows of the voyages that pass both checks."""
        out = {
            "removed": sinks.write_csv(self.removed, f"{folder}/removed_extreme_outliers"),
            "fences": sinks.write_table(self.fences, f"{folder}/fences"),
            "scaler_parameters": sinks.write_table(self.scales, f"{folder}/scaler_parameters"),
            "audit": sinks.write_table(self.audit, f"{folder}/audit"),
        }
        spark = self.manifest.sparkSession
        passed = spark.read.parquet(out["audit"]).where("missing_cells = 0 and repeated_ids = 0").select(GROUP)
        with case_sensitive(spark):
            out["model"] = sinks.write_table(self.model.join(passed, GROUP, "left_semi"), f"{folder}/model")
        return out

    def release(self) -> None:
        self.base.unpersist()
        self.judged.unpersist()
