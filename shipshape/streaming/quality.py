"""The column quality report of the manifest kept current as rows arrive.

Row and missing counts add up batch by batch. Exact distinct counts need
the set of values seen so far. It is kept split by a hash of (column, value):
every batch looks its own pairs up in the parts they fall in, stores the new
ones and adds their number. The example value is the present value with the
smallest (LoadedAt, PassengerId) so far, kept with its ordering key. After
each batch the report table holds the report over all rows read so far.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shipshape.functions.columns import round_half_even
from shipshape.sources.tables import MANIFEST_COLUMNS
from shipshape.streaming.common import BatchTable, SplitState

_ORDER = "struct<LoadedAt: timestamp_ntz, PassengerId: bigint>"
STATE_SCHEMA = (
    "idx int, column string, dtype string, rows bigint, present bigint, unique_values bigint, "
    f"example_value string, example_order {_ORDER}"
)
VALUES_SCHEMA = "idx int, value string"


def _as_text(df: DataFrame) -> list[Column]:
    """The columns as text, NaN as NULL."""
    values = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            # NaN is missing; adding 0.0 folds -0.0 into 0.0 so equal numbers share one text.
            c = F.when(~F.isnan(c), c + F.lit(0.0))
        values.append(c.cast("string"))
    return values


def _counted(df: DataFrame) -> DataFrame:
    """Per column: rows, present values, and the first of these with its load time and passenger."""
    order, values = F.struct("LoadedAt", "PassengerId"), _as_text(df)
    found = [F.count(F.lit(1)).alias("rows")]
    for i, v in enumerate(values):
        found += [F.count(v).alias(f"n{i}"), F.min(F.when(v.isNotNull(), F.struct(order.alias("ord"), v.alias("value")))).alias(f"first{i}")]
    entries = [
        F.struct(
            F.lit(i).alias("idx"), F.col("rows").alias("b_rows"), F.col(f"n{i}").alias("b_present"),
            F.col(f"first{i}.value").alias("b_example"), F.col(f"first{i}.ord").alias("b_order"),
        )
        for i in range(len(values))
    ]
    return df.agg(*found).select(F.inline(F.array(*entries)))


class QualityProfileStream:
    def __init__(self, root: str, parts: int = 32):
        self.values = SplitState(f"{root}/values", VALUES_SCHEMA, ["idx", "value"], parts)
        self.state = BatchTable(f"{root}/report", STATE_SCHEMA)

    def writer(self, rows: DataFrame):
        spark = rows.sparkSession
        self.state.initialise(spark)
        return rows.writeStream.foreachBatch(self._batch)

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.select(*MANIFEST_COLUMNS)
        entries = [F.struct(F.lit(i).alias("idx"), v.alias("value")) for i, v in enumerate(_as_text(rows))]
        seen = rows.select(F.inline(F.array(*entries))).where("value is not null").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        # before the first batch there is nothing to look up
        new = seen.join(self.values.near(seen, batch_id), ["idx", "value"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK) if batch_id else seen
        try:
            batch = _counted(rows)
            self.values.add(new, batch_id)
            new_counts = new.groupBy("idx").agg(F.count(F.lit(1)).alias("b_new"))
            previous = self.state.at(spark, batch_id - 1)
            names = spark.createDataFrame(
                [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(rows.schema.fields)],
                "idx int, column string, dtype string",
            )
            merged = (
                names.join(previous.drop("column", "dtype"), "idx", "left")
                .join(batch, "idx", "left")
                .join(new_counts, "idx", "left")
            )

            def total(a: str, b: str):
                return (F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))).cast("long")

            take_batch = F.col("example_order").isNull() | (
                F.col("b_order").isNotNull() & (F.col("b_order") < F.col("example_order"))
            )
            report = merged.select(
                "idx",
                "column",
                "dtype",
                total("rows", "b_rows").alias("rows"),
                total("present", "b_present").alias("present"),
                total("unique_values", "b_new").alias("unique_values"),
                F.when(take_batch, F.col("b_example")).otherwise(F.col("example_value")).alias("example_value"),
                F.when(take_batch, F.col("b_order")).otherwise(F.col("example_order")).alias("example_order"),
            )
            self.state.write(report.coalesce(1), batch_id)
        finally:
            for kept in (new, seen):
                kept.unpersist()

    def report(self, spark: SparkSession) -> DataFrame:
        """The quality report over every row read so far."""
        s = self.state.latest(spark)
        missing = F.col("rows") - F.col("present")
        return s.select(
            "column",
            "dtype",
            "rows",
            F.col("present").alias("non_null_count"),
            missing.alias("missing_count"),
            round_half_even(F.try_divide(missing * F.lit(100.0), F.col("rows")), 2).alias("missing_percent"),
            "unique_values",
            F.coalesce(F.col("example_value"), F.lit("")).alias("example_value"),
        )
