"""Arriving manifest rows flagged against given Age and Fare fences.

Copies are dropped, however late they come; each micro-batch
then writes its flagged rows (with the reason) to the audit table and the
rest to the kept table. Ages are not imputed; NULL and NaN are never outside.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.columns import nan_to_null
from shipshape.sources.tables import MANIFEST_COLUMNS
from shipshape.streaming.common import MANIFEST_SCHEMA, BatchTable
from shipshape.streaming.dedupe import DistinctRows


def reason(age_lower: float, age_upper: float, fare_lower: float, fare_upper: float) -> Column:
    age, fare = nan_to_null("Age"), nan_to_null("Fare")
    age_out = F.coalesce((age < F.lit(age_lower)) | (age > F.lit(age_upper)), F.lit(False))
    fare_out = F.coalesce((fare < F.lit(fare_lower)) | (fare > F.lit(fare_upper)), F.lit(False))
    return F.nullif(F.concat_ws(", ", F.when(age_out, F.lit("Age")), F.when(fare_out, F.lit("Fare"))), F.lit(""))


class OutlierFlagStream:
    def __init__(self, root: str, age_lower: float, age_upper: float, fare_lower: float, fare_upper: float):
        self.audit = BatchTable(f"{root}/audit", MANIFEST_SCHEMA + ", OutlierReason string")
        self.kept = BatchTable(f"{root}/kept", MANIFEST_SCHEMA)
        self.distinct = DistinctRows(f"{root}/distinct")
        self.reason = reason(age_lower, age_upper, fare_lower, fare_upper)

    def writer(self, rows: DataFrame):
        self.audit.initialise(rows.sparkSession)
        self.kept.initialise(rows.sparkSession)
        self.distinct.table.initialise(rows.sparkSession)
        return rows.writeStream.foreachBatch(self._batch)

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        tagged = self.distinct.add(df, batch_id).select(*MANIFEST_COLUMNS, self.reason.alias("OutlierReason")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.audit.write(tagged.where(F.col("OutlierReason").isNotNull()), batch_id)
            self.kept.write(tagged.where(F.col("OutlierReason").isNull()).drop("OutlierReason"), batch_id)
        finally:
            tagged.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """PassengerId and OutlierReason (NULL for kept rows) for every row handled so far."""
        flagged = self.audit.all(spark).select("PassengerId", "OutlierReason")
        kept = self.kept.all(spark).select("PassengerId", F.lit(None).cast("string").alias("OutlierReason"))
        return flagged.unionByName(kept)
