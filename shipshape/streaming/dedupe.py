"""Exact copies dropped from a stream of manifest rows, each distinct row kept once.

Copies of a row share its LoadedAt, so a new row is compared only with earlier
rows of the same load days. There is no time limit: a copy that arrives a month
late is still dropped, and a late new row is still kept. Each micro-batch writes
its new rows into a folder of its own, so stops and restarts lose and repeat
nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.sources.tables import MANIFEST_COLUMNS
from shipshape.streaming.common import MANIFEST_SCHEMA, BatchTable


class DistinctRows:
    """The distinct manifest rows seen so far, kept at ``root``."""

    def __init__(self, root: str):
        self.table = BatchTable(root, MANIFEST_SCHEMA + ", LoadDay date")

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Keep the rows of a batch that no earlier batch had, and return them."""
        spark = df.sparkSession
        day = F.coalesce(F.to_date("LoadedAt"), F.lit("0001-01-01").cast("date"))
        rows = df.select(*MANIFEST_COLUMNS, day.alias("LoadDay")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in rows.select("LoadDay").distinct().collect()]
            earlier = self.table.before(spark, batch_id).where(F.col("LoadDay").isin(days))
            # ordered by day, so that later reads skip the parts of other days
            self.table.write(rows.subtract(earlier).sortWithinPartitions("LoadDay"), batch_id)
        finally:
            rows.unpersist()
        return self.table.at(spark, batch_id).select(*MANIFEST_COLUMNS)

    def writer(self, rows: DataFrame):
        """A writer that keeps the distinct rows of a stream."""
        self.table.initialise(rows.sparkSession)
        return rows.writeStream.foreachBatch(lambda df, batch_id: self.add(df, batch_id) and None)

    def all(self, spark: SparkSession) -> DataFrame:
        return self.table.all(spark).select(*MANIFEST_COLUMNS)
