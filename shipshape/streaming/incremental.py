"""Preparing manifest rows as they arrive, with statistics fitted beforehand.

Each micro-batch keeps its distinct passenger rows. What a row becomes can
change as others arrive: its ticket group grows, and a copy may come in a later
batch under another load time. The result is therefore assembled from all
distinct rows seen so far, with the same steps as the full preparation and the
given medians, fences, levels and scales. Restarts resume from the checkpoint.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from shipshape.plans import manifest as prep
from shipshape.session import case_sensitive
from shipshape.sources import sinks
from shipshape.sources.tables import PASSENGER_SCHEMA
from shipshape.streaming.common import BatchTable


class IncrementalPreparation:
    def __init__(self, root: str, stats: prep.FittedStats):
        self.root = root.rstrip("/")
        self.stats = stats
        self.rows = BatchTable(f"{self.root}/rows", PASSENGER_SCHEMA)

    def writer(self, rows: DataFrame):
        self.rows.initialise(rows.sparkSession)
        return rows.writeStream.foreachBatch(
            lambda df, batch_id: self.rows.write(prep.passenger_rows(df).distinct(), batch_id)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """The model-table rows of everything processed so far, with the given statistics."""
        s = self.stats
        base = prep.featured_base(self.rows.all(spark))
        featured = prep.imputed(base, s.age_medians, s.fallback_age, s.embarked_mode)
        return prep.model_table(prep.readable_rows(featured, s.removal_fences()), s)

    def write_result(self, spark: SparkSession) -> str:
        """Write the result table from the appended state as a new version; the same state gives the same table.

        Earlier versions are left in place, so readers of a previous version are never disturbed.
        """
        stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/results/{stamp}-{uuid.uuid4().hex[:8]}"
        with case_sensitive(spark):
            sinks.write_table(self.result(spark), path)
        return path
