"""Delivered CSV lines parsed as they arrive, with quarantine, each line handled once.

A delivery's lines may be spread over several micro-batches, and its header
may arrive after some of its data lines. Each batch therefore:

1. parses its data lines whose delivery has a header by now, in this batch or an
   earlier one (the same expressions as the batch ingestion);
2. stores the others as waiting;
3. parses the waiting lines of deliveries whose first header it brought.

Headers and waiting lines are kept split by a hash of their delivery, so a batch
reads only the parts of its own deliveries, and a replayed batch rewrites the
same files. Once no more lines will come, those still waiting for a header are
quarantined too, and rows and quarantine equal those of the batch ingestion.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.joins import checked_broadcast
from shipshape.sources import csv_lines
from shipshape.streaming.common import CSV_LINE_SCHEMA, BatchTable, SplitState

ROWS_SCHEMA = (
    "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, SibSp bigint, "
    "Parch bigint, Ticket string, Fare double, Cabin string, Embarked string, file_name string, "
    "received_at timestamp_ntz, line_no bigint"
)
QUARANTINE_SCHEMA = "file_name string, received_at timestamp_ntz, line_no bigint, line string, reason string"


class CsvIngestStream:
    def __init__(self, root: str, parts: int = 32):
        self.header_lines = SplitState(f"{root}/headers", CSV_LINE_SCHEMA, csv_lines.DELIVERY, parts)
        self.waiting = SplitState(f"{root}/waiting", CSV_LINE_SCHEMA, csv_lines.DELIVERY, parts)
        self.rows = BatchTable(f"{root}/rows", ROWS_SCHEMA)
        self.quarantine = BatchTable(f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.progress = BatchTable(f"{root}/progress", "lines bigint")

    def writer(self, lines: DataFrame):
        for t in (self.rows, self.quarantine, self.progress):
            t.initialise(lines.sparkSession)
        return lines.writeStream.foreachBatch(self._batch)

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        kind = csv_lines.line_kind(csv_lines.clean_line("line"), F.col("line_no"))
        tagged = df.select("file_name", "received_at", "line_no", "line", kind.alias("kind")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        delivery = csv_lines.DELIVERY
        try:
            came, data = (tagged.where(F.col("kind") == k).drop("kind") for k in ("header", "data"))
            earlier = self.header_lines.near(tagged, batch_id)
            known = checked_broadcast(csv_lines.headers(csv_lines.classified(came.unionByName(earlier))))
            # a header that is sent again must not parse its delivery's waiting lines again
            first_headers = came.select(*delivery).distinct().join(earlier, delivery, "left_anti")
            waited = self.waiting.near(first_headers, batch_id).join(first_headers, delivery, "left_semi")
            ready = data.join(known, delivery, "left_semi").unionByName(waited)
            rows, bad = csv_lines.split_parsed(csv_lines.parse_with_headers(csv_lines.classified(ready), known))
            self.rows.write(rows, batch_id)
            self.quarantine.write(bad, batch_id)
            self.waiting.add(data.join(known, delivery, "left_anti"), batch_id)
            self.header_lines.add(came, batch_id)
            # one row for every batch, also for one that parsed nothing
            self.progress.write(tagged.agg(F.count(F.lit(1)).alias("lines")), batch_id)
        finally:
            tagged.unpersist()

    def parsed_rows(self, spark: SparkSession) -> DataFrame:
        return self.rows.all(spark)

    def without_header(self, spark: SparkSession) -> DataFrame:
        """Lines read so far whose delivery has no header yet."""
        last = self.progress.last_batch(spark)
        return self.waiting.upto(spark, last).join(self.header_lines.upto(spark, last), csv_lines.DELIVERY, "left_anti")

    def quarantined(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """Lines that could not be parsed; once the stream has ended, also those whose header never came."""
        found = self.quarantine.all(spark)
        if not ended:
            return found
        waiting = csv_lines.classified(self.without_header(spark))
        _, bad = csv_lines.split_parsed(csv_lines.parse_with_headers(waiting, csv_lines.headers(waiting)))
        return found.unionByName(bad)
