"""Loading CSV deliveries from a stream of lines, each only when it is complete.

A delivery note says how many lines a file has. Lines come in the order in which
their deliveries were received, but one delivery's lines may be spread over
several micro-batches. A delivery is therefore decided when lines of a later one
arrive, or when the stream has ended: if its lines are exactly the announced
ones, it is parsed and loaded, else its lines go to a table of their own.

Between batches only the lines of the latest deliveries are carried on, so a
batch reads none of what was decided earlier. All tables are kept in folders
for each batch, so a batch that is replayed after a stop rewrites its own files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shipshape.operators.joins import checked_broadcast
from shipshape.sources import csv_lines
from shipshape.sources.csv_lines import DELIVERY
from shipshape.streaming.common import CSV_LINE_SCHEMA, BatchTable
from shipshape.streaming.csv_ingest import QUARANTINE_SCHEMA, ROWS_SCHEMA

DELIVERY_SCHEMA = "file_name string, received_at timestamp_ntz, line_count bigint, lines_received bigint, status string, loaded_rows bigint"


def announced_lines(notes: DataFrame) -> DataFrame:
    """Per delivery with a note: the line count of its latest note that has one, NULL if none has."""
    latest = F.max_by("line_count", F.when(F.col("line_count").isNotNull(), F.col("delivery_id")))
    return notes.groupBy(*DELIVERY).agg(latest.alias("line_count"))


class DeliveryStream:
    """Tables of loaded rows, quarantined lines, lines held back and decided deliveries below ``root``.

    ``notes`` has delivery_id, file_name, received_at and line_count. Lines that come
    after their delivery was decided are held back, and it counts as incomplete.
    """

    def __init__(self, root: str, notes: DataFrame) -> None:
        self.announced = announced_lines(notes)
        self.open = BatchTable(f"{root}/open", CSV_LINE_SCHEMA)
        self.held_back = BatchTable(f"{root}/held_back", CSV_LINE_SCHEMA)
        self.rows = BatchTable(f"{root}/rows", ROWS_SCHEMA)
        self.quarantine = BatchTable(f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.decided = BatchTable(f"{root}/deliveries", DELIVERY_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        for table in (self.open, self.held_back, self.rows, self.quarantine, self.decided):
            table.initialise(lines.sparkSession)
        return lines.writeStream.foreachBatch(self._batch)

    def _decide(self, lines: DataFrame) -> dict[BatchTable, DataFrame]:
        """What each table gains from all lines of some deliveries."""
        counts = lines.groupBy(*DELIVERY).agg(
            F.count_distinct("line_no").alias("lines_received"), F.min("line_no").alias("first"), F.max("line_no").alias("last")
        )
        whole = (F.col("first") == 1) & (F.col("last") == F.col("line_count")) & (F.col("lines_received") == F.col("line_count"))
        status = F.when(F.col("line_count").isNull(), "unannounced").when(whole, "loaded").otherwise("incomplete")
        judged = checked_broadcast(counts.join(self.announced, DELIVERY, "left").withColumn("status", status))
        loaded = judged.where("status = 'loaded'").select(*DELIVERY)
        rows, bad = csv_lines.parse_manifest_lines(lines.join(loaded, DELIVERY, "left_semi"))
        parsed = judged.join(rows.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("parsed")), DELIVERY, "left")
        return {
            self.rows: rows,
            self.quarantine: bad,
            self.held_back: lines.join(loaded, DELIVERY, "left_anti"),
            self.decided: parsed.select(*DELIVERY, "line_count", "lines_received", "status", F.coalesce("parsed", F.lit(0)).cast("long").alias("loaded_rows")),
        }

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        carried = self.open.at(df.sparkSession, batch_id - 1)
        # a line that was sent twice in one delivery counts once
        lines = df.unionByName(carried).dropDuplicates([*DELIVERY, "line_no"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = F.lit(lines.agg(F.max("received_at")).first()[0]).cast("timestamp_ntz")
            for table, rows in self._decide(lines.where(F.col("received_at") < newest)).items():
                table.write(rows, batch_id)
            self.open.write(lines.where(F.col("received_at") >= newest), batch_id)
        finally:
            lines.unpersist()

    def ended(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """(rows, quarantined lines, lines held back, deliveries) once no more lines will come.

        The latest deliveries are decided too, but nothing is written, so the stream
        can still go on. Deliveries of which only the note came are ``missing``.
        """
        last = self._decide(self.open.latest(spark))
        rows, bad, held, decided = (t.all(spark).unionByName(last[t]) for t in (self.rows, self.quarantine, self.held_back, self.decided))
        # only lines out of order make two parts of one delivery
        once = decided.groupBy(*DELIVERY).agg(
            F.max("line_count").alias("line_count"), F.sum("lines_received").alias("lines_received"),
            F.min("status").alias("status"), F.max("loaded_rows").alias("loaded_rows"),
        )
        missing = self.announced.join(once, DELIVERY, "left_anti").select(
            *DELIVERY, "line_count", F.lit(0).cast("long").alias("lines_received"), F.lit("missing").alias("status"), F.lit(0).cast("long").alias("loaded_rows")
        )
        return rows, bad, held, once.unionByName(missing)
