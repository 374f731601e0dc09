"""Shared pieces of the streaming jobs: sources, runs, and per-batch state tables.

Exactly-once output comes from Structured Streaming's checkpoint (source
offsets and operator state) plus sinks that are idempotent per micro-batch:
every ``foreachBatch`` job writes batch N into its own folder ``batch=N``
with overwrite, and reads state only from folders of earlier batches. A
batch that is replayed after a stop therefore rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shipshape.sources.tables import PASSENGER_SCHEMA

MANIFEST_SCHEMA = PASSENGER_SCHEMA + ", VoyageId bigint, LoadedAt timestamp_ntz"
CSV_LINE_SCHEMA = "file_name string, received_at timestamp_ntz, line_no bigint, line string"


def file_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files below ``source`` (a folder or a glob), oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class BatchTable:
    """A table kept as one Parquet folder per micro-batch, ``<root>/batch=<id>``."""

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``; a replay of the batch replaces its own earlier, identical attempt."""
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def initialise(self, spark: SparkSession) -> None:
        """Create the empty folder of batch -1 once, so the table can always be read."""
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path(-1))

    def at(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(batch_id))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows written by batches earlier than ``batch_id``."""
        return self.upto(spark, batch_id - 1)

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        df = spark.read.schema(self.schema + ", batch int").parquet(self.root)
        return df.where(F.col("batch") <= batch_id).drop("batch")

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that wrote rows, -1 before the first."""
        last = spark.read.schema(self.schema + ", batch int").parquet(self.root).agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def latest(self, spark: SparkSession) -> DataFrame:
        return self.at(spark, self.last_batch(spark))

    def all(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema + ", batch int").parquet(self.root).drop("batch")


class SplitState:
    """Rows kept from batch to batch, split by a hash of their key.

    A batch reads only the parts its own keys fall in. Each batch writes one
    folder; every eighth also takes in the rows of the seven before it, every
    sixty-fourth those of sixty-three, and so on. So the rows of any number of
    batches lie in a few folders, and each row is rewritten only as often as that
    number has digits to the base eight. What a folder holds follows from the batch's number alone, so a
    replayed batch writes the same one again. Folders taken in by a later one stay,
    as a replay may read them.

    ``parts`` should be large enough for one part to fit in a task.
    """

    MERGED_BATCHES = 8

    def __init__(self, root: str, schema: str, keys: Sequence[str], parts: int = 32) -> None:
        self.root, self.schema, self.parts = root.rstrip("/"), schema, parts
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")

    def _width(self, batches: int) -> int:
        """How many of the first ``batches`` batches the folder written by the last of them covers."""
        width = 1
        while batches % (width * self.MERGED_BATCHES) == 0:
            width *= self.MERGED_BATCHES
        return width

    def folders(self, batches: int) -> list[int]:
        """The folders that together hold the rows of the first ``batches`` batches, each once."""
        found = []
        while batches > 0:
            found.append(batches)
            batches -= self._width(batches)
        return found

    def _read(self, spark: SparkSession, folders: list[int]) -> DataFrame:
        schema = self.schema + ", part int"
        if not folders:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema + ", until int").option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/until={n}" for n in folders]).drop("until")

    def near(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Rows of batches before ``batch_id`` in the parts that the rows of ``keys`` fall in."""
        parts = [r[0] for r in keys.select(self.part.alias("part")).distinct().collect()]
        return self._read(keys.sparkSession, self.folders(batch_id)).where(F.col("part").isin(parts)).drop("part")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Keep the rows of batch ``batch_id``."""
        done = batch_id + 1
        taken_in = [n for n in self.folders(batch_id) if n > done - self._width(done)]
        kept = rows.withColumn("part", self.part)
        if taken_in:
            kept = kept.unionByName(self._read(rows.sparkSession, taken_in))
        kept.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/until={done}")

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows of the batches up to ``batch_id``."""
        return self._read(spark, self.folders(batch_id + 1)).drop("part")
