"""Reading the corpus tables and handing their rows to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder, by a path that only Spark needs to reach."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few megabytes, as Python objects take many times the space of Arrow's."""
    rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def map_rows(df: DataFrame, rows: Callable[[list[list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply a function of column lists to a few rows at a time; it returns the new columns by name.

    ``rows`` gets the values of the columns of ``df`` in order.
    """

    types = to_arrow_schema(StructType.fromDDL(schema))

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(rows([c.to_pylist() for c in part.columns]), schema=types)

    return df.mapInArrow(batches, schema)
