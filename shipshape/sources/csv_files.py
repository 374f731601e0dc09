"""Headed CSV files of passenger rows: written by group, and read back whatever their column order.

Every field is read as text (no schema inference pass over the data), quoted
fields keep commas and doubled quotes, missing-value tokens become NULL and
typed columns are converted only when the text is a number. Rows that can't be
read are returned separately, with what is wrong with them, instead of being
turned into NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from shipshape.operators.joins import localize_small
from shipshape.sources.csv_lines import DECIMAL_PATTERN, INTEGER_PATTERN, LINE_PATTERN, NULL_TOKENS, clean_line, split_fields
from shipshape.sources.sinks import CSV_OPTIONS, CSV_READ_OPTIONS
from shipshape.sources.tables import PASSENGER_SCHEMA

#: Rows of a written file, so that files with line breaks in quotes, which can't be split, stay readable by one task.
ROWS_PER_FILE = 1_000_000


def write_csv_by_group(df: DataFrame, path: str, by: str, columns: Sequence[str]) -> str:
    """Add each group's rows to ``path`` as headed CSV files of their own, with the columns in the given order.

    The files lie in folders named ``by=value``. Small groups share tasks, and a
    very large one is written by several.
    """
    rows = df.select(by, *columns).hint("rebalance", by)
    options = {**CSV_OPTIONS, "quoteAll": "true", "lineSep": "\n", "maxRecordsPerFile": str(ROWS_PER_FILE)}
    rows.write.mode("append").options(**options).partitionBy(by).csv(path)
    return path


def _layouts(spark: SparkSession, path: str, wanted: Sequence[str]) -> DataFrame:
    """Per file: ``width`` (columns in its header), ``places`` of the wanted columns from 1, and those the header ``lacks``."""
    lines = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0")
    placed = lines.select(F.col("_metadata.file_path").alias("__file"), "value", F.monotonically_increasing_id().alias("at"))
    headers = placed.groupBy("__file").agg(clean_line(F.min_by("value", "at")).alias("header"))
    fields = F.when(F.col("header").rlike(LINE_PATTERN), split_fields(F.col("header")))
    named = headers.select("__file", F.coalesce(fields, F.array().cast("array<string>")).alias("fields"))
    once = F.array(*map(F.lit, wanted))
    lacks = F.filter(once, lambda c: F.size(F.filter("fields", lambda f: f == c)) != 1)
    return named.select(
        "__file",
        F.size("fields").alias("width"),
        F.transform(once, lambda c: F.array_position("fields", c).cast("int")).alias("places"),
        lacks.alias("lacks"),
    )


def _typed(raw: Column, kind) -> Column:
    if isinstance(kind, LongType):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    if isinstance(kind, DoubleType):
        return F.when(raw.rlike(DECIMAL_PATTERN) | raw.isin("Infinity", "-Infinity"), raw.try_cast("double"))
    return raw.cast(kind)


def read_csv_rows(
    spark: SparkSession, path: str, schema: str = PASSENGER_SCHEMA, multi_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) from headed CSV files at ``path``; each file's columns are found by its own header.

    One pass over the lines finds the headers, and one scan reads all files. Rows
    keep the columns named by folders (``name=value``). Rejected rows have the
    ``failed_columns`` and a ``reason``: a header that lacks a column or names it
    twice, another number of fields than the header, or text that is no number.
    Set ``multi_line`` for files with line breaks inside quotes, each of which one
    task must then read.
    """
    target = StructType.fromDDL(schema)
    layouts = _layouts(spark, path, target.names)
    # kept, as finding the headers reads all files
    local = localize_small(layouts)
    layouts = layouts if local is None else local
    width = layouts.agg(F.max("width")).first()[0] or 1
    fields = [f"__{k}" for k in range(width)]
    text = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("lineSep", "\n")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "__bad")
        .schema(", ".join(f"{f} string" for f in [*fields, "__bad"]))
        .csv(path)
    )
    folders = [c for c in text.columns if c not in fields and c != "__bad"]
    beside = text.withColumn("__file", F.col("_metadata.file_path")).join(layouts, "__file")

    def cell(k: int) -> Column:
        """The text under the file's own column for the k-th wanted one, NULL for missing-value tokens."""
        place = F.get("places", F.lit(k))
        found = F.get("__fields", place - 1)
        if not multi_line:
            # the line's own end may be a carriage return and a line feed
            found = F.when(place == F.col("width"), F.regexp_replace(found, "\r$", "")).otherwise(found)
        return F.when((F.size("lacks") == 0) & ~found.isin(NULL_TOKENS), found)

    # a file narrower than the widest shows missing fields as empty ones
    shape = F.col("__bad").isNotNull() & (F.col("width") == width)
    for k, f in enumerate(fields):
        shape = shape | (F.col(f).isNotNull() & (F.col("width") <= k))
    # inlined, every cell is looked up and converted once, however often the columns below use it
    row = F.struct(shape.alias("__shape"), F.array(*fields).alias("__fields"))
    found = beside.select(*folders, "lacks", "places", "width", F.inline(F.array(row)))
    cells = F.struct(*[cell(k).alias(f"__text{k}") for k in range(len(target))])
    found = found.select(*folders, "lacks", "__shape", F.inline(F.array(cells)))
    typed = F.struct(*[_typed(F.col(f"__text{k}"), f.dataType).alias(f"__typed{k}") for k, f in enumerate(target)])
    found = found.select("*", F.inline(F.array(typed)))

    wrong = [F.when(F.col(f"__text{k}").isNotNull() & F.col(f"__typed{k}").isNull(), F.lit(f.name)) for k, f in enumerate(target)]
    judged = found.withColumn("failed_columns", F.array_compact(F.array(*wrong)))
    reason = (
        F.when(F.size("lacks") > 0, F.concat(F.lit("header without one each of: "), F.array_join("lacks", ", ")))
        .when(F.col("__shape"), "number of fields")
        .when(F.size("failed_columns") > 0, "not a number")
    )
    judged = judged.withColumn("reason", reason)
    rows = judged.where("reason is null").select(*[F.col(f"__typed{k}").alias(f.name) for k, f in enumerate(target)], *folders)
    texts = [F.col(f"__text{k}").alias(f.name) for k, f in enumerate(target)]
    return rows, judged.where("reason is not null").select(*texts, *folders, "failed_columns", "reason")
