"""Writers for tables, CSV reports and JSON documents.

CSV output doubles embedded quotes (``escape='"'``) and keeps surrounding
spaces, so a value such as ``female `` or ``Doe, Miss. Jo "Joey"`` survives a
round trip. Reports are a few rows per column and are written as one file;
row-level tables keep their partitioning and are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading the same files: an empty quoted field is the empty string, an empty plain field is NULL.
CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_csv_report(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A small report as one headed CSV file."""
    return write_csv(df, path, mode, single_file=True)


def write_json_document(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A one-row result as one JSON document, NULL fields kept."""
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path
