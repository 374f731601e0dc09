"""Parsing delivered manifest CSV files that arrive as one row per line.

Input rows are (file_name, received_at, line_no, line); a delivery is one
(file_name, received_at). Line 1 of a delivery is its header, naming the
twelve passenger columns in any order. Parsing is done with Spark's own
expressions, line by line, so a file of any size spreads over all tasks:

* a whole-line regular expression checks the quoting (a quoted field may hold
  commas and doubled quotes; an unclosed quote fails);
* ``regexp_extract_all`` splits the fields, ``transform`` removes the outer
  quotes, undoubles inner quotes and turns missing-value tokens into NULL;
* each delivery's header becomes a position per column, attached to its data
  lines by a join with the (much smaller) header table;
* typed fields must match an integer or decimal pattern before the cast.

Lines that fail are quarantined with the reasons, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import checked_broadcast
from shipshape.sources.tables import PASSENGER_COLUMNS

# Field texts read as missing, after the outer quotes are removed.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "None",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

INTEGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "SibSp", "Parch"]
DECIMAL_COLUMNS = ["Age", "Fare"]

# One field: quoted (doubled quotes inside) or plain (no comma, no quote).
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
SPLIT_PATTERN = rf",({_FIELD})"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

DELIVERY = ["file_name", "received_at"]


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte order mark and a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def line_kind(text: Column, line_no: Column) -> Column:
    """'skipped' (blank or comment), 'header' (line 1) or 'data'."""
    return (
        F.when(text.rlike(r"^\s*$") | text.startswith("#"), F.lit("skipped"))
        .when(line_no == 1, F.lit("header"))
        .otherwise(F.lit("data"))
    )


def split_fields(text: Column) -> Column:
    """Field values: outer quotes removed, doubled quotes undoubled, missing tokens as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(SPLIT_PATTERN), 1)
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(f.startswith('"'), inner).otherwise(f)

    return F.transform(F.transform(raw, unquote), lambda f: F.when(~F.array_contains(tokens, f), f))


def classified(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text, kind, quoting check and field values."""
    text = clean_line("line")
    return lines.select(
        *DELIVERY,
        "line_no",
        "line",
        text.alias("text"),
        line_kind(text, F.col("line_no")).alias("kind"),
    ).select(
        "*",
        F.col("text").rlike(LINE_PATTERN).alias("quoting_ok"),
    ).withColumn("fields", F.when(F.col("quoting_ok"), split_fields(F.col("text"))))


def headers(classified_lines: DataFrame) -> DataFrame:
    """One row per delivery with the 1-based position of every passenger column in its header.

    A position is 0 when the header lacks the column; ``header_ok`` requires all
    twelve columns, each once, and nothing else.
    """
    h = classified_lines.where(F.col("kind") == "header").select(*DELIVERY, "fields").dropDuplicates(DELIVERY)
    positions = [F.coalesce(F.array_position(F.col("fields"), c), F.lit(0)).cast("int").alias(f"__pos_{c}") for c in PASSENGER_COLUMNS]
    ok = F.coalesce(
        (F.size("fields") == len(PASSENGER_COLUMNS))
        & (F.size(F.array_distinct("fields")) == len(PASSENGER_COLUMNS))
        & F.forall(F.array(*[F.lit(c) for c in PASSENGER_COLUMNS]), lambda c: F.array_contains(F.col("fields"), c)),
        F.lit(False),
    )
    return h.select(*DELIVERY, ok.alias("header_ok"), *positions)


def parse_with_headers(data_lines: DataFrame, header_table: DataFrame) -> DataFrame:
    """Data lines joined to their delivery's header, with typed columns and the reasons for failure."""
    joined = data_lines.join(header_table, DELIVERY, "left")
    n_fields = F.size("fields")
    reasons = [
        F.when(F.col("header_ok").isNull(), F.lit("missing header")),
        F.when(~F.col("header_ok"), F.lit("bad header")),
        F.when(~F.col("quoting_ok"), F.lit("unbalanced quotes")),
        F.when(F.col("quoting_ok") & (n_fields != len(PASSENGER_COLUMNS)), F.concat(F.lit("expected 12 fields, found "), n_fields.cast("string"))),
    ]
    shaped = F.coalesce(F.col("header_ok"), F.lit(False)) & F.col("quoting_ok") & (n_fields == len(PASSENGER_COLUMNS))
    values = []
    for c in PASSENGER_COLUMNS:
        raw = F.when(shaped, F.element_at(F.col("fields"), F.greatest(F.col(f"__pos_{c}"), F.lit(1))))
        values.append(raw.alias(f"__raw_{c}"))
    staged = joined.select("*", *values)
    typed_cols, bad_cols = [], []
    for c in PASSENGER_COLUMNS:
        raw = F.col(f"__raw_{c}")
        value, bad = _typed_named(raw, c)
        typed_cols.append(value.alias(c))
        bad_cols.append(F.when(bad, F.lit(f"not a number: {c}")))
    all_reasons = F.array_compact(F.array(*reasons, *bad_cols))
    return staged.select(*DELIVERY, "line_no", "line", *typed_cols, all_reasons.alias("reasons"))


def _typed_named(raw: Column, column: str) -> tuple[Column, Column]:
    if column in INTEGER_COLUMNS:
        value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    elif column in DECIMAL_COLUMNS:
        value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


PARSED_COLUMNS = PASSENGER_COLUMNS + ["file_name", "received_at", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "received_at", "line_no", "line", "reason"]


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = F.size("reasons") == 0
    rows = parsed.where(ok).select(*PARSED_COLUMNS)
    bad = parsed.where(~ok).select(*DELIVERY, "line_no", "line", F.array_join("reasons", "; ").alias("reason"))
    return rows, bad


def parse_manifest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined) for a table of delivered lines.

    rows: the twelve typed passenger columns plus file_name, received_at, line_no.
    quarantined: every other non-blank, non-comment data line with a reason.
    """
    c = classified(lines)
    header_table = checked_broadcast(headers(c))
    data = c.where(F.col("kind") == "data")
    return split_parsed(parse_with_headers(data, header_table))


def delivery_line_counts(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivery: lines, skipped, data_lines, parsed and quarantined."""
    c = lines.select(*DELIVERY, line_kind(clean_line("line"), F.col("line_no")).alias("kind"))
    counts = c.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
    )
    parsed = rows.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("parsed"))
    joined = counts.join(parsed, DELIVERY, "left")
    parsed_n = F.coalesce(F.col("parsed"), F.lit(0)).cast("long")
    return joined.select(
        *DELIVERY, "lines", "skipped", "data_lines", parsed_n.alias("parsed"), (F.col("data_lines") - parsed_n).alias("quarantined")
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery holds the same (line_no, line) set.

    Exact and distributed: each distinct (file, line_no, line) pair counts the
    deliveries holding it; the deliveries agree when every pair is in all of them.
    """
    pairs = lines.select("file_name", "received_at", "line_no", "line").distinct()
    per_pair = pairs.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("holding"))
    per_file_pairs = per_pair.groupBy("file_name").agg(F.min("holding").alias("min_holding"))
    per_file = pairs.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).where(F.col("deliveries") > 1)
    return per_file.join(per_file_pairs, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_received",
        "last_received",
        (F.col("min_holding") == F.col("deliveries")).alias("identical"),
    )
