"""Column profiling: quality report, missing-value reports, schema, distinct counts.

Each report is computed by one wide aggregate over the table (a single scan,
partial aggregation before the shuffle) and then reshaped into one row per
column with ``inline``/``posexplode`` on the one-row result, so no report
needs a window or a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.columns import floating_columns, nan_to_null, round_half_even

# Rows that are looked through for examples before the whole table is.
FIRST_ROWS = 100


def _value(df: DataFrame, name: str, floating: set[str]) -> Column:
    return nan_to_null(F.col(name)) if name in floating else F.col(name)


def positional(df: DataFrame) -> DataFrame:
    """The same table with columns renamed ``_c0, _c1, ...`` by position.

    Encoded tables may hold names that differ only in case (``Sex_female`` and
    ``Sex_Female``), which Spark's default name resolution cannot tell apart;
    reports address columns by position and use the real names only as labels.
    """
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position bigint, column string, dtype string")


def _examples(pos: DataFrame, values: Mapping[int, Column], order_by: Sequence[str]) -> dict[int, str]:
    """By position, as text: the value that comes first by ``order_by``, or the smallest without an order.

    The first rows of the order have an example for nearly every column. Only columns
    that are missing in all of them are looked for in the whole table.
    """

    def found(rows: DataFrame, wanted: Sequence[int]) -> dict[int, str]:
        order = F.struct(*order_by) if order_by else None
        picked = [F.min(values[i]) if order is None else F.min_by(values[i], F.when(values[i].isNotNull(), order)) for i in wanted]
        row = rows.agg(*picked).toDF(*[f"e{i}" for i in wanted]).select(*[F.col(f"e{i}").cast("string") for i in wanted]).first()
        return {i: text for i, text in zip(wanted, row, strict=True) if text is not None}

    first = found(pos.orderBy(*order_by).limit(FIRST_ROWS), list(values)) if order_by and values else {}
    rest = [i for i in values if i not in first]
    return first | (found(pos, rest) if rest else {})


def quality_report(
    df: DataFrame,
    order_by: Sequence[str] = (),
    percent_places: int = 2,
) -> DataFrame:
    """Per column: type, rows, non-null, missing, missing percent, distinct values and an example.

    NaN counts as missing. ``example_value`` is the value (as Spark renders it
    as text) of the non-missing row that comes first by ``order_by``; without
    an order it is the smallest value. It is '' for an all-missing column.

    Counts, examples and exact distinct counts are found apart: together, Spark
    would expand every row once per distinct column and carry the examples, whose
    width varies, through that expansion, which is many times slower.
    """
    names = df.columns
    pos = positional(df)
    floating = set(floating_columns(pos))
    values = [_value(pos, f"_c{i}", floating) for i in range(len(names))]
    present = [F.count(v).alias(f"__present_{i}") for i, v in enumerate(values)]
    rows, *present = pos.agg(F.count(F.lit(1)).alias("__rows"), *present).first()
    filled = [i for i, n in enumerate(present) if n]
    examples = _examples(pos, {i: values[i] for i in filled}, [f"_c{names.index(c)}" for c in order_by])
    counted = df.sparkSession.createDataFrame(
        [(i, rows, present[i], examples.get(i), None) for i in range(len(names))],
        "idx int, rows bigint, present bigint, example string, unique_values bigint",
    )
    distinct = pos.agg(*[F.count_distinct(v).alias(f"__unique_{i}") for i, v in enumerate(values)]).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("idx"),
                        F.lit(None).cast("long").alias("rows"),
                        F.lit(None).cast("long").alias("present"),
                        F.lit(None).cast("string").alias("example"),
                        F.col(f"__unique_{i}").alias("unique_values"),
                    )
                    for i in range(len(names))
                ]
            )
        )
    )
    merged = counted.unionByName(distinct).groupBy("idx").agg(
        F.max("rows").alias("rows"),
        F.max("present").alias("present"),
        F.max("example").alias("example"),
        F.max("unique_values").alias("unique_values"),
    )
    labels = df.sparkSession.createDataFrame(
        [(i, n, df.schema.fields[i].dataType.simpleString()) for i, n in enumerate(names)],
        "idx int, column string, dtype string",
    )
    missing = F.col("rows") - F.col("present")
    return (
        F.broadcast(labels)
        .join(merged, "idx")
        .orderBy("idx")
        .select(
            "column",
            "dtype",
            "rows",
            F.col("present").alias("non_null_count"),
            missing.alias("missing_count"),
            _percent(missing, F.col("rows"), percent_places).alias("missing_percent"),
            "unique_values",
            F.coalesce(F.col("example"), F.lit("")).alias("example_value"),
        )
    )


def _percent(part: Column, whole: Column, places: int) -> Column:
    return round_half_even(F.try_divide(part * F.lit(100.0), whole), places)


def _missing_counts(df: DataFrame) -> DataFrame:
    pos = positional(df)
    floating = set(floating_columns(pos))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i in range(len(df.columns)):
        aggs.append(F.count_if(_value(pos, f"_c{i}", floating).isNull()).alias(f"__missing_{i}"))
    return pos.agg(*aggs)


def _ranked(wide: DataFrame, names: Sequence[str], only_missing: bool, value: Column) -> DataFrame:
    """Sort the per-column entries by (missing desc, position) inside the single row and number them."""
    entries = F.array(
        *[
            F.struct(
                (-F.col(f"__missing_{i}")).alias("neg"),
                F.lit(i).alias("position"),
                F.lit(name).alias("column"),
                F.col(f"__missing_{i}").alias("missing_count"),
            )
            for i, name in enumerate(names)
        ]
    )
    if only_missing:
        entries = F.filter(entries, lambda e: e["missing_count"] > 0)
    exploded = wide.select(F.col("__rows"), F.posexplode(F.sort_array(entries)).alias("pos", "e"))
    return exploded.select(
        F.col("e.column").alias("column"),
        F.col("e.missing_count").alias("missing_count"),
        value.alias("value"),
        (F.col("pos") + 1).cast("long").alias("rank"),
    )


def missing_report(df: DataFrame, percent_places: int = 2) -> DataFrame:
    """Missing cells per column (NaN included), percent of rows, ranked most incomplete first.

    Ties in the count are ranked by column position, so ranks run 1..n without gaps.
    """
    wide = _missing_counts(df)
    pct = _percent(F.col("e.missing_count"), F.col("__rows"), percent_places)
    out = _ranked(wide, df.columns, False, pct)
    return out.withColumnRenamed("value", "missing_percent")


def missing_from_quality(report: DataFrame, columns: Sequence[str], percent_places: int = 2) -> DataFrame:
    """The missing report of ``columns`` (in this order) re-ranked from a computed quality report.

    The quality report already holds every column's missing count, so no scan
    of the table is needed; ranks follow the missing count, then ``columns``' order.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    picked = report.where(F.col("column").isin(*columns)).select("column", "missing_count", "rows", order.alias("position"))
    return picked.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("missing_count")).alias("neg"), "position", "column", "missing_count", "rows"))).alias("e")
    ).select(F.posexplode("e").alias("pos", "e")).select(
        F.col("e.column").alias("column"),
        F.col("e.missing_count").alias("missing_count"),
        _percent(F.col("e.missing_count"), F.col("e.rows"), percent_places).alias("missing_percent"),
        (F.col("pos") + 1).cast("long").alias("rank"),
    )


def missing_columns(df: DataFrame) -> DataFrame:
    """Only the columns with a missing cell: count, unrounded share of rows, rank."""
    wide = _missing_counts(df)
    share = F.try_divide(F.col("e.missing_count").cast("double"), F.col("__rows"))
    out = _ranked(wide, df.columns, True, share)
    return out.withColumnRenamed("value", "missing_share").select(
        "column", "missing_count", "missing_share", "rank"
    )


def missing_total(df: DataFrame) -> Column:
    """Expression (for ``positional(df).agg``) counting missing cells over all columns of ``df``."""
    floating = set(floating_columns(df))
    total = F.lit(0).cast("long")
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"_c{i}")
        total = total + F.count_if((nan_to_null(c) if f.name in floating else c).isNull())
    return total


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-missing values of every column.

    The table is unpivoted to (column, value) and one sketch is kept per column
    group. A single row of one sketch per column would put every register of
    every column into one aggregation buffer, whose generated code grows with
    columns x registers. Numbers are hashed through their text form (NaN as
    missing, -0.0 folded into 0.0), which keeps distinct values distinct.
    """
    pos = positional(df)
    floating = set(floating_columns(pos))
    entries = []
    for i in range(len(df.columns)):
        c = F.col(f"_c{i}")
        if f"_c{i}" in floating:
            c = F.when(~F.isnan(c), c + F.lit(0.0))
        entries.append(F.struct(F.lit(i).alias("idx"), c.cast("string").alias("value")))
    sketches = (
        pos.select(F.inline(F.array(*entries)))
        .groupBy("idx")
        .agg(F.approx_count_distinct("value", rsd).alias("unique_values_approx"))
    )
    labels = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "idx int, column string")
    return (
        F.broadcast(labels)
        .join(sketches, "idx", "left")
        .orderBy("idx")
        .select("column", F.coalesce(F.col("unique_values_approx"), F.lit(0)).cast("long").alias("unique_values_approx"))
    )
