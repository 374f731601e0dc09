"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN turned into NULL, so statistics skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def with_nan_as_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns, keeping column order."""
    targets = set(floating_columns(df) if columns is None else columns)
    return df.select(
        *[nan_to_null(F.col(n)).alias(n) if n in targets else F.col(n) for n in df.columns]
    )


def is_missing(c: str | Column, floating: bool = False) -> Column:
    """True for NULL, and for NaN when the column is floating."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def round_half_even(c: str | Column, places: int) -> Column:
    """Report rounding: scale, round half to even with ``rint``, scale back."""
    factor = float(10**places)
    return F.rint(col_of(c) * F.lit(factor)) / F.lit(factor)


def outside(c: str | Column, lower, upper) -> Column:
    """True when the value lies strictly outside [lower, upper]; NULL values are never outside."""
    c = col_of(c)
    return F.coalesce((c < F.lit(lower)) | (c > F.lit(upper)), F.lit(False))


def outside_cols(c: str | Column, lower: Column, upper: Column) -> Column:
    """As ``outside`` with the bounds given as columns (for per-group fences)."""
    c = col_of(c)
    return F.coalesce((c < lower) | (c > upper), F.lit(False))
