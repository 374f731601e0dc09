"""Running totals over one global order, spread over all tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.session import cut_lineage


def running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """The rows with further columns: each named total over all rows up to and including this one in ``order``.

    A window over the whole table would sort it in one task. Here the rows are
    cut into ranges of the order; every range is summed up alone and gets the
    totals of the ranges before it, one row for each range. NULLs count as 0.
    Rows that tie in ``order`` may get their totals in any order, and all land in
    one range: count frequent ties first, or let a key break them.
    """
    names = list(totals)
    # written once, as ranges drawn anew would not fit the totals before them
    ranges = cut_lineage(
        df.repartitionByRange(*order).select(
            "*", *[F.coalesce(totals[c], F.lit(0)).alias(f"__own_{c}") for c in names], F.spark_partition_id().alias("__range")
        )
    )
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("__range").agg(*[F.sum(f"__own_{c}").alias(f"__sum_{c}") for c in names])
    before = sums.select("__range", *[F.coalesce(F.sum(f"__sum_{c}").over(earlier), F.lit(0)).alias(f"__before_{c}") for c in names])
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.select("*", *[F.sum(f"__own_{c}").over(inside).alias(f"__upto_{c}") for c in names])
        .join(F.broadcast(before), "__range")
        .select(*df.columns, *[(F.col(f"__before_{c}") + F.col(f"__upto_{c}")).alias(c) for c in names])
    )
