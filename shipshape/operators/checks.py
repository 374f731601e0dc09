"""Output checks: a table must be complete and its key unique.

Both checks are aggregates returned as rows (check, violations, passed), so a
job can evaluate them once, before it writes anything, and fail cleanly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.profile import missing_total, positional


class CheckFailed(ValueError):
    """Raised when an output check finds violations."""


def output_checks(df: DataFrame, key: str) -> DataFrame:
    """'complete': NULL cells over all columns; 'unique_id': key values found in more than one row."""
    complete = positional(df).agg(missing_total(df).alias("violations")).select(
        F.lit("complete").alias("check"), "violations"
    )
    key_only = positional(df).select(F.col(f"_c{df.columns.index(key)}").alias(key))
    repeated = (
        key_only.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("violations"))
        .select(F.lit("unique_id").alias("check"), "violations")
    )
    return complete.unionByName(repeated).withColumn("passed", F.col("violations") == 0)


def require_passed(checks: DataFrame) -> list:
    """Evaluate the checks and raise ``CheckFailed`` naming every failed one."""
    rows = checks.collect()
    failed = [f"{r['check']} ({r['violations']} violations)" for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed("output checks failed: " + ", ".join(failed))
    return rows
