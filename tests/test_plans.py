"""Properties of the physical plans: built-in expressions only, no all-pairs joins, pushed filters, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from shipshape import jobs
from shipshape.operators import diagnostics, stats
from shipshape.plans import corrections
from shipshape.plans import manifest as prep
from shipshape.sources import csv_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_table_plan_is_jvm_only_without_pair_joins(spark, sf001):
    run = prep.Preparation(spark.read.parquet(f"{sf001}/manifest.parquet"))
    for df in (run.featured, run.readable, run.removed, run.model, run.checks()):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES + PAIR_JOINS), plan
    run.release()


def test_csv_parsing_and_party_plans_have_no_python_or_pair_joins(spark, sf001):
    for df in (jobs.ingest_manifest_csv(spark, sf001), jobs.travel_party_components(spark, sf001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES + PAIR_JOINS)


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    m = spark.read.parquet(f"{sf001}/manifest.parquet")
    late = m.where(F.col("LoadedAt") > F.lit("2026-06-01").cast("timestamp_ntz")).select("PassengerId", "LoadedAt")
    plan = _plan(late)
    assert "PushedFilters: [IsNotNull(LoadedAt), GreaterThan(LoadedAt," in plan
    assert "ReadSchema: struct<PassengerId:bigint,LoadedAt:timestamp_ntz>" in plan


def test_voyage_dimension_is_broadcast_after_its_size_check(spark, sf001):
    plan = _plan(jobs.late_manifest_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_featured_rows_are_shuffled_once(spark, sf001):
    run = prep.Preparation(spark.read.parquet(f"{sf001}/manifest.parquet"))
    plan = _plan(run.base)
    assert plan.count("Exchange hashpartitioning(") == 1 and "Exchange hashpartitioning(Ticket" in plan
    run.release()


def test_party_fares_do_not_compare_whole_rows_again(spark, sf001):
    assert "Name" not in _plan(jobs.party_fare_per_person(spark, sf001))


def test_versions_are_sent_to_their_passenger_once(spark, sf001):
    manifest = spark.read.parquet(f"{sf001}/manifest.parquet")
    rows, _ = csv_lines.parse_manifest_lines(spark.read.parquet(f"{sf001}/manifest_csv.parquet"))
    plan = _plan(corrections.version_history(manifest, rows))
    assert plan.count("Exchange hashpartitioning(PassengerId") == 1


def test_histograms_do_not_read_the_rows_again(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/manifest.parquet")
    found, _ = diagnostics.histogram(rows, ["Age", "Fare"], "before")
    assert "FileScan" not in _plan(found)


def test_counted_values_have_the_quantiles_of_their_rows(spark):
    rows = [("a", float(k % 7)) for k in range(50)] + [("b", None)] * 3 + [(None, 4.0), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    counted = df.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    for bound in (None, 100):
        wanted = stats.grouped_quantiles(df, ["g"], ["x"], (0.25, 0.5), bound).collect()
        assert sorted(map(repr, stats.grouped_quantiles(counted, ["g"], ["x"], (0.25, 0.5), bound, "n").collect())) == sorted(map(repr, wanted))
    assert stats.exact_quantiles(counted, ["x"], (0.3, 0.9), weight="n") == stats.exact_quantiles(df, ["x"], (0.3, 0.9))
