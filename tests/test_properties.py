"""Properties that must hold for any input: whole results, untouched present values, order independence."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff_rows
from shipshape.operators import diagnostics, encode, outliers
from shipshape.plans import manifest as prep

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, k=st.sampled_from([0.5, 1.5, 3.0]))
def test_outlier_split_keeps_every_row(spark, xs, k):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id bigint, x double")
    fence = outliers.fit_fences(df, ["x"], (k,))[("x", k)]
    kept, removed = outliers.split_outliers(df, [fence])
    kept_ids = {r.id for r in kept.collect()}
    removed_ids = {r.id for r in removed.collect()}
    assert kept_ids.isdisjoint(removed_ids) and kept_ids | removed_ids == set(range(len(xs)))
    assert all(xs[i] is not None for i in removed_ids)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=30), bins=st.integers(1, 25))
def test_histogram_counts_every_value_once(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    hist, _ = diagnostics.histogram(df, ["x"], "s", bins=bins)
    counts = [r.passengers for r in hist.orderBy("bin").collect()]
    assert len(counts) == bins and sum(counts) == len(xs)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    one = prep.Preparation(m.coalesce(1))
    many = prep.Preparation(m.repartition(13, "Ticket"))
    assert diff_rows([tuple(r) for r in one.model.collect()], [tuple(r) for r in many.model.collect()]) == []
    assert one.fences == many.fences and one.stats.levels == many.stats.levels


def test_imputation_leaves_present_ages_alone(spark, sf0001):
    run = prep.Preparation(spark.read.parquet(f"{sf0001}/manifest.parquet"))
    rows = run.imputed_with_source()
    assert rows.where(F.col("Age_raw").isNotNull() & (F.col("Age") != F.col("Age_raw"))).count() == 0
    assert rows.where(F.col("Age_raw").isNotNull() & (F.col("age_source") != "observed")).count() == 0


def test_scaled_columns_have_unit_population_variance(spark, sf0001):
    run = prep.Preparation(spark.read.parquet(f"{sf0001}/manifest.parquet"))
    scaled = run.readable_full.select(*[encode.standardized(c, run.stats.scaler[c]) for c in prep.NUMERIC])
    row = scaled.agg(*[F.var_pop(c).alias(c) for c in prep.NUMERIC]).collect()[0]
    for c in prep.NUMERIC:
        if run.stats.scaler[c].scale != 1.0:
            assert math.isclose(row[c], 1.0, rel_tol=1e-9)
