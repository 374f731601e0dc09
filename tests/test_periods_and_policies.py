"""Period profiles and the outlier policy curve against exact counts over the rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shipshape import jobs
from shipshape.functions.columns import with_nan_as_null
from shipshape.operators import outliers
from shipshape.plans import manifest as prep
from shipshape.plans import periods


def test_every_period_is_close_to_exact_counts(spark, sf001):
    m = with_nan_as_null(spark.read.parquet(f"{sf001}/manifest.parquet"), ["Age", "Fare"]).distinct().toPandas()
    month = m["LoadedAt"].dt.date.map(lambda d: d.replace(day=1))
    found = jobs.period_profile(spark, sf001).collect()
    months = sorted(set(month))
    assert len(found) == 12 * len(months) * (len(months) + 1) // 2
    for r in found:
        own = m[(month >= r["first_month"]) & (month <= r["last_month"])]
        values = own[r["column"]].dropna()
        assert r["rows"] == len(own) and abs(r["distinct_values"] - values.nunique()) <= 0.05 * values.nunique()
        if r["column"] not in ("Age", "Fare") or values.empty:
            assert r["q1"] is r["q3"] is r["lower_bound"] is None
            continue
        ordered = sorted(values)
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            low, high = bisect.bisect_left(ordered, q), bisect.bisect_right(ordered, q) - 1
            assert low <= high
            wanted, slack = p * (len(ordered) - 1), 1 + len(ordered) / 1000
            assert low - slack <= wanted <= high + slack
        assert r["upper_bound"] == pytest.approx(r["q3"] + 3 * (r["q3"] - r["q1"]))


def test_a_new_month_leaves_the_others_alone(spark, sf0001, scratch):
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    early = F.col("LoadedAt") < dt.datetime(2026, 6, 1)
    first = {(r["month"], r["column"]): r for r in periods.add_months(m.where(early), f"{scratch}/months").collect()}
    # rows of a stored month aren't read again
    both = {(r["month"], r["column"]): r for r in periods.add_months(m.where(~early).unionByName(m.where(early).limit(5)), f"{scratch}/months").collect()}
    assert first.items() <= both.items() and len(both) == 12 * m.select(periods.month_of()).distinct().count()


def _curve(rows: list[tuple], quartiles: dict) -> list[tuple]:
    own = []
    for *values, label in rows:
        far = [0.0]
        for x, (q1, q3) in zip(values, quartiles.values(), strict=True):
            away = max(q1 - x, x - q3, 0.0) if x is not None else 0.0
            far.append(away / (q3 - q1) if q3 > q1 else float("inf") if away else 0.0)
        own.append((max(far), label))
    found = []
    for m in sorted({round(far, 9) for far, _ in own if far < float("inf")} | {0.0}):
        kept = [label for far, label in own if far <= m + 1e-8]
        known = [y for y in kept if y is not None]
        found.append((pytest.approx(m, abs=1e-8), len(rows) - len(kept), len(kept), pytest.approx(sum(known) / len(known)) if known else None))
    return found


def test_policy_curve_equals_a_loop(spark):
    rng = random.Random(12)
    rows = [(rng.choice([None, 1.0, 2.0, 3.1, rng.randint(-30, 60) / 10]), rng.choice([5.0, 5.0, 5.0, 6.0, None]), rng.choice([0, 1, None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, y long").repartition(4)
    for quartiles in ({"a": (1.0, 3.1), "b": (5.0, 5.0)}, {"a": (0.1, 0.4), "b": (4.0, 5.0)}):
        found = sorted(map(tuple, outliers.policy_curve(df, quartiles, "y").collect()))
        assert found == _curve(rows, quartiles)
    assert [tuple(r) for r in outliers.policy_curve(df.where("false"), {"a": (None, None)}, "y").collect()] == [(0.0, 0, 0, None)]


def test_policy_curve_agrees_with_the_policies(spark, sf001):
    curve = jobs.outlier_policy_curve(spark, sf001).collect()
    for r in jobs.outlier_policy_impact(spark, sf001).collect():
        at = max((c for c in curve if c["iqr_multiplier"] <= r["iqr_multiplier"]), key=lambda c: c["iqr_multiplier"])
        assert (at["rows_removed"], at["rows_kept"]) == (r["rows_removed"], r["rows_kept"])
        assert at["rate_kept"] == pytest.approx(r["rate_kept"])


def test_reports_and_approximations(spark, sf001):
    m = spark.read.parquet(f"{sf001}/manifest.parquet")
    schema = [(r["position"], r["column"], r["dtype"]) for r in jobs.schema_report(spark, sf001).collect()]
    assert schema == [(k, *column) for k, column in enumerate(m.dtypes, 1)]
    clean = with_nan_as_null(m, ["Age", "Fare"])
    exact = clean.agg(*[F.count_distinct(c).alias(c) for c in m.columns]).first()
    for r in jobs.approx_distinct_counts(spark, sf001).collect():
        assert r["unique_values_approx"] == pytest.approx(exact[r["column"]], rel=0.05)

    run = prep.Preparation(m)
    ages = {}
    for r in run.base.where("Sex is not null and Pclass is not null and Age is not null").collect():
        ages.setdefault((r["Sex"], r["Pclass"], r["Title"]), []).append(r["Age"])
    for r in jobs.approx_age_group_medians(spark, sf001).collect():
        own = sorted(ages.get((r["Sex"], r["Pclass"], r["Title"]), []))
        assert (r["median_age"] is None) == (not own)
        if own:
            slack = 1 + 0.01 * len(own)
            assert bisect.bisect_left(own, r["median_age"]) - slack <= len(own) / 2 <= bisect.bisect_right(own, r["median_age"]) + slack
    fares = sorted(r["Fare"] for r in run.featured.where("Fare is not null").select("Fare").collect())
    for r in jobs.approx_iqr_fences(spark, sf001).where("feature = 'Fare'").collect():
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            slack = 1 + 0.001 * len(fares)
            assert bisect.bisect_left(fares, q) - slack <= p * len(fares) <= bisect.bisect_right(fares, q) + slack

    summary = jobs.run_summary(spark, sf001).first()
    assert summary["input_rows"] == m.count() and summary["rows_after_duplicate_removal"] == run.base.count()
    assert summary["extreme_outlier_rows_removed"] == run.removed.count() and summary["final_rows"] == run.readable.count()
    assert summary["missing_values_before"] == {c: clean.where(F.col(c).isNull()).count() for c in prep.PASSENGER_COLUMNS}
    assert summary["survival_rate_after"] == pytest.approx(run.readable.agg(F.avg("Survived")).first()[0], abs=5.1e-5)
    assert summary["output_feature_columns"] == run.model.columns and summary["final_columns"] == len(run.model.columns)
    run.release()
