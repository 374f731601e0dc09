"""Laws of the composed jobs, checked against brute-force versions on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from shipshape import jobs
from shipshape.functions.columns import with_nan_as_null
from shipshape.operators import encode, graph
from shipshape.operators.profile import positional
from shipshape.plans import corrections
from shipshape.plans import manifest as prep
from shipshape.session import case_sensitive
from shipshape.sources import csv_lines


@pytest.fixture(scope="module")
def run(spark, sf001):
    return prep.Preparation(spark.read.parquet(f"{sf001}/manifest.parquet"))


def test_readable_plus_removed_is_featured(run):
    featured, readable, removed = run.featured.count(), run.readable.count(), run.removed.count()
    assert readable + removed == featured
    ids = run.readable.select("PassengerId").union(run.removed.select("PassengerId"))
    assert ids.distinct().count() == featured


def test_model_table_laws(run):
    model_df = positional(run.model)
    names = run.model.columns
    first_dummy = len(prep.MODEL_BASE_COLUMNS)
    assert names[:first_dummy] == prep.MODEL_BASE_COLUMNS
    levels = run.stats.levels
    for c in prep.CATEGORICAL:
        dummies = positional(run.readable_full.select(F.col(c).alias("raw"), *encode.one_hot_columns({c: levels[c]})))
        total = sum((F.col(f"_c{i}") for i in range(1, len(levels[c]) + 1)), F.lit(0))
        assert dummies.where(F.col("_c0").isNotNull() & (total != 1)).count() == 0
        assert dummies.where(F.col("_c0").isNull() & (total != 0)).count() == 0
    means = model_df.agg(*[F.avg(f"_c{names.index(c)}") for c in prep.NUMERIC]).collect()[0]
    assert all(abs(v) < 1e-9 for v in means)
    assert "Deck_Z" not in names or run.readable.where(F.col("Deck") == "Z").count() > 0


def test_checks_pass_and_outputs_written(spark, run, tmp_path):
    out = run.write_outputs(str(tmp_path / "run"))
    assert set(out) >= {"readable", "model", "removed", "quality_before", "quality_after", "run_summary", "stats"}
    assert spark.read.parquet(out["readable"]).count() == run.readable.count()


def test_failed_check_writes_nothing(spark, sf0001, tmp_path):
    # a made-up manifest whose only fare is missing cannot pass the completeness check
    m = spark.read.parquet(f"{sf0001}/manifest.parquet").limit(50).withColumn("Fare", F.lit(None).cast("double"))
    bad = prep.Preparation(m)
    with pytest.raises(Exception):
        bad.write_outputs(str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_party_components_match_union_find(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in jobs.travel_party_components(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/manifest.parquet").select("PassengerId", "Ticket", "Cabin").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, ticket, cabin in rows:
        find(("p", pid))
        for key in (("t", ticket) if ticket is not None else None, ("c", cabin) if cabin else None):
            if key is not None:
                parent[find(("p", pid))] = find(key)
    members = {}
    for pid, _, _ in rows:
        members.setdefault(find(("p", pid)), []).append(pid)
    expected = {pid: (min(ms), len(ms)) for ms in members.values() for pid in ms}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # a path a0 - a1 - ... - a40 needs many propagation rounds without pointer jumping
    edges = spark.createDataFrame([(f"k{i:03d}", f"k{i + 1:03d}") for i in range(40)], "a string, b string")
    labels = {r.vertex: r.root for r in graph.connected_components(edges).collect()}
    assert set(labels.values()) == {"k000"} and len(labels) == 41


def test_upsert_is_idempotent(spark, sf0001):
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    rows, _ = csv_lines.parse_manifest_lines(spark.read.parquet(f"{sf0001}/manifest_csv.parquet"))
    once = corrections.merge_latest(m, rows)
    twice = corrections.merge_latest(once, rows, base_stamp="UpdatedAt")
    assert diff_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()]) == []
    assert once.count() == once.select("PassengerId").distinct().count()


def test_upsert_latest_version_wins(spark):
    base = spark.createDataFrame(
        [(1, "old", 7, "2026-01-01 00:00:00")], "PassengerId bigint, Name string, VoyageId bigint, LoadedAt string"
    ).withColumn("LoadedAt", F.col("LoadedAt").cast("timestamp_ntz"))
    for c in prep.PASSENGER_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("bigint" if c in ("Survived", "Pclass", "SibSp", "Parch") else "double" if c in ("Age", "Fare") else "string"))
    csv = base.drop("VoyageId", "LoadedAt").withColumn("Name", F.lit("new")).withColumn(
        "received_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    ).withColumn("file_name", F.lit("a.csv")).withColumn("line_no", F.lit(2).cast("long"))
    r = corrections.merge_latest(base, csv).collect()[0]
    assert (r["Name"], r["VoyageId"], r["Source"]) == ("new", 7, "csv")


def test_each_voyage_is_prepared_as_if_alone(spark, sf0001):
    from shipshape.plans.by_voyage import VoyagePreparation

    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    sizes = [r["VoyageId"] for r in m.groupBy("VoyageId").count().orderBy(F.desc("count"), "VoyageId").collect()]
    run = VoyagePreparation(m)
    audit = {r["VoyageId"]: r for r in run.audit.collect()}
    assert audit.keys() == set(sizes)
    assert all(r["rows_removed"] + r["final_rows"] == r["distinct_rows"] for r in audit.values())
    for voyage in (sizes[0], sizes[len(sizes) // 2]):
        alone = prep.Preparation(m.where(F.col("VoyageId") == voyage))
        summary, own = alone.run_summary().first(), audit[voyage]
        for ours, theirs in (
            ("input_rows", "input_rows"), ("distinct_rows", "rows_after_duplicate_removal"), ("age_values_imputed",) * 2,
            ("embarked_values_imputed",) * 2, ("embarked_mode",) * 2, ("rows_removed", "extreme_outlier_rows_removed"),
            ("final_rows",) * 2, ("missing_cells", "missing_values_after_total"),
        ):
            assert own[ours] == summary[theirs], ours
        for name in ("age_lower", "age_upper", "fare_lower", "fare_upper", "survival_rate_before", "survival_rate_after"):
            assert (own[name] is None) == (summary[name] is None) and (own[name] is None or abs(own[name] - summary[name]) <= 5.1e-5)
        checks = {r["check"]: r["violations"] for r in alone.checks().collect()}
        assert checks == {"complete": own["missing_cells"], "unique_id": own["repeated_ids"]}
        with case_sensitive(spark):
            model = run.model.where(F.col("VoyageId") == voyage).select(*alone.model.columns)
        assert diff_rows(model.collect(), alone.model.collect()) == []
    run.release()


def test_a_voyage_that_fails_its_checks_stops_no_other(spark, sf0001, scratch):
    from shipshape.plans.by_voyage import VoyagePreparation

    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    voyage = m.groupBy("VoyageId").count().orderBy(F.desc("count"), "VoyageId").first()["VoyageId"]
    # made up: the largest voyage has lost a column
    run = VoyagePreparation(m.withColumn("SibSp", F.when(F.col("VoyageId") != voyage, F.col("SibSp"))))
    written = run.write(scratch)
    audit = {r["VoyageId"]: r["missing_cells"] + r["repeated_ids"] for r in run.audit.collect()}
    with case_sensitive(spark):
        left = spark.read.parquet(written["model"]).select("VoyageId").distinct().collect()
    assert audit[voyage] > 0 and {r[0] for r in left} == {v for v, violations in audit.items() if not violations} != set()
    run.release()


def test_imputation_of_many_rows_equals_that_of_few(spark, run):
    few, many = (prep.fit_imputation(run.base, bound) for bound in (run.input_rows, None))
    assert few[1:] == many[1:]
    assert diff_rows(few[0].collect(), many[0].collect()) == []


@pytest.mark.parametrize("few", [0, 200_000])
def test_exact_quantiles_equal_percentile(spark, sf001, monkeypatch, few):
    from shipshape.operators import stats

    monkeypatch.setattr(stats, "FEW_VALUES", few)
    m = with_nan_as_null(spark.read.parquet(f"{sf001}/manifest.parquet"), ["Age", "Fare"])
    m = m.withColumn("one", F.lit(3.5)).withColumn("none", F.lit(None).cast("double"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = stats.exact_quantiles(m, ["Age", "Fare", "SibSp", "one", "none"], probs)
    for c in ("Age", "Fare", "SibSp"):
        n, exact = m.agg(F.count(c), F.percentile(c, F.array(*[F.lit(p) for p in probs]))).first()
        assert got[c][0] == n
        assert all(math.isclose(a, b) for a, b in zip(got[c][1], exact))
    assert got["one"][1] == [3.5] * 7
    assert got["none"] == (0, [None] * 7)
    ten = spark.range(1, 11).withColumn("x", F.col("id").cast("double"))
    assert stats.exact_quantiles(ten, ["x"], [k / 10 for k in range(1, 10)], discrete=True)["x"] == (10, [float(k) for k in range(1, 10)])


def test_csv_line_accounting(spark, sf001):
    report = jobs.csv_line_errors(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/manifest_csv.parquet")
    headers = (
        lines.where((F.col("line_no") == 1) & ~F.col("line").rlike(r"^\s*$") & ~F.col("line").startswith("#"))
        .groupBy("file_name", "received_at")
        .agg(F.count(F.lit(1)).alias("header_lines"))
    )
    joined = report.join(headers, ["file_name", "received_at"], "left").fillna(0, ["header_lines"])
    assert joined.where(F.col("lines") != F.col("header_lines") + F.col("skipped") + F.col("data_lines")).count() == 0
    rows, bad = csv_lines.parse_manifest_lines(lines)
    parsed = rows.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("n"))
    check = report.join(parsed, ["file_name", "received_at"], "left").fillna(0, ["n"])
    assert check.where(F.col("parsed") != F.col("n")).count() == 0
    assert report.agg(F.sum("quarantined")).collect()[0][0] == bad.count()


def test_shared_model_counts_equal_the_direct_reports(run):
    from shipshape.operators import checks, profile

    direct = sorted(map(tuple, profile.missing_report(run.model).collect()))
    shared = sorted(map(tuple, run.model_missing_report().collect()))
    assert direct == shared
    assert [tuple(r) for r in checks.output_checks(run.model, "PassengerId").collect()] == [
        (r[0], r[1], r[2]) for r in run.checked()
    ]
