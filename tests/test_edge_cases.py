"""Hand-worked cases for the cleaning rules, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shipshape.functions.text import deck, title, title_token
from shipshape.operators import checks, diagnostics, duplicates, encode, outliers, profile, stats
from shipshape.plans import manifest as prep
from shipshape.sources import csv_lines


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "k bigint, x double")
    row = {r["column"]: r for r in profile.quality_report(df, order_by=["k"]).collect()}["x"]
    assert (row["missing_count"], row["missing_percent"], row["unique_values"]) == (2, 66.67, 1)


def test_all_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k bigint, x string")
    row = {r["column"]: r for r in profile.quality_report(df, order_by=["k"]).collect()}["x"]
    assert (row["missing_percent"], row["unique_values"], row["example_value"]) == (100.0, 0, "")


def test_example_value_follows_order(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a")], "k bigint, x string")
    row = {r["column"]: r for r in profile.quality_report(df, order_by=["k"]).collect()}["x"]
    assert row["example_value"] == "b"


def test_examples_come_from_the_first_rows_or_from_later_ones(spark):
    late = profile.FIRST_ROWS + 50
    df = spark.range(2 * late).select((-F.col("id")).alias("k"), F.when(F.col("id") < late, F.concat(F.lit("v"), "id")).alias("x"), F.lit(None).cast("string").alias("y"))
    rows = {r["column"]: r for r in profile.quality_report(df, order_by=["k"]).collect()}
    assert [rows[c]["example_value"] for c in ("k", "x", "y")] == [str(1 - 2 * late), f"v{late - 1}", ""]
    assert [rows[c]["non_null_count"] for c in ("k", "x", "y")] == [2 * late, late, 0]


def test_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None)], "a bigint, b string")
    s = duplicates.duplicate_summary(df).collect()[0]
    assert (s["rows"], s["distinct_rows"], s["duplicate_rows"], s["duplicate_groups"]) == (3, 2, 1, 1)
    assert duplicates.distinct_rows(df).count() == 2


def test_duplicate_summary_empty(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    assert tuple(duplicates.duplicate_summary(df).collect()[0]) == (0, 0, 0, 0)


def test_titles(spark):
    names = ["A, Mlle. B", "A, Mme. B", "A, Dr. B", "A, mr. B", "no comma", None, "A,  Master . B", "A, B, Mr. C", "A,. B"]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    got = [tuple(r) for r in df.select(title_token("Name"), title("Name")).collect()]
    assert got == [
        ("Mlle", "Miss"), ("Mme", "Mrs"), ("Dr", "Rare"), ("mr", "Rare"), (None, "Rare"),
        (None, "Rare"), ("Master", "Master"), ("B, Mr", "Rare"), (None, "Rare"),
    ]


def test_deck_and_cabin_flag(spark):
    df = spark.createDataFrame([("C23 C25",), ("",), (None,)], "Cabin string")
    got = [tuple(r) for r in df.select(deck("Cabin"), F.col("Cabin").isNotNull().cast("long")).collect()]
    assert got == [("C", 1), ("Unknown", 1), ("Unknown", 0)]


def _rows(spark, data):
    """Passenger rows from (id, Sex, Pclass, Name, Age, Ticket, Fare, Embarked) tuples; other columns fixed."""
    full = [
        (pid, 1, pclass, name, sex, age, 0, 0, ticket, fare, None, emb, 1, None)
        for pid, sex, pclass, name, age, ticket, fare, emb in data
    ]
    return spark.createDataFrame(
        full,
        "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, SibSp bigint, "
        "Parch bigint, Ticket string, Fare double, Cabin string, Embarked string, VoyageId bigint, LoadedAt timestamp_ntz",
    )


def test_null_ticket_belongs_to_no_group(spark):
    m = _rows(spark, [(1, "m", 1, "A, Mr. B", 1.0, "a", 1.0, "S"), (2, "m", 1, "A, Mr. C", 1.0, "a", 1.0, "S"),
                      (3, "m", 1, "A, Mr. D", 1.0, None, 1.0, "S"), (4, "m", 1, "A, Mr. E", 1.0, None, 1.0, "S")])
    got = dict(prep.featured_base(m).select("PassengerId", "TicketGroupSize").collect())
    assert got == {1: 2, 2: 2, 3: None, 4: None}


def test_skewed_ticket_join_equals_plain_join(spark):
    data = [(i, "m", 1, "A, Mr. B", 1.0, "HOT" if i % 3 else f"t{i % 7}", 2.0, "S") for i in range(60)]
    m = _rows(spark, data)
    plain = {tuple(r) for r in prep.featured_base(m).collect()}
    split = {tuple(r) for r in prep.featured_base(m, hot_rows=5).collect()}
    assert plain == split


def test_fallback_median_after_group_fill(spark):
    # group a: 10, NULL, NULL; group b: 20, 40; group c: NULL -> c gets 10, the median of 10,10,10,20,40
    m = _rows(spark, [
        (1, "a", 1, "X, Mr. Y", 10.0, "t1", 1.0, "S"), (2, "a", 1, "X, Mr. Y", None, "t2", 1.0, "S"),
        (3, "a", 1, "X, Mr. Y", None, "t3", 1.0, "S"), (4, "b", 1, "X, Mr. Y", 20.0, "t4", 1.0, "S"),
        (5, "b", 1, "X, Mr. Y", 40.0, "t5", 1.0, "S"), (6, "c", 1, "X, Mr. Y", None, "t6", 1.0, "S"),
    ])
    run = prep.Preparation(m)
    got = {r["PassengerId"]: (r["Age"], r["age_source"]) for r in run.imputed_with_source().collect()}
    assert got[2] == (10.0, "group") and got[6] == (10.0, "fallback")
    assert run.imputation[1] == 10.0


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("S",), ("C",), ("S",), ("C",), (None,)], "Embarked string")
    got = stats.column_modes(df, ["Embarked"]).collect()[0]
    assert (got["mode"], got["mode_count"], got["non_null_count"]) == ("C", 2, 4)


def test_mode_of_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    got = stats.column_modes(df, ["x"]).collect()[0]
    assert (got["mode"], got["mode_count"], got["non_null_count"]) == (None, 0, 0)


def _values(spark, xs):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "x double")


def test_quartiles_and_null_never_flagged(spark):
    df = _values(spark, [1, 2, 3, 10, None])
    fences = outliers.fit_fences(df, ["x"], (1.5, 3.0))
    f15, f30 = fences[("x", 1.5)], fences[("x", 3.0)]
    assert (f15.q1, f15.q3) == (1.75, 4.75)
    kept15, removed15 = outliers.split_outliers(df, [f15])
    kept30, removed30 = outliers.split_outliers(df, [f30])
    assert [r.x for r in removed15.collect()] == [10.0]
    assert removed30.count() == 0 and kept30.count() == 5
    assert kept15.count() + removed15.count() == 5


def test_value_on_the_fence_is_kept(spark):
    df = _values(spark, [1, 2, 3, 4, 10])
    f = outliers.fit_fences(df, ["x"], (3.0,))[("x", 3.0)]
    assert f.upper == 10.0
    assert outliers.split_outliers(df, [f])[1].count() == 0


def test_zero_iqr_removes_the_odd_value(spark):
    df = _values(spark, [5, 5, 5, 5, 6])
    f = outliers.fit_fences(df, ["x"], (3.0,))[("x", 3.0)]
    assert [r.x for r in outliers.split_outliers(df, [f])[1].collect()] == [6.0]


def test_population_scale_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    sc = encode.fit_scaler(df, ["a", "b"])
    assert math.isclose(sc["a"].scale, 0.816496580927726) and sc["b"].scale == 1.0
    got = [r.a for r in df.select(encode.standardized("a", sc["a"])).collect()]
    assert all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(sorted(got), [-1.224744871391589, 0.0, 1.224744871391589]))
    assert {r.b for r in df.select(encode.standardized("b", sc["b"])).collect()} == {0.0}


def test_levels_sorted_as_text_and_missing_gives_zeros(spark):
    df = spark.createDataFrame([("2",), ("10",), (None,)], "x string")
    levels = encode.fit_levels(df, ["x"])
    assert levels == {"x": ["10", "2"]}
    got = [tuple(r) for r in df.select("x", *encode.one_hot_columns(levels)).collect()]
    assert got == [("2", 0, 1), ("10", 1, 0), (None, 0, 0)]


def test_report_rounding_is_half_even_on_the_scaled_value(spark):
    from shipshape.functions.columns import round_half_even

    assert spark.range(1).select(round_half_even(F.lit(0.125), 2)).collect()[0][0] == 0.12


def test_whiskers(spark):
    df = _values(spark, [1, 2, 3, 10])
    r = diagnostics.boxplot_stats(df, ["x"], "s").collect()[0]
    assert (r["whisker_low"], r["whisker_high"], r["fliers"]) == (1.0, 4.75, 1)
    assert [x.value for x in diagnostics.boxplot_fliers(df.withColumn("id", F.lit(1)), ["x"], "s", "id").collect()] == [10.0]


def test_closed_last_bin(spark):
    df = _values(spark, [0, 5, 10])
    hist, _ = diagnostics.histogram(df, ["x"], "s", bins=2)
    assert [r.passengers for r in hist.orderBy("bin").collect()] == [1, 2]


def test_constant_column_bins_are_widened(spark):
    hist, ranges = diagnostics.histogram(_values(spark, [3, 3]), ["x"], "s", bins=25)
    assert ranges["x"] == (2.5, 3.5) and hist.where("passengers > 0").count() == 1


def test_absent_class_counts_zero(spark):
    df = spark.createDataFrame([(1,), (1,)], "Survived bigint")
    got = {r.Survived: r.passengers for r in diagnostics.label_balance(df, "Survived", "s").collect()}
    assert got == {0: 0, 1: 2}


def test_checks_fail_on_null_cell_and_repeated_id(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0)], "PassengerId bigint, Fare double")
    got = {r["check"]: (r["violations"], r["passed"]) for r in checks.output_checks(df, "PassengerId").collect()}
    assert got == {"complete": (1, False), "unique_id": (1, False)}
    with pytest.raises(checks.CheckFailed):
        checks.require_passed(checks.output_checks(df, "PassengerId"))


def test_csv_doubled_quotes_and_missing_token(spark):
    # made-up delivery for the test
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
            ("f.csv", 2, '1,0,3,"Doe, Miss. Jo ""Joey""",female,NA,0,0,T1,7.25,,S'),
        ],
        "file_name string, line_no bigint, line string",
    ).withColumn("received_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    rows, bad = csv_lines.parse_manifest_lines(lines)
    r = rows.collect()[0]
    assert (r["Name"], r["Age"], r["Cabin"], bad.count()) == ('Doe, Miss. Jo "Joey"', None, None, 0)


def test_missing_report_ranks_by_count_then_position(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, 2)], "a bigint, b bigint, c bigint")
    got = [tuple(r) for r in profile.missing_report(df).orderBy("rank").collect()]
    assert got == [("b", 2, 100.0, 1), ("a", 1, 50.0, 2), ("c", 0, 0.0, 3)]
    assert [r.column for r in profile.missing_columns(df).orderBy("rank").collect()] == ["b", "a"]


def test_csv_file_round_trip(spark, tmp_path):
    from shipshape.sources import csv_files, sinks
    from shipshape.sources.tables import PASSENGER_SCHEMA

    # made-up passenger rows for the test, with quotes, commas, spaces, an empty cabin and missing values
    rows = [
        (1, 0, 3, 'Doe, Miss. Jo "Joey"', "female ", 22.5, 1, 0, "A/5 21171", 7.25, "", "S"),
        (2, 1, 1, "Roe, Mr. Al", None, None, 0, 0, "PC 17599", 71.2833, "C85", None),
    ]
    df = spark.createDataFrame(rows, PASSENGER_SCHEMA)
    path = sinks.write_csv(df, str(tmp_path / "out"))
    back, rejected = csv_files.read_csv_rows(spark, path)
    # an empty field reads back as missing, like any other missing-value token
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected) and rejected.count() == 0


def test_csv_file_tokens_and_rejects(spark, tmp_path):
    from shipshape.sources import csv_files

    # made-up file for the test: reordered columns, missing-value tokens and a non-number age
    (tmp_path / "f.csv").write_text(
        "Name,PassengerId,Survived,Pclass,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
        '"Doe, Mr. A",1,0,3,male,NA,0,0,T1,N/A,,S\n'
        '"Roe, Mr. B",2,0,3,male,abt 30,0,0,T2,8.05,,S\n'
    )
    rows, rejected = csv_files.read_csv_rows(spark, str(tmp_path / "f.csv"))
    got = rows.collect()
    assert [(r.PassengerId, r.Name, r.Age, r.Fare, r.Cabin) for r in got] == [(1, "Doe, Mr. A", None, None, None)]
    assert [r.failed_columns for r in rejected.collect()] == [["Age"]]


def test_missing_report_from_quality_equals_direct(spark, sf0001):
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    cols = prep.PASSENGER_COLUMNS
    direct = profile.missing_report(m.select(*cols))
    derived = profile.missing_from_quality(profile.quality_report(m, order_by=["LoadedAt", "PassengerId"]), cols)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, derived.collect()))


def test_group_sizes_of_distinct_rows_with_hot_and_missing_keys(spark):
    rows = [(1, "a")] * 9 + [(n, "a") for n in range(2, 8)] + [(1, "b"), (1, "b"), (2, "b"), (1, None), (1, None), (2, None)]
    df = spark.createDataFrame(rows, "id long, ticket string")
    expected = sorted([(n, "a", 7) for n in range(1, 8)] + [(1, "b", 2), (2, "b", 2), (1, None, None), (2, None, None)], key=str)
    for hot_rows, row_bound in ((5, None), (1_000, None), (1_000, len(rows))):
        found = duplicates.distinct_with_group_sizes(df, ["ticket"], "n", hot_rows, row_bound)
        assert sorted(map(tuple, found.collect()), key=str) == expected
