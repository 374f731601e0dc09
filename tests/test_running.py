"""Running totals over a global order against a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shipshape.operators.running import running_totals
from shipshape.operators.stats import grouped_quantiles


def test_running_totals_equal_a_loop(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, *range(50)]), rng.randint(0, 9)) for k in range(3_000)]
    df = spark.createDataFrame(rows, "id long, x long, n long").repartition(7)
    found = running_totals(df, [F.desc_nulls_last("x"), F.col("id")], {"place": F.lit(1), "upto": F.col("n"), "xs": F.col("x")})
    assert found.columns == ["id", "x", "n", "place", "upto", "xs"]
    by_id = {r["id"]: (r["place"], r["upto"], r["xs"]) for r in found.collect()}
    upto = xs = 0
    for place, (k, x, n) in enumerate(sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1):
        upto, xs = upto + n, xs + (x or 0)
        assert by_id[k] == (place, upto, xs)


def test_running_totals_of_no_rows(spark):
    df = spark.createDataFrame([], "id long, x long")
    assert running_totals(df, [F.col("x")], {"place": F.lit(1)}).collect() == []


def test_grouped_quantiles_equal_percentile(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 3), rng.choice([None, float("nan"), rng.random(), 1.0, -3.0]), rng.choice([None, *range(40)]))
        for _ in range(4_000)
    ] + [("empty", 0, None, 1), ("empty", 0, float("nan"), None), ("one", 0, 2.5, None)]
    df = spark.createDataFrame(rows, "k string, g long, x double, y long").repartition(5)
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    few, many = (
        {(r["k"], r["g"]): (r["x"], r["y"]) for r in grouped_quantiles(df, ["k", "g"], ["x", "y"], probs, bound).collect()}
        for bound in (len(rows), None)
    )
    assert few.keys() == many.keys() and few["empty", 0] == ([None] * 5, [1.0] * 5)
    for key, columns in few.items():
        for own, other in zip(columns, many[key], strict=True):
            assert own == pytest.approx(other)
