"""Double bookings against a comparison of all pairs."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from shipshape import jobs
from shipshape.plans import bookings


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(rows: list[tuple]) -> set[tuple]:
    best = {}
    clean = [(p, v, " ".join((n or "").lower().split()), None if a is None or math.isnan(a) else a) for p, v, n, a in rows]
    for (p, v, n, a), (q, w, m, b) in itertools.permutations(clean, 2):
        if p is None or q is None or v is None or p >= q or v != w or not n or not m or not (a is None or b is None or a == b):
            continue
        if n == m or _one_edit(n, m):
            best[p, q, v] = min(best.get((p, q, v), 1), int(n != m))
    return {(*k, e) for k, e in best.items()}


def test_double_bookings_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice([1, 1, 1, 2, None]), "".join(rng.choice("abé\U0001f6a2 ") for _ in range(rng.randint(0, 5))), rng.choice([None, float("nan"), 4.0, 5.0]))
        for i in range(150)
    ]
    # repeated rows and ids, odd white space, long names that differ at their ends
    rows += rows[:5] + [(3, 1, "ab", 4.0), (None, 1, "ab", 4.0), (900, 1, None, 4.0), (901, 9, "Ann \t Lee ", 0.0), (902, 9, "ann lee", -0.0)]
    rows += [(903, 9, "x" * 400, 1.0), (904, 9, "x" * 399 + "y", 1.0), (905, 9, "z" + "x" * 399 + "y", None)]
    found = bookings.double_bookings(spark.createDataFrame(rows, "PassengerId long, VoyageId long, Name string, Age double")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _expected(rows)
    assert {(901, 902, 9, 0), (903, 904, 9, 1), (904, 905, 9, 1)} <= {tuple(r) for r in found}


def test_close_names_equal_all_pairs_however_many_share_two_thirds(spark):
    rng = random.Random(5)
    names = sorted({"".join(rng.choice("abé\U0001f6a2") for _ in range(rng.randint(1, 6))) for _ in range(300)})
    expected = {(1, a, b) for a, b in itertools.permutations(names, 2) if _one_edit(a, b)}
    table = spark.createDataFrame([(1, n) for n in names], "g long, name string")
    for few in (0, 8, 1000):
        found = [tuple(r) for r in bookings.close_names(table, "g", "name", few).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_names_are_looked_up_by_few_keys(spark):
    assert len(spark.range(1).select(bookings._two_thirds(F.lit("x" * 400))).first()[0]) <= 6


def test_double_bookings_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "PassengerId long, VoyageId long, Name string, Age double")
    assert bookings.double_bookings(empty).count() == 0


def test_double_bookings_of_the_manifest(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/manifest.parquet").select("PassengerId", "VoyageId", "Name", "Age").distinct().collect()]
    by_voyage = {}
    for r in rows:
        by_voyage.setdefault(r[1], []).append(r)
    expected = set().union(*(_expected(of_voyage) for of_voyage in by_voyage.values()))
    assert {tuple(r) for r in jobs.double_booked_passengers(spark, sf0001).collect()} == expected
