"""The training table of departures against fits made one voyage at a time."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

from compare import diff_rows
from shipshape import jobs
from shipshape.plans import departures

FEATURED = "PassengerId long, departure int, Sex string, Pclass long, Title string, Age double, Embarked string"


def _filled(rows: list[dict]) -> dict[int, tuple]:
    """(Age, Embarked) per passenger, each departure fitted from scratch on the rows of earlier ones."""
    out = {}
    for now in {r["departure"] for r in rows}:
        earlier = [r for r in rows if r["departure"] < now]
        groups = defaultdict(list)
        for r in earlier:
            if r["Age"] is not None and r["Sex"] is not None and r["Pclass"] is not None:
                groups[r["Sex"], r["Pclass"], r["Title"]].append(r["Age"])
        medians = {k: median(v) for k, v in groups.items()}

        def grouped(r, medians=medians):
            return r["Age"] if r["Age"] is not None else medians.get((r["Sex"], r["Pclass"], r["Title"]))

        known = [a for a in map(grouped, earlier) if a is not None]
        ports = Counter(r["Embarked"] for r in earlier if r["Embarked"] is not None)
        port = min(ports, key=lambda p: (-ports[p], p)) if ports else None
        for r in rows:
            if r["departure"] == now:
                age = grouped(r)
                age = age if age is not None or not known else median(known)
                out[r["PassengerId"]] = age, r["Embarked"] if r["Embarked"] is not None else port
    return out


def test_training_table_of_the_manifest(spark, sf0001):
    got = {r.PassengerId: r for r in jobs.departure_training_table(spark, sf0001).collect()}
    departed = {r.VoyageId: r.DepartedAt for r in spark.read.parquet(f"{sf0001}/voyages.parquet").collect()}
    versions = defaultdict(list)
    for r in jobs.passenger_history(spark, sf0001).collect():
        versions[r.PassengerId].append(r)
    trips = {
        r.PassengerId: r.VoyageId
        for r in spark.read.parquet(f"{sf0001}/manifest.parquet").collect()
        if r.VoyageId in departed and r.LoadedAt <= departed[r.VoyageId]
    }
    times = {t: i for i, t in enumerate(sorted(set(departed.values())))}
    rows, tickets = [], Counter()
    for passenger, voyage in trips.items():
        at = departed[voyage]
        (valid,) = [v for v in versions[passenger] if v.valid_from <= at and (v.valid_to is None or at < v.valid_to)]
        (last,) = [v for v in versions[passenger] if v.valid_to is None]
        age = None if valid.Age is None or math.isnan(valid.Age) else valid.Age
        rows.append({**valid.asDict(), "Age": age, "Survived": last.Survived, "Title": got[passenger].Title, "departure": times[at]})
        tickets[valid.Ticket, voyage] += 1
    assert got.keys() == trips.keys()
    filled = _filled(rows)
    expected = [(r["PassengerId"], r["Survived"], r["Fare"], tickets[r["Ticket"], trips[r["PassengerId"]]], *filled[r["PassengerId"]]) for r in rows]
    found = [(r.PassengerId, r.Survived, r.Fare, r.TicketGroupSize, r.Age, r.Embarked) for r in got.values()]
    assert diff_rows(found, expected) == []


def test_later_voyages_and_missing_fits(spark):
    rows = [
        (1, 1, "male", 3, "Mr", None, None),  # nothing is known before the first departure
        (2, 1, "male", 3, "Mr", 20.0, "S"),
        (3, 2, "male", 3, "Mr", None, None),
        (4, 2, None, 3, "Mr", None, "C"),  # no group: takes the overall median
        (5, 2, "female", 1, "Mrs", 60.0, "C"),
        (6, 4, "female", 1, "Mrs", None, None),  # S and C: C is as frequent as any
        (7, 4, None, None, "Mr", None, "Q"),
    ]
    df = spark.createDataFrame(rows, FEATURED)
    names = df.columns
    groups, overall = departures.fitted_before(df, 4)
    medians = {(r.departure, r.Sex): r.group_median for r in groups.collect()}
    assert medians == {(2, "male"): 20.0, (3, "male"): 20.0, (4, "male"): 20.0, (3, "female"): 60.0, (4, "female"): 60.0}
    expected = _filled([dict(zip(names, r)) for r in rows])
    fits = {r.departure: (r.fallback_age, r.port) for r in overall.collect()}
    assert fits[2] == (20.0, "S") == expected[4][:1] + ("S",)
    assert fits[4] == (expected[7][0], expected[6][1]) == (20.0, "C")
    groups, overall = departures.fitted_before(df.limit(0), 0)
    assert groups.count() == overall.count() == 0
