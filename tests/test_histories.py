"""Versions of passengers, changes between tables, and fares of travel parties."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from shipshape import jobs
from shipshape.plans import corrections
from shipshape.sources.tables import PASSENGER_COLUMNS, PASSENGER_SCHEMA

NAN = float("nan")


def _passenger(number: int, fare: float | None) -> tuple:
    return (number, 1, 3, "Doe, Mr. Jan", "male", 30.0, 0, 0, "A1", fare, None, "S")


def test_versions_of_one_passenger(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 8)]
    manifest = spark.createDataFrame([(*_passenger(1, 5.0), 7, day[0])] * 2, PASSENGER_SCHEMA + ", VoyageId bigint, LoadedAt timestamp_ntz")
    fares = [(day[0], "a", 2, 6.0), (day[1], "a", 2, 6.0), (day[2], "a", 2, NAN), (day[3], "a", 2, NAN), (day[4], "a", 2, None), (day[5], "a", 3, 6.0), (day[5], "a", 2, 8.0)]
    csv = spark.createDataFrame(
        [(*_passenger(1, fare), file, line, at) for at, file, line, fare in fares],
        PASSENGER_SCHEMA + ", file_name string, line_no bigint, received_at timestamp_ntz",
    )
    rows = corrections.version_history(manifest, csv).orderBy("version").collect()
    assert [(r.version, str(r.Fare), r.valid_from, r.valid_to) for r in rows] == [
        (1, "6.0", day[0], day[2]),
        (2, "nan", day[2], day[4]),
        (3, "None", day[4], day[5]),
        (4, "6.0", day[5], None),
    ]


def test_last_versions_are_the_merged_manifest(spark, sf0001):
    history = jobs.passenger_history(spark, sf0001)
    last = history.where("valid_to is null").select(*PASSENGER_COLUMNS)
    merged = jobs.upsert_csv_corrections(spark, sf0001).select(*PASSENGER_COLUMNS)
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0


def test_changes_between_tables(spark):
    schema = "PassengerId bigint, Sex string, Fare double"
    before = spark.createDataFrame([(1, "male", 1.0), (2, None, None), (3, "male", 2.0), (4, "male", 0.0)], schema)
    after = spark.createDataFrame([(1, "male", 1.0 + 1e-12), (2, None, 3.0), (4, "Male", 1.0), (5, None, None)], schema)
    found = {r[0]: (r[1], r[2]) for r in corrections.row_changes(before, after).collect()}
    assert found == {2: ("changed", ["Fare"]), 3: ("removed", []), 4: ("changed", ["Sex", "Fare"]), 5: ("added", [])}


def test_corrections_account_for_all_rows(spark, sf0001):
    kinds = dict(jobs.correction_impact(spark, sf0001).groupBy("change").count().collect())
    before = jobs.readable_table(spark, sf0001).count()
    assert kinds["added"] > 0
    assert before + kinds["added"] - kinds.get("removed", 0) >= before * 0.9


def test_party_fares(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/manifest.parquet").distinct().collect()
    party = {r.PassengerId: r.party_id for r in jobs.travel_party_components(spark, sf0001).collect()}
    fares, people = defaultdict(dict), defaultdict(int)
    for r in rows:
        ticket, own = r.Ticket or r.PassengerId, fares[party[r.PassengerId]]
        people[party[r.PassengerId]] += 1
        own[ticket] = max((f for f in (own.get(ticket), r.Fare) if f is not None and f == f), default=None)
    for r in jobs.party_fare_per_person(spark, sf0001).collect():
        known = [f for f in fares[r.party_id].values() if f is not None]
        assert (r.party_id, r.party_size, r.party_tickets) == (party[r.PassengerId], people[r.party_id], len(fares[r.party_id]))
        assert (r.party_fare is None) == (not known)
        assert not known or abs(r.party_fare_per_person - sum(known) / people[r.party_id]) < 1e-6
