"""Headed CSV files with different column orders, and what becomes of odd values and files."""

from __future__ import annotations

import math
import random

from shipshape.sources import csv_files
from shipshape.sources.csv_lines import NULL_TOKENS
from shipshape.sources.tables import PASSENGER_COLUMNS, PASSENGER_SCHEMA

ODD_TEXTS = [
    'Doe, Mr. "Jo"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "\r", " spaces ", "\ttab", "漢字 é 🚢", "#no comment", '"', ",", "'", "nan ",
    "\ufeffmark", " ", "\x1c", "\x00zero", "a\x00b", "", "NA", "null",
]


def _rows(n: int) -> list[tuple]:
    """Made-up passengers with every kind of text and number that files can garble."""
    rng = random.Random(5)
    ages = [None, math.nan, 0.1 + 0.2, 1e-9, 1.7976931348623157e308, -0.0, math.inf, 29.0, 5e-324]

    def text() -> str | None:
        return rng.choice([*ODD_TEXTS, None, f"text {rng.random()}"])

    return [
        (rng.choice([1, 2**62, -5]), 0, 3, text(), text(), rng.choice(ages), 0, None, text(), rng.choice(ages), text(), text(), k % 5)
        for k in range(n)
    ]


def test_files_in_two_column_orders_come_back_exactly(spark, tmp_path):
    rows = _rows(600) + _rows(3)
    df = spark.createDataFrame(rows, PASSENGER_SCHEMA + ", voyage long")
    for odd, columns in enumerate((PASSENGER_COLUMNS, PASSENGER_COLUMNS[::-1])):
        csv_files.write_csv_by_group(df.where(f"voyage % 2 = {odd}"), str(tmp_path / "files"), "voyage", columns)
    back, rejected = csv_files.read_csv_rows(spark, str(tmp_path / "files"), multi_line=True)

    def as_read(v):
        return None if v in NULL_TOKENS or v != v else v

    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(map(as_read, r))) for r in rows)
    assert rejected.count() == 0


def test_files_of_different_make(spark, tmp_path):
    names = ",".join(PASSENGER_COLUMNS)
    made_up = {
        "plain.csv": f"{names}\n1,0,3,A,male,30,0,0,T,8.05,,S\n2,0,3,B,male,30,0,0,T\n3,0,3,C,male,30,0,0,T,8.05,,S,more,x\n",
        "returns.csv": f"\ufeff{names}\r\n4,0,3,D,male,30,0,0,T,8.05,,S\r\n",
        "wider.csv": f"extra,{names}\nx,5,0,3,E,male,old,0,0,T,8.05,,S\nx,6,0,3,F,male,30,0,0,T,8.05,,S\n",
        "headless.csv": "7,0,3,G,male,30,0,0,T,8.05,,S\n8,0,3,H,male,30,0,0,T,8.05,,S\n",
        "empty.csv": "",
    }
    for name, text in made_up.items():
        (tmp_path / name).write_bytes(text.encode())
    rows, rejected = csv_files.read_csv_rows(spark, str(tmp_path))
    found = {r["PassengerId"]: (r["Name"], r["Age"], r["Embarked"]) for r in rows.collect()}
    assert {k: found[k] for k in (1, 4, 6)} == {1: ("A", 30.0, "S"), 4: ("D", 30.0, "S"), 6: ("F", 30.0, "S")}
    reasons = sorted((r["reason"][:16], r["failed_columns"]) for r in rejected.collect())
    assert ("not a number", ["Age"]) in reasons and ("number of fields", []) in reasons and ("header without on", []) not in reasons
    assert 3 not in found and 8 not in found


def test_cells_are_converted_once_each(spark, tmp_path):
    csv_files.write_csv_by_group(spark.createDataFrame(_rows(20), PASSENGER_SCHEMA + ", voyage long"), str(tmp_path / "files"), "voyage", PASSENGER_COLUMNS)
    rows, _ = csv_files.read_csv_rows(spark, str(tmp_path / "files"), multi_line=True)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    numbers = sum(kind in ("bigint", "double") for kind in PASSENGER_SCHEMA.replace(",", "").split())
    assert plan.count("RLIKE") == numbers
