"""Inputs that once lost rows or changed results: empty first fields, clock changes, very many levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipshape.operators import encode
from shipshape.plans import voyages
from shipshape.sources import csv_lines


def test_empty_first_field_keeps_the_second(spark):
    line = spark.createDataFrame([(',7,"a, ""b""",',)], "line string")
    assert line.select(csv_lines.split_fields(F.col("line"))).first()[0] == [None, "7", 'a, "b"', None]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_hours_late_do_not_follow_the_clock_change(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    rows = session.sql("SELECT 1L PassengerId, 1L VoyageId, timestamp_ntz'2026-03-29 03:45:00' LoadedAt")
    sailed = session.sql("SELECT 1L VoyageId, timestamp_ntz'2026-03-29 01:30:00' DepartedAt")
    assert voyages.late_rows(rows, sailed).first()["hours_late"] == pytest.approx(2.25)


def test_every_level_is_encoded(spark):
    levels = encode.fit_levels(spark.range(1_500).select(F.col("id").cast("string").alias("c")), ["c"])
    assert len(levels["c"]) == 1_500
