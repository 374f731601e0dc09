"""Every job with an SQL statement returns what DuckDB computes from the same statement."""

from __future__ import annotations

import duckdb
import pytest

from compare import diff_rows
from shipshape import jobs
from shipshape.jobs_sql import STATEMENTS

TABLES = ["manifest", "manifest_csv", "voyages", "ports"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = _duck(folder).execute(STATEMENTS[name])
    expected = cur.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    assert diff_rows(got, expected) == []
