"""Deliveries loaded from a stream, however their lines are spread over batches, against a plain loop."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shipshape.sources import csv_lines
from shipshape.streaming import common, deliveries


def _expected(lines: list[dict], notes: list[dict], parsed: set) -> dict:
    numbers, counts, found = defaultdict(set), {}, {}
    for r in lines:
        numbers[r["file_name"], r["received_at"]].add(r["line_no"])
    for n in sorted(notes, key=lambda n: n["delivery_id"]):
        key = n["file_name"], n["received_at"]
        counts[key] = counts.get(key) if n["line_count"] is None else n["line_count"]
    for key in numbers.keys() | counts.keys():
        own, count = numbers[key], counts.get(key)
        status = (
            "missing" if not own else "unannounced" if count is None else "loaded" if own == set(range(1, count + 1)) else "incomplete"
        )
        loaded = sum((*key, n) in parsed for n in own) if status == "loaded" else 0
        found[key] = (count, len(own), status, loaded)
    return found


@pytest.mark.parametrize("files", [1, 7])
def test_only_whole_deliveries_are_loaded(spark, sf001, tmp_path, files):
    table = pq.read_table(f"{sf001}/manifest_csv.parquet")
    lines = sorted(table.to_pylist(), key=lambda r: r["received_at"])
    notes = spark.read.parquet(f"{sf001}/csv_deliveries.parquet")
    # made up: some notes announce a line too many or too few, or don't count the lines
    wrong = F.when(F.col("delivery_id") % 5 == 1, F.col("line_count") + 1).when(F.col("delivery_id") % 5 == 2, F.col("line_count") - 1)
    notes = notes.withColumn("line_count", F.when(F.col("delivery_id") % 5 != 3, F.coalesce(wrong, "line_count")))
    rows, bad = csv_lines.parse_manifest_lines(spark.read.parquet(f"{sf001}/manifest_csv.parquet"))
    parsed = {(r["file_name"], r["received_at"], r["line_no"]) for r in rows.collect()}
    broken = {(r["file_name"], r["received_at"], r["line_no"]) for r in bad.collect()}

    # in order of their deliveries, cut anywhere; the stream stops and starts again halfway
    (tmp_path / "source").mkdir()
    rng = random.Random(files)
    cuts = [0, *sorted(rng.sample(range(1, len(lines)), files - 1)), len(lines)]
    stream = deliveries.DeliveryStream(str(tmp_path / "tables"), notes)
    for k, (first, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        path = tmp_path / "source" / f"part-{k}.parquet"
        pq.write_table(pa.Table.from_pylist(lines[first:end], schema=table.schema), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
        if k in (files // 2, files - 1):
            arriving = common.file_stream(spark, str(tmp_path / "source"), common.CSV_LINE_SCHEMA, max_files_per_trigger=1)
            common.run_available(stream.writer(arriving), str(tmp_path / "checkpoint"))

    loaded, quarantined, held, found = stream.ended(spark)
    expected = _expected(lines, notes.collect(), parsed)
    assert {(r["file_name"], r["received_at"]): tuple(r)[2:] for r in found.collect()} == expected
    assert {v[2] for v in expected.values()} >= {"loaded", "incomplete", "unannounced"}
    got = [(r["file_name"], r["received_at"], r["line_no"]) for r in loaded.collect()]
    whole = {key for key, v in expected.items() if v[2] == "loaded"}
    assert len(got) == len(set(got)) and set(got) == {p for p in parsed if p[:2] in whole}
    assert {(r["file_name"], r["received_at"], r["line_no"]) for r in quarantined.collect()} == {b for b in broken if b[:2] in whole}
    waiting = [(r["file_name"], r["received_at"], r["line_no"]) for r in held.collect()]
    assert len(waiting) == len(set(waiting)) == sum(v[1] for v in expected.values() if v[2] in ("incomplete", "unannounced"))
