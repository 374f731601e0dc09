"""Streaming jobs read a table as several files, stop half way and resume; the end result equals the batch job."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff_rows
from shipshape.operators import profile
from shipshape.plans import manifest as prep
from shipshape.sources import csv_lines
from shipshape.streaming import common, csv_ingest, dedupe, flags, incremental, quality


def _split_by(table_path: str, out_dir: Path, parts: list) -> list[Path]:
    """Write each row subset (a pyarrow filter mask builder) as its own file, with increasing times."""
    table = pq.read_table(table_path)
    files = []
    for i, mask in enumerate(parts):
        f = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.filter(mask(table)), f)
        os.utime(f, (1_000_000 + i * 100, 1_000_000 + i * 100))
        files.append(f)
    return files


def _load_order_parts(table_path: str, n: int):
    """n masks splitting the manifest into consecutive LoadedAt ranges (copies stay together)."""
    t = pq.read_table(table_path, columns=["LoadedAt"])
    ts = sorted(t.column("LoadedAt").to_pylist())
    cuts = [ts[len(ts) * k // n] for k in range(1, n)]
    bounds = [None, *cuts, None]

    def mask(lo, hi):
        def m(table):
            c = table.column("LoadedAt")
            out = pc.greater_equal(c, lo) if lo is not None else pc.is_valid(c)
            if hi is not None:
                out = pc.and_(out, pc.less(c, hi))
            return out

        return m

    return [mask(bounds[k], bounds[k + 1]) for k in range(n)]


def _run_in_two_halves(spark, make_writer, source: Path, staged: list[Path], checkpoint: str):
    """Expose the first half of the files, run, then the rest, run again from the same checkpoint."""
    half = len(staged) // 2
    for f in staged[:half]:
        f.rename(source / f.name)
    stream = common.file_stream(spark, str(source), common.MANIFEST_SCHEMA, max_files_per_trigger=1)
    common.run_available(make_writer(stream), checkpoint)
    for f in staged[half:]:
        f.rename(source / f.name)
    stream = common.file_stream(spark, str(source), common.MANIFEST_SCHEMA, max_files_per_trigger=1)
    common.run_available(make_writer(stream), checkpoint)


def _staged_manifest(tmp_path: Path, folder: str, n: int = 4) -> tuple[Path, list[Path]]:
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    path = f"{folder}/manifest.parquet"
    return source, _split_by(path, staging, _load_order_parts(path, n))


def test_dedupe_across_batches_and_restart(spark, sf0001, tmp_path):
    source, staged = _staged_manifest(tmp_path, sf0001)
    kept = dedupe.DistinctRows(str(tmp_path / "out"))
    _run_in_two_halves(spark, kept.writer, source, staged, str(tmp_path / "ckpt"))
    got = [tuple(r) for r in kept.all(spark).collect()]
    expected = [tuple(r) for r in spark.read.parquet(f"{sf0001}/manifest.parquet").distinct().collect()]
    assert diff_rows(got, expected) == []


def test_outlier_flags_route_every_distinct_row_once(spark, sf0001, tmp_path):
    source, staged = _staged_manifest(tmp_path, sf0001)
    job = flags.OutlierFlagStream(str(tmp_path / "tables"), 0.0, 60.0, 0.0, 100.0)
    _run_in_two_halves(spark, job.writer, source, staged, str(tmp_path / "ckpt"))
    got = [tuple(r) for r in job.result(spark).collect()]
    m = spark.read.parquet(f"{sf0001}/manifest.parquet").distinct()
    expected = [tuple(r) for r in m.select("PassengerId", flags.reason(0.0, 60.0, 0.0, 100.0)).collect()]
    assert diff_rows(got, expected) == []


def test_quality_profile_equals_batch_report(spark, sf0001, tmp_path):
    source, staged = _staged_manifest(tmp_path, sf0001)
    job = quality.QualityProfileStream(str(tmp_path / "state"))
    _run_in_two_halves(spark, job.writer, source, staged, str(tmp_path / "ckpt"))
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    expected = [tuple(r) for r in profile.quality_report(m, order_by=["LoadedAt", "PassengerId"]).collect()]
    assert diff_rows([tuple(r) for r in job.report(spark).collect()], expected) == []


def test_incremental_preparation_equals_full_preparation(spark, sf0001, tmp_path):
    m = spark.read.parquet(f"{sf0001}/manifest.parquet")
    run = prep.Preparation(m)
    stats = prep.FittedStats.read(spark, run.stats.write(str(tmp_path / "stats")))
    source, staged = _staged_manifest(tmp_path, sf0001)
    job = incremental.IncrementalPreparation(str(tmp_path / "state"), stats)
    _run_in_two_halves(spark, job.writer, source, staged, str(tmp_path / "ckpt"))
    assert job.result(spark).columns == run.model.columns
    got = [tuple(r) for r in job.result(spark).collect()]
    assert diff_rows(got, [tuple(r) for r in run.model.collect()]) == []


def test_csv_stream_with_headers_arriving_late(spark, sf0001, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    path = f"{sf0001}/manifest_csv.parquet"

    def odd(t):
        return pc.equal(pc.bit_wise_and(t.column("line_no"), 1), 1)

    parts = [
        lambda t: pc.and_(pc.invert(odd(t)), pc.greater(t.column("line_no"), 1)),  # even data lines first
        lambda t: pc.and_(odd(t), pc.greater(t.column("line_no"), 1)),  # then odd data lines
        lambda t: pc.equal(t.column("line_no"), 1),  # headers last
    ]
    staged = _split_by(path, staging, parts)
    job = csv_ingest.CsvIngestStream(str(tmp_path / "tables"))
    ckpt = str(tmp_path / "ckpt")
    for f in staged[:2]:
        f.rename(source / f.name)
    lines = common.file_stream(spark, str(source), common.CSV_LINE_SCHEMA, max_files_per_trigger=1)
    common.run_available(job.writer(lines), ckpt)
    assert job.parsed_rows(spark).count() == 0
    staged[2].rename(source / staged[2].name)
    lines = common.file_stream(spark, str(source), common.CSV_LINE_SCHEMA, max_files_per_trigger=1)
    common.run_available(job.writer(lines), ckpt)
    rows, bad = csv_lines.parse_manifest_lines(spark.read.parquet(path))
    assert diff_rows([tuple(r) for r in job.parsed_rows(spark).collect()], [tuple(r) for r in rows.collect()]) == []
    assert diff_rows([tuple(r) for r in job.quarantined(spark).collect()], [tuple(r) for r in bad.collect()]) == []
    assert job.without_header(spark).count() == 0


def test_headers_sent_again_and_lines_without_any(spark, tmp_path):
    # lines made up for the test: a's header comes after its first line, and then once more; b's never comes
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    batches = [
        [("a", 2, "1,0,3,x,male,1,0,0,t,1,,S"), ("b", 2, "2,0,3,y,male,1,0,0,t,1,,S")],
        [("a", 1, header)],
        [("a", 1, header), ("a", 3, "3,1,1,z,female,2,0,0,u,2,,C")],
        [("b", 3, "4,0,3,w,male,1,0,0,t,1,,S")],
    ]
    job = csv_ingest.CsvIngestStream(str(tmp_path / "tables"))
    for t in (job.rows, job.quarantine, job.progress):
        t.initialise(spark)
    schema = "file_name string, line_no bigint, line string"
    for i in (0, 1, 1, 2, 3):  # the second batch is replayed
        lines = spark.createDataFrame(batches[i], schema).withColumn("received_at", F.lit("2026-01-01").cast("timestamp_ntz"))
        job._batch(lines, i)
    assert sorted(r.PassengerId for r in job.parsed_rows(spark).collect()) == [1, 3]
    assert job.quarantined(spark).count() == 0
    left = job.quarantined(spark, ended=True).collect()
    assert sorted((r.line_no, r.reason) for r in left) == [(2, "missing header"), (3, "missing header")]


def test_split_state_keeps_each_row_once_and_reads_only_its_parts(spark, tmp_path):
    state = common.SplitState(str(tmp_path / "state"), "k bigint", ["k"], parts=4)
    state.MERGED_BATCHES = 2
    for batch in range(9):
        state.add(spark.range(batch * 10, batch * 10 + 10).toDF("k"), batch)
        assert sorted(r.k for r in state.upto(spark, batch).collect()) == list(range(batch * 10 + 10))
    state.add(spark.range(80, 90).toDF("k"), 8)  # replayed
    assert state.folders(9) == [9, 8]
    one = spark.createDataFrame([(5,)], "k bigint")
    near = {r.k for r in state.near(one, 9).collect()}
    assert 5 in near and len(near) < 60


def test_split_state_covers_every_batch_once(spark):
    state = common.SplitState("unused", "k bigint", ["k"])
    for batches in range(700):
        covered = sorted(b for n in state.folders(batches) for b in range(n - state._width(n), n))
        assert covered == list(range(batches))
        assert len(state.folders(batches)) <= 7 * 4


def test_quality_profile_keeps_only_different_values(spark, tmp_path, monkeypatch):
    row = (1, 1, 3, "Doe, Mr. Jan", "male", 30.0, 0, 0, "A1", 5.0, None, "S", 7, dt.datetime(2026, 1, 1))
    batch = spark.createDataFrame([row] * 20, common.MANIFEST_SCHEMA)
    job, kept, persist = quality.QualityProfileStream(str(tmp_path / "state")), [], type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df.count()) or persist(df, *level))
    job.state.initialise(spark)
    job._batch(batch, 0)
    assert kept and max(kept) == 13
