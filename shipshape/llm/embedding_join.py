"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors within a cosine of ``t`` lie within a distance of
``sqrt(2 - 2t)``. Vectors are projected on their leading principal dimensions,
cut into grid cells as wide as that distance, and sorted by label and cells, so
that close vectors come close in the sequence. The sequence is cut into blocks
and, above them, into ever longer intervals. Starting with the whole sequence
against itself, pairs of intervals are split into pairs of their parts, and
pairs whose bounds are too far apart are dropped with all they contain. Only
the vectors of the block pairs that remain are compared, as matrices.

Equal vectors are joined as one. A block pair returns link counts and one root
per linked vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import read
from shipshape.operators.graph import connected_components
from shipshape.operators.joins import join_skewed_key_stats
from shipshape.session import cut_lineage

COSINE = 0.93
#: Vectors in a block, and parts that an interval is split into.
BLOCK, PARTS = 1_024, 16
#: Leading dimensions that order and bound the blocks, and vectors that they are fitted on. They decide what is skipped, never what links.
DIMENSIONS, FITTED_ON = 6, 10_000
_BLOCK_SCHEMA = "task int, number int, width int, rows binary, low array<double>, high array<double>"


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _principal(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal directions of the vectors of one width."""
    sample = vectors.where(F.size("embedding") == width).orderBy(F.xxhash64("embedding")).limit(FITTED_ON)
    units = _units(pa.concat_arrays([c for c in sample.select("embedding").toArrow().column(0).chunks]))
    axes = np.linalg.svd(units.T @ units)[0][:, :DIMENSIONS]
    return np.pad(axes, ((0, 0), (0, DIMENSIONS - axes.shape[1])))


def _blocks(vectors: DataFrame, reach: float) -> DataFrame:
    """The vectors in grid order, packed into blocks of one label and width with their bounds."""
    widths = [r[0] for r in vectors.select(F.size("embedding")).distinct().collect()]
    axes = {w: _principal(vectors, w) for w in widths}

    def place(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            width = np.diff(batch.column("embedding").offsets.to_numpy())
            for w in np.unique(width):
                some = batch.take(pa.array(np.flatnonzero(width == w)))
                where = _units(some.column("embedding")) @ axes[w]
                cells = pa.array(list(np.floor(where / reach).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), some.column(2), some.column(3), pa.array([int(w)] * len(some), pa.int32()), cells],
                    ["label", "embedding", "n", "least", "width", "cells"],
                )

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held = TaskContext.get().partitionId(), 0, None

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal number
            units = _units(table.column("embedding").combine_chunks())
            width = units.shape[1]
            rows = np.column_stack((units, np.zeros((len(units), 2))))
            rows[:, -2:].view(np.int64)[:] = np.column_stack([table.column(c).to_numpy() for c in ("least", "n")])
            where = units @ axes[width]
            label = float(table.column("label")[0].as_py())
            low, high = ([label, float(width), *f(where, axis=0).tolist()] for f in (np.min, np.max))
            number += 1
            return pa.RecordBatch.from_pydict(
                {"task": pa.array([task], pa.int32()), "number": pa.array([number - 1], pa.int32()), "width": pa.array([width], pa.int32()), "rows": [rows.tobytes()], "low": [low], "high": [high]}
            )

        for batch in stream:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held is not None else pa.Table.from_batches([batch])
            while len(held):
                group = (held.column("label").to_numpy() == held.column("label")[0].as_py()) & (held.column("width").to_numpy() == held.column("width")[0].as_py())
                end = int(np.argmin(group)) if not group.all() else len(held)
                if end == len(held) and end < BLOCK:
                    break  # the block may go on in the next batch
                yield block(held.slice(0, min(end, BLOCK)))
                held = held.slice(min(end, BLOCK))
        if held is not None and len(held):
            yield block(held)

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = vectors.select("label", "embedding", "n", "least").mapInArrow(
        place, f"label {kinds['label']}, embedding {kinds['embedding']}, n long, least long, width int, cells array<long>"
    )
    order = ["label", "width", *(F.col("cells")[k] for k in range(DIMENSIONS))]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCK_SCHEMA)


def _apart(left: str, right: str) -> Column:
    """Squared distance between the bounds of two intervals; infinite across labels or widths."""
    gaps = F.zip_with(
        F.zip_with(F.col(f"{left}.low"), F.col(f"{right}.high"), lambda a, b: a - b),
        F.zip_with(F.col(f"{right}.low"), F.col(f"{left}.high"), lambda a, b: a - b),
        lambda a, b: F.greatest(a, b, F.lit(0.0)),
    )
    same = (F.get(gaps, F.lit(0)) == 0) & (F.get(gaps, F.lit(1)) == 0)
    return F.when(same, F.aggregate(F.slice(gaps, 3, DIMENSIONS), F.lit(0.0), lambda s, g: s + g * g)).otherwise(F.lit(float("inf")))


def _number(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The blocks with their places in the whole sequence (at), and how many there are."""
    first, total = [], 0
    for task, n in sorted(blocks.groupBy("task").agg(F.count(F.lit(1))).collect()):
        first.append((task, total))
        total += n
    starts = blocks.sparkSession.createDataFrame(first, "task int, start long")
    return blocks.join(F.broadcast(starts), "task").withColumn("at", F.col("start") + F.col("number")), total


def _near_blocks(blocks: DataFrame, total: int, reach: float) -> DataFrame:
    """Places (a, b) of blocks, a <= b, whose vectors may be within reach."""
    levels = [blocks.select("at", "low", "high")]
    while PARTS ** (len(levels) - 1) < total:
        parts = levels[-1].groupBy(F.floor(F.col("at") / PARTS).alias("at"))
        low, high = ([pick(F.get(side, F.lit(k))) for k in range(DIMENSIONS + 2)] for pick, side in ((F.min, "low"), (F.max, "high")))
        levels.append(parts.agg(F.array(*low).alias("low"), F.array(*high).alias("high")))
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in reversed(levels[:-1]):
        parts = level.select(F.floor(F.col("at") / PARTS).alias("of"), F.struct("at", "low", "high").alias("part"))
        pairs = (
            pairs.join(parts.select(F.col("of").alias("a"), F.col("part").alias("x")), "a")
            .join(parts.select(F.col("of").alias("b"), F.col("part").alias("y")), "b")
            .where("x.at <= y.at")
            .where(_apart("x", "y") <= reach * reach)
            .select(F.col("x.at").alias("a"), F.col("y.at").alias("b"))
        )
    return pairs


def _compare(cosine: float):
    """Links between the vectors of two blocks: per linked vector, how many and the smallest one connected to it here."""

    def unpack(rows: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = np.frombuffer(rows, np.float64).reshape(-1, width + 2)
        least, n = np.ascontiguousarray(table[:, -2:]).view(np.int64).T
        return table[:, :-2], least, n

    def rows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(batch.num_rows):
                same, width, one, other = (batch.column(c)[k].as_py() for c in range(4))
                (x, x_id, x_n), (y, y_id, y_n) = unpack(one, width), unpack(other, width)
                linked = x @ y.T >= cosine
                if same:
                    np.fill_diagonal(linked, False)
                x_links, y_links = linked @ y_n, x_n @ linked
                x_root, y_root = x_id.copy(), y_id.copy()
                top = np.iinfo(np.int64).max
                while linked.any():
                    before = x_root.sum(dtype=np.float64), y_root.sum(dtype=np.float64)
                    x_root = np.minimum(x_root, np.where(linked, y_root[None, :], top).min(axis=1))
                    y_root = np.minimum(y_root, np.where(linked, x_root[:, None], top).min(axis=0))
                    if before == (x_root.sum(dtype=np.float64), y_root.sum(dtype=np.float64)):
                        break
                sides = [(x_id, x_links, x_root)] if same else [(x_id, x_links, x_root), (y_id, y_links, y_root)]
                for ids, links, roots in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(v[some].astype(np.int64)) for v in (ids, links, roots)], ["least", "links", "root"])

    return rows


def embedding_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and component of every vector: (vec_id, n_links, component_id, kept).

    Two rows link if their labels are equal and their cosine is at least
    ``cosine``, in double precision. A vector that is null, empty, zero or has
    null or non-finite parts, or that has no label, links with nothing, and so
    do vectors of different widths. ``component_id`` is the smallest vec_id
    that links lead to, itself included, and ``kept`` marks the row it names.
    Every row counts as a vector, also one that repeats another.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    distinct = cut_lineage(
        rows.where(usable).groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least"))
    )
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    numbered, total = _number(cut_lineage(_blocks(distinct, reach)))
    pairs = _near_blocks(numbered, total, reach)
    left = numbered.select(F.col("at").alias("a"), F.col("width"), F.col("rows").alias("one"))
    right = numbered.select(F.col("at").alias("b"), F.col("rows").alias("other"))
    met = pairs.join(left, "a").join(right, "b").select((F.col("a") == F.col("b")).alias("same"), "width", "one", "other")
    found = cut_lineage(met.mapInArrow(_compare(cosine), "least long, links long, root long"))
    roots = connected_components(found.select(F.col("least").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("least").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counts, "least", "left")
        .join(roots.withColumnRenamed("vertex", "least"), "least", "left")
        .select("label", "embedding", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("root", "least").alias("root"))
    )
    linked = join_skewed_key_stats(rows.where(usable), named, ["label", "embedding"], "n", "inner")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
    return linked.select("vec_id", "links", "root").unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("root").alias("component_id"), (F.col("vec_id") == F.col("root")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of the folder."""
    return embedding_links(read(spark, folder, "embeddings"))
