"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared by meeting in the middle: each one emits every
variant within half the allowed distance, and two close fingerprints share a
variant. An odd distance leaves one bit over, so the bits are also cut into
three blocks and each block is left out in turn: two fingerprints that differ
have a differing bit in some block, and without that block they are within an
even distance. Fingerprints that meet are compared in full.

A dense cloud of near copies could put very many fingerprints on one variant,
and comparing all of them pairwise would grow with the square of the cloud.
Members of such a crowd take an exact way without pairs instead: they emit all
variants within half the distance rounded down and up. Whoever reaches a
variant by the short way is linked with everyone there, so all of them are
linked to one of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read
from shipshape.operators.graph import connected_components
from shipshape.session import cut_lineage

BITS = 64
SEED = 42
BLOCKS = 3
#: Fingerprints on one variant up to which they are compared pair by pair.
CROWD = 32
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is 1 if over half of the shingles' hashes have it set.

    Words are separated by ASCII white space and A-Z are lower-cased; a text
    of fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(BITS, np.int64)
    hashes = np.concatenate((hashes, np.zeros(-n % 255, np.uint64))).reshape(-1, 255)
    for k in range(8):
        # eight bits at a time, each counted in its own byte; 255 hashes cannot overflow it
        sums = ((hashes >> np.uint64(k)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[k::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist())


def _flips(bits: list[int], most: int, least: int = 0) -> np.ndarray:
    """Masks that flip ``least`` to ``most`` of the given bits."""
    return np.array(
        [sum(1 << b for b in chosen) for k in range(least, most + 1) for chosen in combinations(bits, k)], np.uint64
    )


def _variants(distance: int) -> list[tuple[np.uint64, np.ndarray]]:
    """For each block left out (none for an even distance): the bits kept and the flips to make in them."""
    if distance % 2 == 0:
        return [(np.uint64(2**BITS - 1), _flips(list(range(BITS)), distance // 2))]
    cuts = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    found = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        kept = [i for i in range(BITS) if not a <= i < b]
        found.append((np.uint64(sum(1 << i for i in kept)), _flips(kept, distance // 2)))
    return found


def _emit(prints: DataFrame, distance: int) -> DataFrame:
    """(variant, print) for every variant of every fingerprint."""
    masks = _variants(distance)

    def rows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for kept, flips in masks:
                for some in np.array_split(own, len(own) * len(flips) // 500_000 + 1):
                    variants = ((some & kept)[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(variants.view(np.int64)), pa.array(np.repeat(some, len(flips)).view(np.int64))],
                        ["variant", "print"],
                    )

    return prints.mapInArrow(rows, "variant long, print long")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return starts, np.diff(np.concatenate((starts, [len(values)])))


def _meet(emitted: DataFrame, distance: int) -> DataFrame:
    """(a, b) for linked fingerprints that meet on a variant; (a, null) for each member of a crowd."""

    def close(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts, sizes = _runs(variants)
        size = np.repeat(sizes, sizes)
        crowd = np.unique(prints[size > CROWD])
        few, places = prints[(size > 1) & (size <= CROWD)], variants[(size > 1) & (size <= CROWD)]
        a, b = [crowd], [np.zeros(len(crowd), np.int64)]
        for step in range(1, min(CROWD, len(few))):
            same = places[step:] == places[:-step]
            if not same.any():
                break
            x, y = few[:-step][same], few[step:][same]
            near = np.bitwise_count((x ^ y).view(np.uint64)) <= distance
            a.append(x[near & (x != y)])
            b.append(y[near & (x != y)])
        pairs = np.stack((np.concatenate(a), np.concatenate(b)))
        lone = np.arange(pairs.shape[1]) < len(crowd)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1], mask=lone)], ["a", "b"])

    def rows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants = prints = np.zeros(0, np.int64)
        for batch in stream:
            variants = np.concatenate((variants, batch.column(0).to_numpy(zero_copy_only=False)))
            prints = np.concatenate((prints, batch.column(1).to_numpy(zero_copy_only=False)))
            if not len(variants):
                continue
            last = int(np.searchsorted(variants, variants[-1]))  # the last variant may go on in the next batch
            if last:
                yield close(variants[:last], prints[:last])
            elif len(variants) > 2 * CROWD + 2:
                # a crowd that fills whole batches: report it and keep just enough to know it as one
                yield close(variants[:-CROWD - 1], prints[:-CROWD - 1])
                last = len(variants) - CROWD - 1
            variants, prints = variants[last:], prints[last:]
        if len(variants):
            yield close(variants, prints)

    return emitted.repartition("variant").sortWithinPartitions("variant").mapInArrow(rows, "a long, b long")


def _stars(crowd: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect crowded fingerprints exactly as their pairwise links would."""
    short, wide = distance // 2, distance - distance // 2
    near, far = _flips(list(range(BITS)), short), _flips(list(range(BITS)), wide, short + 1)
    flips, by_far = np.concatenate((near, far)), np.arange(len(near) + len(far)) >= len(near)

    def emit(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for some in np.array_split(own, len(own) * len(flips) // 500_000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((some[:, None] ^ flips[None, :]).ravel().view(np.int64)),
                        pa.array(np.tile(by_far, len(some))),
                        pa.array(np.repeat(some, len(flips)).view(np.int64)),
                    ],
                    ["variant", "far", "print"],
                )

    def link(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, centre = None, None
        for batch in stream:
            if not batch.num_rows:
                continue
            variants, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            away = batch.column(1).to_numpy(zero_copy_only=False)
            starts, sizes = _runs(variants)
            centres, reached = prints[starts].copy(), ~away[starts]
            if variants[0] == at:
                centres[0], reached[0] = (centre, True) if centre is not None else (0, False)
            at, centre = variants[-1], centres[-1] if reached[-1] else None
            links = np.stack((prints, np.repeat(centres, sizes)))[:, np.repeat(reached, sizes)]
            links = np.unique(links[:, links[0] != links[1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    emitted = crowd.mapInArrow(emit, "variant long, far boolean, print long")
    ordered = emitted.repartition("variant").sortWithinPartitions("variant", "far", "print")
    return ordered.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document: (key, print, component).

    Documents link when their fingerprints differ in at most ``distance``
    bits; a group is all that is reachable by links, named by its smallest
    key. Null texts count as empty, and rows with a null key are grouped like
    others but never name a group (null if no row of the group has a key).
    """
    found = map_rows(
        docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")),
        lambda c: {"key": c[0], "print": np.array([fingerprint(t, shingle_words) for t in c[1]], np.uint64).view(np.int64)},
        f"key {docs.schema[key].dataType.simpleString()}, print long",
    )
    found = cut_lineage(found)
    prints = found.groupBy("print").agg(F.min("key").alias("least"))
    met = cut_lineage(_meet(_emit(prints.select("print"), distance), distance).distinct())
    crowd = met.where("b is null").select(F.col("a").alias("print")).distinct()
    links = met.where("b is not null").unionByName(_stars(crowd, distance))
    roots = connected_components(links)
    named = prints.join(roots, prints["print"] == roots["vertex"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("least").alias("component"))
    return found.join(named.join(groups, "root").select("print", "component"), "print").select("key", "print", "component")


def hex_digits(fingerprints: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Rows that share a doc_id but not their text may be in different groups, so a
    row is known by both, and each group keeps one row. Rows without a doc_id
    cannot be named and stay as they are.
    """
    digest = F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit(""))
    named = docs.where("doc_id is not null").withColumn("__digest", digest)
    groups = simhash_groups(named.withColumn("__row", F.struct("doc_id", "__digest")), shingle_words, distance, key="__row")
    kept = groups.select("component.*").distinct()
    one = named.join(kept, ["doc_id", "__digest"], "left_semi").dropDuplicates(["doc_id", "__digest"])
    return one.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, three differing bits."""
    groups = simhash_groups(read(spark, folder, "documents"))
    return groups.select(F.col("key").alias("doc_id"), hex_digits(F.col("print")).alias("fingerprint"), F.col("component").alias("component_id"))
