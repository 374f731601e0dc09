"""Drawing documents that resemble a target collection, by hashed word runs.

Every run of one to three words falls into a bucket by its CRC. How much more
common a bucket is in the target than in the corpus is its gain; a document's
weight is the sum over its runs, and adding seeded Gumbel noise to the weights
and taking the highest sums draws documents in proportion to them.

A CRC can be continued: that of "a b" follows from that of "a". The CRC states
of the most frequent words and word pairs are computed once and sent to all
tasks. Whatever is not among them, the long tail, is computed on the spot, so
which words are frequent changes the speed but no result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read, slices
from shipshape.operators.running import running_totals
from shipshape.session import cut_lineage

BUCKETS = 10_000
#: Frequent words, and frequent pairs of words, whose CRC states are sent to every task.
FREQUENT = 20_000
#: Documents with fewer words are never drawn; of the others, this percentage is.
MIN_WORDS, PERCENT = 20, 5
SEED = 42
#: Bytes of a text whose words are held at a time.
PART = 300_000

# a-z, 0-9 and every byte of other letters stay, A-Z are lower-cased, all else parts words
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, a bounded number at a time."""
    data, start = (text or b"").translate(_WORD_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + PART)
        end = len(data) if end < 0 else end
        if words := data[start:end].split():
            yield words
        start = end


class _WordStates(dict):
    """CRC states of frequent words; that of any other word is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Runs:
    """Buckets of the runs of one to three words in a text."""

    def __init__(self, words: Iterable[bytes] = (), pairs: Iterable[bytes] = (), buckets: int = BUCKETS) -> None:
        self.buckets = buckets
        self.words = _WordStates((w, crc32(w)) for w in words)
        self.pairs = {tuple(p.split(b" ")): crc32(p) for p in pairs}

    def parts(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """For each part of the text: its number of words, and the buckets of all runs that end in it."""
        before: list[bytes] = []
        for words in words_of(text):
            run, old = before + words, len(before)
            one = list(map(self.words.__getitem__, run))
            spaced = [b" " + w for w in run[1:]]
            known = map(self.pairs.get, zip(run, run[1:], strict=False))
            two = [crc32(word, state) if pair is None else pair for pair, word, state in zip(known, spaced, one, strict=False)]
            three = list(map(crc32, spaced[1:], two))
            states = one[old:] + two[max(old - 1, 0) :] + three[max(old - 2, 0) :]
            yield len(words), np.array(states, np.int64) % self.buckets
            before = run[-2:]


def _most_frequent(counts: Counter, most: int) -> Counter:
    """At most ``most`` items; all lose the count of the largest one left out, so that no late item is at a disadvantage."""
    if len(counts) <= most:
        return counts
    kept = counts.most_common(most + 1)
    floor = kept[-1][1]
    return Counter({item: n - floor for item, n in kept if n > floor})


def fit_runs(docs: DataFrame, frequent: int = FREQUENT, buckets: int = BUCKETS) -> Runs:
    """Find the frequent words and pairs of all texts (column ``text``).

    Each task keeps a summary of bounded size, and any item that makes up more
    than about one in ``frequent`` of a task's words is in it.
    """

    def summaries(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in stream:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    for words in words_of(text):
                        found[0].update(words)
                        found[1].update(zip(words, words[1:], strict=False))
                        if max(map(len, found)) > 10 * frequent:
                            found = tuple(_most_frequent(c, frequent) for c in found)
        for items in found:
            top = _most_frequent(items, frequent)
            terms = [t if isinstance(t, bytes) else b" ".join(t) for t in top]
            yield pa.RecordBatch.from_pydict({"term": terms, "n": list(top.values())}, schema=pa.schema({"term": pa.binary(), "n": pa.int64()}))

    terms = docs.select(F.col("text").cast("binary")).mapInArrow(summaries, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    terms = cut_lineage(terms.withColumn("pair", F.col("term").contains(F.lit(b" "))))
    counted = {r["pair"]: r["n"] for r in terms.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    # a share of one in ``frequent`` bounds how many there can be
    often = [terms.where((F.col("pair") == pair) & (F.col("n") * frequent >= counted.get(pair, 0))) for pair in (False, True)]
    tops = [[bytes(r[0]) for r in found.select("term").collect()] for found in often]
    return Runs(*tops, buckets)


def bucket_totals(docs: DataFrame, runs: Runs) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    sent = docs.sparkSession.sparkContext.broadcast(runs)

    def totals(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(sent.value.buckets, np.int64)
        for batch in stream:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    for _, found in sent.value.parts(text):
                        own += np.bincount(found, minlength=len(own))
        hit = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(hit, pa.int64()), "n": pa.array(own[hit], pa.int64())})

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(totals, "bucket long, n long")
    found = np.zeros(runs.buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one run added to each bucket."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def document_weights(docs: DataFrame, runs: Runs, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row: its words, its word runs and the sum of their gains."""
    sent = docs.sparkSession.sparkContext.broadcast((runs, gains))

    def rows(columns: list[list]) -> dict[str, list]:
        own, gain = sent.value
        sums = np.zeros((len(columns[1]), 3), np.int64)
        for k, text in enumerate(columns[1]):
            for words, found in own.parts(text):
                sums[k] += words, len(found), gain[found].sum()
        return {"doc_id": columns[0], **dict(zip(("n_words", "n_features", "weight"), sums.T.tolist(), strict=True))}

    types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), rows, types)


def seeded_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``; the rows with a rank are the draw.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded
    down: those with the highest scores, smaller ids first on a tie. Texts may be
    null, which counts as no words. Rows that repeat an id are documents of their
    own with the same noise. Without target texts every bucket counts as equally
    common there.
    """
    runs = fit_runs(docs)
    gains = bucket_gains(bucket_totals(docs, runs), bucket_totals(target, runs))
    scored = cut_lineage(document_weights(docs, runs, gains).withColumn("score", F.col("weight") + seeded_noise(F.col("doc_id"), seed)))
    may = F.col("n_words") >= min_words
    drawn = scored.where(may).count() * percent // 100
    order = [F.desc(may), F.desc("score"), F.asc_nulls_last("doc_id"), F.col("weight"), F.col("n_features")]
    placed = running_totals(scored, order, {"rank": F.lit(1).cast("long")})
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the ranks of those drawn."""
    found = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
