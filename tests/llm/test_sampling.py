"""Mixing and resampling of documents against plain loops, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from shipshape.llm import importance, mixing

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_documents(n: int, seed: int = 1) -> list[tuple]:
    """Rows of (doc_id, source, text, n): random words, with null, empty, long and repeated texts among them."""
    rng = random.Random(seed)
    names = ["the", "of", "The", "a", "été", "漢字", "x1", *(f"w{k}" for k in range(300))]
    rows = []
    for k in range(n):
        size = rng.choice([0, 1, 2, 5, 30, 200])
        text = rng.choice([" ", "\n", "-"]).join(rng.choices(names, [400 / (i + 1) for i in range(len(names))], k=size))
        rows.append((k, rng.choice(["b", "a", "a", "a", "ß", "A", None]), text, k))
    rows[3] = (3, "a", None, 3)
    rows[4] = (4, "b", "deep well " * 20_000, 4)
    return [*rows, rows[7], (None, "a", "no id here", 0)]


def _runs(text: str | None) -> list[str]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(importance, "PART", 1_000)  # so that long texts are read in many parts
    rows = made_up_documents(400)
    target = [("deep well of the x1",), (None,), ("The été of w5 w6",)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n long").repartition(5)
    found = importance.resample(docs, spark.createDataFrame(target, "text string"), percent=10, min_words=20)

    def buckets(text):
        return Counter(crc32(run.encode()) % 10_000 for run in _runs(text))

    corpus = sum((buckets(r[2]) for r in rows), Counter())
    wanted = sum((buckets(r[0]) for r in target), Counter())
    s, t = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))

    expected = []
    for doc_id, _, text, _ in rows:
        own = buckets(text)
        weight = sum(n * gain(b) for b, n in own.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        n_words = len(WORDS.findall(text or ""))
        expected.append([doc_id, n_words, sum(own.values()), weight, score, None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for k, r in enumerate(able[: len(able) * 10 // 100]):
        r[5] = k + 1
    assert sorted(map(str, expected)) == sorted(str(list(r)) for r in found.collect())


def test_frequent_words_and_pairs_change_no_bucket():
    rng = random.Random(2)
    text = " ".join(rng.choices(["aa", "b", "cc", "d"], k=500)).encode()
    plain = [found.tolist() for _, found in importance.Runs().parts(text)]
    known = importance.Runs([b"aa", b"d"], [b"aa b", b"d d"])
    assert [found.tolist() for _, found in known.parts(text)] == plain


def test_resampling_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs).collect() == []


def _sainte_lague(votes: list[float], blocks: int) -> list[int]:
    held = [0] * len(votes)
    for _ in range(blocks):
        best = max(range(len(votes)), key=lambda k: (votes[k] / (held[k] + 0.5), -k))
        held[best] += 1
    return held


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(6)
    for blocks, n in ((0, 3), (1, 5), (7, 30), (500, 12), (1_000, 1)):
        votes = [rng.choice([0.0, 1.0, 1.0, rng.random() * 100, rng.random() * 10_000]) for _ in range(n)]
        parties = spark.createDataFrame(list(enumerate(votes)), "party long, votes double")
        found = {r["party"]: r["quota"] for r in mixing.apportion(parties, blocks).collect()}
        expected = _sainte_lague(votes, blocks) if any(votes) else [0] * n
        assert [found[k] for k in range(n)] == expected


def _targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and weight[s] * level > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= above


def test_mix_meets_its_targets(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target long").repartition(6)
    found = mixing.mix(docs, shard_words=20_000).collect()
    size = {r[0]: len((r[2] or "").split()) for r in rows}
    assert sorted(r["doc_id"] or -1 for r in found) == sorted(r[0] or -1 for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {r[0]: r[1] for r in rows}
    for r in found:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    targets = _targets(sizes)
    for r in found:
        assert math.isclose(r["target"], targets[source[r["doc_id"]]]) and r["source_size"] == sizes[source[r["doc_id"]]]
    for s, target in targets.items():
        shards = math.ceil(sizes[s] / 20_000) + 1
        assert abs(taken[s] - target) <= 2 * mixing.BLOCK_WORDS * shards
    again = mixing.mix(docs.repartition(3, F.col("text")), shard_words=20_000)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_mix_of_empty_documents_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")
    assert sorted(map(tuple, mixing.mix(docs).collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    assert mixing.mix(docs.where("false")).collect() == []
