"""Near-duplicate operators against brute force over all pairs of small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shipshape.llm import embedding_join, simhash


def _roots(close: np.ndarray, ids: list[int]) -> dict[int, int]:
    root = np.array(ids)
    while True:
        new = np.minimum(root, np.where(close, root[None, :], max(ids)).min(axis=1))
        if (new == root).all():
            return dict(zip(ids, root.tolist(), strict=True))
        root = new


@pytest.mark.parametrize(("distance", "crowd"), [(3, 32), (3, 3), (2, 3), (1, 32)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (2**64 - 1) for c in centres for _ in range(40)}
    own = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(x),) for x in own.view(np.int64)], "print long")
    met = simhash._meet(simhash._emit(table, distance), distance).distinct()
    crowded = met.where("b is null").selectExpr("a as print").distinct()
    links = [tuple(r) for r in met.where("b is not null").union(simhash._stars(crowded, distance)).collect()]
    place = {int(x): k for k, x in enumerate(own.view(np.int64))}
    found = np.eye(len(own), dtype=bool)
    for a, b in links:
        assert (int(own[place[a]]) ^ int(own[place[b]])).bit_count() <= distance
        found[place[a], place[b]] = found[place[b], place[a]] = True
    close = np.bitwise_count(own[:, None] ^ own[None, :]) <= distance
    ids = list(range(len(own)))
    assert _roots(found, ids) == _roots(close, ids)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(4, text), (2, text.upper()), (2, text.upper()), (9, text + " more"), (5, "something else"), (6, None), (7, " \n"), (None, text)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component string")
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == [2, 5, 6, None]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_each_group_keeps_a_row_where_texts_share_an_id(spark):
    x, y = (" ".join(f"{word}{k}" for k in range(50)) for word in ("left", "right"))
    docs = spark.createDataFrame([(1, x), (1, y), (2, y), (1, y)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one_of_each_group(docs).collect()) == [(1, x), (1, y)]


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK", 16)
    monkeypatch.setattr(embedding_join, "PARTS", 3)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 260)] + rng.normal(scale=0.22, size=(260, 8))).astype(np.float32)
    vectors[50:60] = vectors[50]
    labels = rng.integers(0, 3, 260)
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, [1.0, None], 1), (304, vectors[0].tolist(), None), (305, [], 1), (306, [1.0, 2.0], 1), (307, [2.0, 4.0], 1)]
    found = {r.vec_id: tuple(r)[1:] for r in embedding_join.embedding_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(close, False)
    roots = _roots(close, list(range(260)))
    assert close.sum() > 500
    assert all(found[k] == (int(close[k].sum()), roots[k], roots[k] == k) for k in range(260))
    assert all(found[k] == (0, k, True) for k in range(300, 306))
    assert found[306] == (1, 306, True) and found[307] == (1, 306, False)
