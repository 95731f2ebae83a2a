"""Nearest neighbours against a comparison of all pairs. All vectors are made up."""

import math

import numpy as np
import pytest

from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import build_index, nearest


def brute_force(vectors, queries, k):
    good = {i: np.array(v, np.float64) for i, v in vectors.items() if usable(v)}
    found = {}
    for q in queries:
        if q not in good:
            continue
        a = good[q]
        score = {i: float(a @ b / math.sqrt((a @ a) * (b @ b))) for i, b in good.items() if i != q and len(b) == len(a)}
        found[q] = [(i, score[i]) for i in sorted(score, key=lambda i: (-round(score[i], 12), i))[:k]]
    return found


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(x != 0 for x in v)


def search(spark, vectors, queries, k, kind="float"):
    df = spark.createDataFrame(list(vectors.items()), f"id long, v array<{kind}>")
    wanted = df.where(df.id.isin(queries)) if queries else df.limit(0)
    found = {}
    for r in nearest(build_index(df, "id", "v"), wanted, "id", "v", k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
        assert len(found[r.query_id]) == r["rank"]
    return found


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(20, 24))
    spread = np.where(np.arange(2500) % 2 == 0, 1.0, 0.05)[:, None]
    points = (centres[pick.integers(0, 20, 2500)] + spread * pick.normal(size=(2500, 24))).astype(np.float32)
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    queries = list(range(0, 2500, 50))
    found, expected = search(spark, vectors, queries, 5), brute_force(vectors, queries, 5)
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 5 for q in queries]
    assert np.mean(hits) >= 0.95
    for q in queries:
        known = dict(brute_force(vectors, [q], 2500)[q])
        assert all(s == pytest.approx(known[i], abs=1e-12) for i, s in found[q])


def test_copies_tie_by_key_and_odd_vectors_take_no_part(spark):
    vectors = {i: [1.0, 2.0, 3.0] for i in range(400)}
    vectors |= {500: None, 501: [0.0, 0.0, 0.0], 502: [1.0, None, 2.0], 503: [math.nan, 1.0, 1.0], 504: [math.inf, 1.0, 1.0]}
    vectors |= {505: [], 506: [1.0, 2.0], 507: [-1.0, -0.0, 0.0], 508: [1e200, 2e200, 2.9e200], 509: [3.0, 1.0]}
    queries = [0, 3, 399, 500, 501, 502, 503, 504, 505, 506, 507, 508]
    found, expected = search(spark, vectors, queries, 5, "double"), brute_force({k: v for k, v in vectors.items() if k != 508}, queries, 5)
    for q in (0, 3, 399, 506):
        assert [i for i, _ in found[q]] == [i for i, _ in expected[q]]
    assert [i for i, _ in found[399]] == [0, 1, 2, 3, 4] and len(found[506]) == 1
    assert [i for i, _ in found[508]] == [0, 1, 2, 3, 4]
    assert set(found) == {0, 3, 399, 506, 507, 508}


def test_few_repeated_and_no_rows(spark):
    vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0]}
    assert [i for i, _ in search(spark, vectors, [1], 5)[1]] == [3, 2]
    assert search(spark, vectors, [], 5) == {}
    twice = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [0.0, 0.1]), (None, [1.0, 1.0])], "id long, v array<double>")
    found = nearest(build_index(twice, "id", "v"), twice.where("id = 1").limit(1), "id", "v", 3).collect()
    assert [(r.id, round(r.score, 3)) for r in found] == [(2, 0.995)]
    none = build_index(twice.limit(0), "id", "v")
    assert nearest(none, twice, "id", "v", 3).count() == 0
