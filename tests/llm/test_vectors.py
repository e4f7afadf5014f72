"""Top-k search and whitening against plain NumPy on small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ghgframe.llm import topk, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, shard int"
BAD = [(900, None, "x", 1), (901, [1.0, None, 0.5], "x", 1), (902, [math.nan, 1.0, 1.0], None, None),
       (903, [math.inf, 1.0, 1.0], "x", 1)]


def _table(spark, vectors, extra=()):
    rows = [(i, [float(c) for c in v], "x", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def _draw(seed, n, width):
    made = np.random.default_rng(seed).normal(size=(n, width)) * np.linspace(3, 0.1, width)
    return made.astype(np.float32)


def _steps(vectors):
    return np.floor(np.asarray(vectors, float) * 1024).astype(np.int64)


def _expected_top(vectors, asked, k):
    x, found = _steps(vectors), set()
    for q in asked:
        scores = x @ x[q]
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-scores[i], i))[:k]
        found |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    return found


@pytest.mark.parametrize("vectors", [
    _draw(1, 700, 12), np.tile(_draw(2, 7, 5), (60, 1)), np.zeros((30, 4), np.float32),
    _draw(3, 4, 3), np.vstack([_draw(4, 300, 6), np.full((1, 6), 4000, np.float32)]),
], ids=["plain", "copies", "zeros", "fewer than k", "one huge vector"])
def test_top_k_equals_brute_force(spark, monkeypatch, vectors):
    monkeypatch.setattr(topk, "SHARD_SIZE", 1000)
    monkeypatch.setattr(topk, "BLOCK_SIZE", 40)
    table = _table(spark, vectors, BAD)
    asked = range(0, len(vectors), 20)
    got = topk.top_k(table.where("vec_id % 20 = 0"), table, k=6).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _expected_top(vectors, asked, 6)


def test_search_stops_before_the_last_segment():
    vectors = np.vstack([_draw(5, 400, 8) * 0.01, np.eye(8, dtype=np.float32) * 50])
    x = _steps(vectors)
    columns = topk.segments(x)
    shard = topk.Shard({"ids": np.arange(len(x)), "vectors": x.ravel(), "width": 8, **columns})
    tried = []
    shard._possible = lambda *a: tried.append(1) or topk.Shard._possible(shard, *a)
    query, vec, score = shard.best(np.array([-1]), x[-8:-7], 1)
    assert (query.tolist(), vec.tolist(), score.tolist()) == ([0], [400], [51200 ** 2])
    assert len(tried) < len(shard.steps)


def test_top_k_of_odd_tables(spark):
    empty = _table(spark, [])
    some = _table(spark, [[1.0, 2.0], [3.0], [0.5, 0.5, 9.0]], [(None, [9.0, 9.0], "x", 1)])
    assert topk.top_k(empty, empty).collect() == []
    assert topk.top_k(some, empty).collect() == []
    assert topk.top_k(empty, some).collect() == []
    got = {(r.query_id, r.vec_id): r.score for r in topk.top_k(some, some).collect()}
    # a shorter vector counts as continued with zeros
    assert got[0, 1] == 1024 * 3072 and got[1, 2] == 3072 * 512 and len(got) == 6


def _check_whitened(rows, vectors, components):
    x = _steps(vectors) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    w = np.zeros((n, components))
    for r in rows:
        w[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum())
        assert r.identity_error < 1e-8
    assert len(rows) == n * components
    assert np.abs(w.T @ w / n - np.eye(components)).max() < 1e-8
    # the result spans the leading axes, whatever the signs
    for i in range(components):
        back = np.linalg.lstsq(centred, w[:, i], rcond=None)[0]
        kept = axes[:, np.isclose(variance, variance[i], rtol=1e-9)]
        assert np.linalg.norm(back - kept @ (kept.T @ back)) < 1e-7 * np.linalg.norm(back)


def test_whitening_equals_a_full_decomposition(spark):
    vectors = _draw(6, 500, 12)
    _check_whitened(whitening.whitened(_table(spark, vectors, BAD)).collect(), vectors, 8)


def test_equal_variances_in_all_directions(spark):
    corners = np.vstack([np.eye(5), -np.eye(5)]).astype(np.float32)
    _check_whitened(whitening.whitened(_table(spark, corners)).collect(), corners, 5)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 5, [[]]])
def test_nothing_to_scale(spark, vectors):
    assert whitening.whitened(_table(spark, vectors)).collect() == []


def test_flat_directions_are_left_out(spark):
    line = [[i, 2 * i, 1.0] for i in range(9)]
    got = whitening.whitened(_table(spark, line)).collect()
    assert {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)


@pytest.mark.parametrize("width", [1, 2, 7, 40])
def test_eigenvalue_counts_and_close_eigenvalues(width):
    draw = np.random.default_rng(width)
    axes = np.linalg.qr(draw.normal(size=(width, width)))[0]
    values = np.sort(np.concatenate([[5.0, 5.0 - 1e-7], draw.uniform(0, 5, 38)])[:width])[::-1]
    a = (axes * values) @ axes.T
    form = whitening.tridiagonal((a + a.T) / 2)
    for i in range(width - 1):
        if values[i] - values[i + 1] > 1e-9:
            assert whitening.count_above(form, (values[i] + values[i + 1]) / 2) == i + 1
    found, vectors = whitening.leading_eigenvectors((a + a.T) / 2, 8)
    assert np.allclose(found, values[:8], atol=1e-12)
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-11)
