"""Whitened embeddings, against numpy's eigenvalues and exact integers."""

from __future__ import annotations

import math

import numpy as np

from tideline.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened

SCHEMA = "vec_id long, embedding array<float>, n int, cells string"


def check(spark, vectors, most=4):
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in whitened(spark.createDataFrame(rows, SCHEMA).repartition(4), most).collect()}
    width = max(len(v) for v in vectors if v)
    keep = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in enumerate(vectors)
            if v and len(v) == width and all(c is not None and math.isfinite(c) for c in v)}
    assert set(got) == set(keep)
    fit = sorted(set(map(tuple, keep.values())))
    n, sums = len(fit), [sum(x) for x in zip(*fit)]
    centred = np.array([[n * c - s for c, s in zip(x, sums)] for x in fit]) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:most], components[:, ::-1][:, :most]
    values = values[values > 1e-9]
    for i, x in keep.items():
        r = got[i]
        far = [n * c - s for c, s in zip(x, sums)]
        assert (r.n, r.deviation) == (n, sum(d * d for d in far))
        want = np.array(far) / n @ components[:, :len(values)] / np.sqrt(values)
        assert np.allclose(np.abs(r.whitened), np.abs(want), atol=1e-8)
        assert np.allclose(r.explained, values / (centred**2).sum() * n)
        assert r.identity_error < 1e-8


def test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(0, [3, 2, 1, 0.5, 0.2, 0.1], (200, 6))]
    check(spark, [*vectors, vectors[0], vectors[0], None, [], [1.0], [None, *vectors[1][1:]], [math.nan, *vectors[1][1:]],
                  [math.inf, *vectors[1][1:]]])


def test_vectors_in_a_plane(spark):
    check(spark, [[float(i), float(i % 3), 2.0 * i, 1.0] for i in range(20)])


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, ""), (3, None, 1, "")], SCHEMA)
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in whitened(same).orderBy("vec_id").collect()] == \
        [(1, 1, 0, []), (2, 1, 0, [])]
    assert whitened(same.limit(0)).count() == 0


def test_rotated_factor_has_the_eigenvalues():
    rng = np.random.default_rng(1)
    for width, rank in ((1, 1), (7, 7), (40, 25)):
        rows = rng.normal(0, np.logspace(0, -4, width), (rank if rank < width else 90, width))
        matrix = rows.T @ rows
        factor = pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12)
        columns = orthogonal_columns(factor)
        assert factor.shape[1] <= rank
        assert np.allclose(np.sort((columns**2).sum(axis=0))[::-1], np.linalg.eigvalsh(matrix)[::-1][:factor.shape[1]], rtol=1e-9, atol=1e-12)
