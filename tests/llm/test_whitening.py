"""Whitening of vectors, compared with NumPy's eigenvectors over the distinct rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from platewise.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(rows: list[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """Usable rows with grid vectors, and the mean, eigenvalues and eigenvectors over the distinct ones."""
    usable = [(key, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for key, v, _ in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({x for _, x in usable}), dtype=float)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return usable, distinct, values[::-1], vectors[:, ::-1]


def test_matches_eigenvectors(spark):
    rng = random.Random(5)
    vector = lambda: [rng.gauss(0.3 * i, 0.1 + 0.2 * i) for i in range(7)]
    rows = [(i, vector(), "clash") for i in range(300)]
    rows += [(1, rows[0][1], "x")] * 150 + [(7, vector(), None), (None, vector(), None)]
    rows += [(900, None, "x"), (901, [1.0] * 6 + [None], "x"), (902, [float("nan")] * 7, "x"),
             (903, [float("inf")] * 7, "x"), (904, [], "x"), (905, [1e30] * 7, "x"), (906, [1.0, 2.0], "x")]
    usable, distinct, values, vectors = expected([r for r in rows if r[0] not in (905, 906)])
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == 4 * len(usable)
    sums, n = distinct.sum(axis=0).astype(int).tolist(), len(distinct)
    of_key: dict = {}
    for r in got:
        of_key.setdefault((r["vec_id"], r["deviation"]), {})[r["component"]] = r
        assert r["n"] == n and r["identity_error"] < 1e-10
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-10)
    sign = None
    for key, x in usable:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        own = [of_key[key, deviation][c]["whitened"] for c in (1, 2, 3, 4)]
        want = (np.array(x) - distinct.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
        sign = np.sign(want * own) if sign is None else sign
        assert np.allclose(own, want * sign, atol=1e-9)


def test_few_distinct_vectors(spark):
    """There are no more components than the vectors span."""
    rows = [(1, [1.0, 2.0, 3.0], ""), (2, [1.0, 2.0, 3.0], ""), (3, [2.0, 2.0, 3.0], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["component"] for r in got] == [1, 1, 1] and {abs(round(r["whitened"], 9)) for r in got} == {1.0}
    assert whiten(spark.createDataFrame(rows[:2], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).columns[:3] == ["vec_id", "component", "n"]


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e9 * i, 1.0 * (i % 3)], "") for i in range(20)]
    got = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).filter("component = 1").collect()}
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for _, v, _ in rows]
    sums = [sum(v[j] for v in x) for j in range(2)]
    for i, v in enumerate(x):
        exact = sum((20 * c - s) ** 2 for c, s in zip(v, sums))
        assert got[i]["deviation"] == (exact if exact < 2 ** 63 else None)


def test_factors_of_matrices():
    rng = np.random.default_rng(1)
    for width, rank in ((1, 1), (6, 6), (9, 4), (5, 0)):
        half = rng.normal(size=(width, rank)) * np.logspace(0, -6, rank) if rank else np.zeros((width, 1))
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix, atol=1e-14)
        columns = orthogonal_columns(factor)
        lengths = (columns ** 2).sum(axis=0)
        assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[::-1][:rank], atol=1e-13)
        assert np.allclose(columns.T @ columns, np.diag(lengths), atol=1e-14)
