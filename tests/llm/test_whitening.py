"""Whitened vectors against a plain computation over all of them."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import whitening
from fleetlens.session import ship_package

VECTORS = "vec_id long, embedding array<float>, component string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def test_eigenvectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(1)
    for values in ([5, 3, 2, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5, 1e-7], [1, 1 - 1e-12, 1e-3], [2, 2, 2], [1, 0, 0], [0, 0]):
        values = np.array(values, np.longdouble)
        turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0].astype(np.longdouble)
        for _ in range(3):  # orthogonal in extended precision
            turn = turn + turn @ (np.eye(len(values)) - turn.T @ turn) / 2
        matrix = turn * values @ turn.T
        found, vectors = whitening.eigen((matrix + matrix.T) / 2)
        assert np.abs(found - values).max() < 1e-15
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
        gaps = np.abs(np.subtract.outer(values, values)) + np.eye(len(values))
        if gaps.min() > 1e-13:
            assert np.abs(np.abs((turn.T @ vectors).astype(float)) - np.eye(len(values))).max() < 1e-15 + 1e-18 / float(gaps.min())


def expected(rows, step=256, count=4):
    kept = [(k, np.floor(np.array(v, np.float32).astype(float) * step).astype(int)) for k, v, *_ in rows if v and None not in v and np.isfinite(v).all()]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    return [(k, c + 1, n, int(((n * x - sums) ** 2).sum()), abs((x - sums / n) @ vectors[:, c]) / values[c] ** 0.5, values[c] / values.sum()) for k, x in kept for c in range(count)]


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    some = (rng.standard_normal((300, 7)) * [3, 2, 1, 0.5, 0.2, 0.2, 0.1] + 5).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(some)] + [(1000 + i, some[0], "x") for i in range(200)]  # one vector holds a large share
    rows += [(None, some[1], "x"), (1, some[1], "x"), (2000, None, "x"), (2001, [None, *some[2][1:]], "x"), (2002, [float("nan"), *some[2][1:]], "x"), (2003, [float("inf")] * 7, "x")]
    data = spark.createDataFrame([*rows, (2004, [], "x"), (2005, [1.0], "x")], VECTORS)
    model = whitening.fit_whitening(data)
    assert model.identity_error < 1e-9
    order = lambda r: (r[0] is None, r[:2], r[3]) if r[0] is not None else (True, (0, r[1]), r[3])
    found = sorted(((r["vec_id"], r["component"], r["n"], r["deviation"], abs(r["whitened"]), r["explained"]) for r in whitening.whiten(data, model).collect()), key=order)
    wanted = sorted(expected(rows), key=order)
    assert [r[:4] for r in found] == [r[:4] for r in wanted]
    assert np.allclose([r[4:] for r in found], [r[4:] for r in wanted], rtol=1e-9, atol=1e-9)


def test_sums_beyond_doubles_stay_exact(spark):
    rows = [(i, [2.0**40 + i, float(i * i)], "x") for i in range(5)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(data, whitening.fit_whitening(data, step=1.0)).collect()}
    assert found == {i: (5 * i - 10) ** 2 + (5 * i * i - 30) ** 2 for i in range(5)}


def test_tables_without_variance(spark):
    none = spark.createDataFrame([], VECTORS)
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], VECTORS)
    unusable = spark.createDataFrame([(1, None, "x"), (2, [None, 1.0], "x")], VECTORS)
    for data in (none, same, unusable):
        assert whitening.whiten(data, whitening.fit_whitening(data)).count() == 0
