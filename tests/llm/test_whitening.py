"""Eigenvectors and whitening against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from amity.llm.eigen import leading_eigenpairs
from amity.llm.whitening import complete_vectors, covariance, fit_whitening, whiten

_rng = np.random.default_rng(2)
_wide = _rng.normal(size=(40, 40))


@pytest.mark.parametrize("matrix", [
    _wide @ _wide.T, _wide[:, :4] @ _wide[:, :4].T, np.eye(7), np.diag([5.0, 5, 5, 1, 1]), np.zeros((4, 4)),
    np.array([[2.0]]), np.array([[1.0, 0.5], [0.5, 1.0]]), np.kron(np.eye(4), np.array([[2.0, 1], [1, 2]])),
    np.eye(30) + 1e-9 * (_wide[:30, :30] + _wide[:30, :30].T),
], ids=["full", "low rank", "identity", "equal pairs", "zero", "single", "two", "blocks", "nearly equal"])
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 12)
    scale = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], atol=1e-12 * scale * len(matrix))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * scale * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)


def test_whitened_vectors_are_uncorrelated_far_from_zero(spark):
    x = _rng.normal(size=(500, 9)) @ _rng.normal(size=(9, 9)) + 1e7
    table = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = fit_whitening(table, components=5)
    found = np.stack(whiten(table, model).orderBy("vec_id").toPandas()["whitened"].to_numpy())
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-6)
    assert np.allclose(covariance(whiten(table, model), "whitened")[2], np.eye(5), atol=1e-8)


def test_odd_vectors_take_no_part(spark):
    good = [(i, [float(i), float(i % 3)]) for i in range(12)]
    odd = [(50, None), (51, [float("nan"), 1.0]), (52, [None, 1.0]), (53, [float("inf"), 0.0]), (54, [1.0]), (55, [])]
    schema = "vec_id long, embedding array<double>"
    rows = complete_vectors(spark.createDataFrame(good + odd, schema))
    assert sorted(r["vec_id"] for r in rows.collect()) == list(range(12))
    assert fit_whitening(rows).n == 12 and len(fit_whitening(rows).eigenvalues) == 2
    for vectors in ([], [(1, [3.0, 4.0])] * 3):  # nothing, and equal vectors only
        rows = complete_vectors(spark.createDataFrame(vectors, schema))
        assert [list(r["whitened"]) for r in whiten(rows, fit_whitening(rows)).collect()] == [[] for _ in vectors]
