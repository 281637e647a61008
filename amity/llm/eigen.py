"""Leading eigenvectors of a symmetric matrix that is small enough for one machine.

Householder reflections make the matrix tridiagonal, Sturm counts bisect its largest
eigenvalues, and inverse iteration finds their vectors.  Vectors of eigenvalues that
lie close together are kept at right angles while they form.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix norm form a cluster.
CLUSTER = 1e-3


def tridiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``beside`` and ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are below each limit (Sturm count)."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, count = np.ones(len(limits)), np.zeros(len(limits), dtype=int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - limits - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues, falling, and their unit vectors as columns."""
    size = len(matrix)
    wanted = np.arange(size, size - min(most, size), -1)
    diagonal, beside, q = tridiagonalised(matrix)
    padded = np.abs(np.concatenate([[0.0], beside, [0.0]]))
    spread = padded[:-1] + padded[1:]
    norm = np.abs(diagonal).max() + spread.max() or 1.0
    low = np.full(len(wanted), (diagonal - spread).min() - norm * EPS)
    high = np.full(len(wanted), (diagonal + spread).max() + norm * EPS)
    while (high - low).max() > 2 * EPS * norm:
        middle = (low + high) / 2
        enough = eigenvalues_below(diagonal, beside, middle) >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    values = (low + high) / 2
    tri = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, start = np.zeros((size, len(wanted))), np.random.default_rng(7)
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * norm:
            first = j
        # equal eigenvalues are set apart a little, and none is hit exactly, so that the system can be solved
        shifted = tri - np.eye(size) * (value + (2 + j - first) * EPS * norm)
        v = start.standard_normal(size)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= vectors[:, first:j] @ (vectors[:, first:j].T @ v)
        vectors[:, j] = v / np.linalg.norm(v)
    return values, q @ vectors
