"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Two passes give the mean and the covariance.  Every vector is centred before it is
multiplied, so a mean far from zero costs no digits; tasks hand over one sum per
pair of dimensions, which Spark adds up.  The eigenvectors of that small matrix travel
to the tasks, which project the vectors.

Vectors that are null or hold null or non-finite entries take no part, nor do those of
another length than most have (of equally frequent lengths, the greatest counts).
Repeated rows count each.  Components without variance are left out, so equal vectors,
or none at all, have no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.eigen import EPS, leading_eigenpairs


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one table: ``components`` are columns, ``eigenvalues`` fall."""

    n: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of all variance that each component bears."""
        return self.eigenvalues / self.total_variance if self.total_variance else self.eigenvalues


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def complete_vectors(vectors: DataFrame, col: str = "embedding") -> DataFrame:
    """The rows that take part."""
    rows = vectors.where(all_finite(F.col(col)))
    length = (rows.groupBy(F.size(col).alias("length")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.desc("length")).first())
    return rows.where(F.size(col) == (length["length"] if length else 0))


def covariance(vectors: DataFrame, col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance (divisor n) of the vectors in ``col``, all of one length."""
    means = vectors.select(F.posexplode(col)).groupBy("pos").agg(F.avg("col").alias("mean")).toPandas()
    near, size = means.sort_values("pos")["mean"].to_numpy(dtype=float), len(means)
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, first, second = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["v"].to_numpy()).astype(float) - near
                n, first, second = n + len(centred), first + centred.sum(axis=0), second + centred.T @ centred
        cells = np.concatenate([[n], first, second[upper]])
        yield pd.DataFrame({"cell": np.arange(len(cells)), "total": cells})

    totals = (vectors.select(F.col(col).alias("v")).mapInPandas(sums, "cell long, total double")
              .groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell")["total"].to_numpy())
    if not size or not totals[0]:
        return 0, near, np.zeros((size, size))
    n, offset = totals[0], totals[1:size + 1] / totals[0]
    matrix = np.zeros((size, size))
    matrix[upper] = totals[size + 1:] / n
    matrix = matrix + np.triu(matrix, 1).T - np.outer(offset, offset)
    return int(n), near + offset, matrix


def fit_whitening(vectors: DataFrame, col: str = "embedding", components: int = 32) -> Whitening:
    """The up to ``components`` strongest components of the vectors in ``col``, all complete."""
    n, mean, matrix = covariance(vectors, col)
    if not n:
        return Whitening(0, mean, np.zeros(0), np.zeros((len(mean), 0)), 0.0)
    values, found = leading_eigenpairs(matrix, components)
    varied = values > max(values.max(), 0.0) * len(mean) * EPS * 4
    return Whitening(n, mean, values[varied], found[:, varied], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, col: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``into``, one number per component; a column of that name is replaced."""
    mean, projection = model.mean, model.components / np.sqrt(model.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        rows = np.stack(batch.to_numpy()).astype(float) if len(batch) else np.zeros((0, len(mean)))
        return pd.Series(list((rows - mean) @ projection), dtype=object)

    return vectors.withColumn(into, project(F.col(col)))
