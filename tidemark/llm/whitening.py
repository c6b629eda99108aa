"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A, spread over the cluster.
A = QR with orthonormal Q is found without moving a row:

1. A pass adds up the Gram matrix of the rows, and its Cholesky factor R makes
   the rows nearly orthonormal by a triangular solve. The first Gram matrix is
   shifted a little, so that the factor exists also where vectors barely vary
   in some direction.
2. Further passes do the same with the solved rows until their Gram matrix is
   the identity. The product of all factors is the R of A.
3. The singular values and vectors of R, a matrix as wide as the vectors, are
   those of A. They give the components and their variances.

The condition of A is never squared, as it is in a plain covariance, so small
variances keep their digits.

Vectors have whole numbers (fixed-point values), which makes counts, sums and
deviations exact. A single vector, or equal ones, have no variance: their
whitened values are null. Shorter vectors count as filled up with zeros. Null
vectors and those with null entries are left out. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix, summed, width_of

PASSES = 6
ORTHONORMAL = 1e-13


@dataclass
class Whitening:
    """What a table's vectors need to be whitened; ``basis`` has one component a column."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    variances: np.ndarray
    trace: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean, exact."""
        return self.n * vectors - self.sums

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Projections on the components, each with variance 1; NaN where there is no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return self.deviations(vectors) / self.n @ self.basis * scale


def solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """X with X @ upper = rows, for an upper triangular matrix."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``gram``, whose diagonal is raised by ``shift`` or, if need be, by more."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the leading components from all rows of ``vectors`` (vector array<bigint>); None without rows."""
    width = width_of(vectors, "vector")
    vectors = vectors.select("vector")
    if not width:
        return None
    *sums, n = summed(vectors, lambda b: np.append(matrix(b.column("vector"), width).sum(0), b.num_rows)[None], True)[0]
    fitted = Whitening(int(n), np.array(sums), np.eye(width)[:, :components], np.zeros(min(components, width)), 0.0)
    factors: list[np.ndarray] = []

    def gram(batch: pa.RecordBatch) -> np.ndarray:
        rows = fitted.deviations(matrix(batch.column("vector"), width)) / fitted.n
        for factor in factors:
            rows = solve(rows, factor)
        return rows.T @ rows

    product = np.eye(width)
    for turn in range(PASSES):
        found = summed(vectors, gram)
        if turn == 0:
            fitted.trace = float(np.trace(found)) / fitted.n
            if not fitted.trace:
                return fitted
        elif np.abs(found - np.eye(width)).max() < ORTHONORMAL * width:
            break
        slack = 11 * (fitted.n + width + 1) * width * np.finfo(float).eps
        factors.append(cholesky(found, slack * np.linalg.norm(found, 2) if turn == 0 else 0.0))
        product = factors[-1] @ product
    _, sizes, basis = np.linalg.svd(product)
    sizes[sizes <= sizes[0] * width * np.finfo(float).eps] = 0
    fitted.basis, fitted.variances = basis[:components].T, sizes[:components] ** 2 / fitted.n
    return fitted


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each of ``vectors`` (vec_id, vector array<bigint>) and leading component.

    ``n`` counts the vectors, ``deviation`` is the sum of squares of n times the
    vector's distance from the mean, ``explained`` the component's share of the
    variance. ``identity_error`` is how far the covariance of all whitened values
    is from the identity. An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "vector").where(
        "vector is not null and size(vector) > 0 and forall(vector, c -> c is not null)")
    ddl = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], ddl)
    width, varied = len(fitted.sums), np.flatnonzero(fitted.variances)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = fitted.whiten(matrix(batch.column("vector"), width))[:, varied]
        return np.vstack([values.T @ values, values.sum(0)])

    error = 0.0
    if len(varied):
        *squares, total = summed(vectors, products) / fitted.n
        error = float(np.abs(np.array(squares) - np.outer(total, total) - np.eye(len(varied))).max())
    explained = fitted.variances / fitted.trace if fitted.trace else np.zeros(len(fitted.variances))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            apart = fitted.deviations(rows)
            # Squares beyond 64 bits are added up as Python numbers.
            fits = np.square(apart.astype(float)).sum(1).max(initial=0) < 2.0 ** 62
            deviation = pa.array((apart if fits else apart.astype(object)).__pow__(2).sum(1).tolist(),
                                 pa.int64() if fits else pa.decimal128(38, 0))
            values, k = fitted.whiten(rows), len(explained)
            place = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(place), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(place), fitted.n)), deviation.cast(pa.decimal128(38, 0)).take(place),
                pa.array(values.ravel(), from_pandas=True), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(place), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(project, ddl)
