"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded to a grid of 1 / ``GRID``, so that counts, sums and deviations
are exact integers whatever the partitions. Each distinct vector counts once, and
vectors are centred before they are multiplied. Tasks add up the products of their
vectors; only the square matrix of the vector's width reaches the driver. There a
pivoted Cholesky factor of it is rotated by one-sided Jacobi steps until its columns
are orthogonal: their squared norms are the eigenvalues, the columns the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import written

GRID = 64
#: Added to every grid value.
ORIGIN = 1_000_000
#: Vectors with a larger entry are left out: their grid values have no room in 32 bits.
LARGEST = 2.0**24
BATCH = 4096


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L, lower triangular up to the order of its rows, with ``L @ L.T`` equal to ``matrix``.

    It has as many columns as the matrix has rank, to working precision.
    """
    left, factor = np.diag(matrix).copy(), np.zeros_like(matrix)
    least = left.max(initial=0) * len(left) * np.finfo(float).eps
    for k in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[left < 0] = 0
        factor[:, k] = column / np.sqrt(left[pivot])
        left -= factor[:, k]**2
        left[pivot] = -1
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal (one-sided Jacobi).

    Every round takes disjoint pairs, so their rotations are one array operation.
    """
    columns = np.vstack((factor.T, np.zeros((factor.shape[1] % 2, len(factor)))))
    order = np.arange(len(columns))
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(order) - 1):
            i, j = order[:len(order) // 2], order[len(order) // 2:][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            scale = np.sqrt(aa * bb)
            turned = np.abs(ab) > 1e-16 * scale
            largest = max(largest, (np.abs(ab[turned]) / scale[turned]).max(initial=0))
            slope = (bb - aa) / np.where(turned, 2 * ab, 1)
            tangent = np.where(turned, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if largest < 1e-15:
            break
    return columns[:factor.shape[1]].T


class Whitening(NamedTuple):
    """What vectors are whitened with; ``components`` has a column for each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, cells: np.ndarray) -> np.ndarray:
        """``n`` times the grid values' distance from their mean, exactly."""
        return self.n * (cells.astype(np.int64) + ORIGIN) - self.sums

    def __call__(self, cells: np.ndarray) -> np.ndarray:
        return self.centred(cells) / self.n @ (self.components / np.sqrt(self.eigenvalues))


def _cells(column: pa.Array) -> np.ndarray:
    """Grid values without their origin, a row for each vector."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1)


def _on_grid(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        vectors = batch["vector"].to_numpy(zero_copy_only=False)
        cells = [np.floor(GRID * np.asarray(v, np.float64)).astype("<i4").tobytes() for v in vectors]
        yield pa.record_batch([batch["vec_id"], pa.array(cells, pa.binary())], names=["vec_id", "cells"])


def _products(fit: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``row.T @ row`` over the rows made of all vectors in ``fit``."""
    def partial(batches):
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = rows_of(_cells(batch["cells"].slice(at, BATCH)))
                total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.record_batch({"line": pa.array(range(len(total)), pa.int32()), "values": pa.array(list(total))})

    def added(group: pa.Table) -> pa.Table:
        return pa.table({"line": group["line"][:1], "values": [np.sum(group["values"].to_pylist(), axis=0)]})
    lines = (fit.mapInArrow(partial, "line int, values array<double>")
             .groupBy("line").applyInArrow(added, "line int, values array<double>"))
    return np.array([r["values"] for r in sorted(lines.collect())])


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Up to ``most`` leading components of the distinct ``cells``; None without any variance."""
    def sums(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.num_rows], "sums": [_cells(batch["cells"]).sum(axis=0, dtype=np.int64)]})
    fit = written(vectors.select("cells").distinct())
    partial = fit.mapInArrow(sums, "n long, sums array<long>")
    totals = partial.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).collect()
    if not totals:
        return None
    n = totals[0][1]
    mean = Whitening(n, np.array([r[2] for r in sorted(totals)], np.int64) + n * ORIGIN, *[np.zeros(0)] * 3)
    covariance = _products(fit, lambda cells: mean.centred(cells) / n) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(axis=0)
    first = np.argsort(-values, kind="stable")[:most]
    if not len(first):
        return None
    found = values[first]
    return mean._replace(components=columns[:, first] / np.sqrt(found), eigenvalues=found,
                         explained=found / np.trace(covariance))


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each vector's whitened components, with how well they came out.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers); other columns
    are ignored. Left out are vectors that are null, hold a null or non-finite
    entry or one beyond ``LARGEST``, or are shorter than the longest: those lack
    entries. One row per remaining row: ``vec_id``, ``n`` (distinct vectors),
    ``deviation`` (sum of squares of n times the distance from the mean, in grid
    steps; null beyond 64 bits), ``whitened`` (array, by falling eigenvalue),
    ``explained`` (shares of the variance) and ``identity_error`` (largest entry of
    the whitened vectors' covariance less the identity). There are fewer than
    ``most`` components if the vectors span fewer dimensions, none if all are
    equal; the error then is 0.
    """
    entries = F.col("embedding").cast("array<double>")
    proper = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size(entries) > 0)
    usable = written(vectors.where(proper).select("vec_id", entries.alias("vector"))
                     .mapInArrow(_on_grid, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cells binary"))
    usable = usable.where(F.octet_length("cells") == usable.agg(F.max(F.octet_length("cells")).alias("most")).scalar())
    model = fit_whitening(usable, most)
    if model is None:
        same = usable.select("cells").distinct().count()
        return usable.select("vec_id", F.lit(same).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
                             *[F.array().cast("array<double>").alias(name) for name in ("whitened", "explained")],
                             F.lit(0.0).alias("identity_error"))
    error = float(np.abs(_products(usable.select("cells").distinct(), model) / model.n - np.eye(len(model.eigenvalues))).max())

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                cells = _cells(part["cells"])
                far = model.centred(cells)
                fits = (far.astype(float)**2).sum(axis=1) < 2.0**63
                yield pa.record_batch({"vec_id": part["vec_id"], "deviation": pa.array((far**2).sum(axis=1), mask=~fits),
                                       "whitened": pa.array(list(model(cells)))})
    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    return (usable.mapInArrow(rows, schema)
            .select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, model.explained.tolist())).alias("explained"), F.lit(error).alias("identity_error")))
