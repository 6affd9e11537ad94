"""Whitening of embeddings: rotate and scale vectors so that their covariance is the identity.

The covariance is summed by Spark.  Its eigenvectors start from a fast float32
solve; matrix products in higher precision (after Ogita and Aishima) then correct
them until nothing changes.  Where eigenvalues lie so close together that products
cannot tell their vectors apart, a small solve inside their subspace does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


def usable(column: str) -> Column:
    """Whether a vector column is neither null nor holds a null, NaN or infinite entry."""
    number = lambda x: x.cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf"))
    return F.coalesce(F.forall(column, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles; all have one length."""
    if not len(column):
        return np.zeros((0, 0))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) % len(column) or np.ptp(column.value_lengths().to_numpy()):
        raise ValueError("vectors of different lengths")
    return flat.reshape(len(column), -1)


def _summed(frame: DataFrame, groups: int = 64) -> dict[int, np.ndarray]:
    """Sum of the ``values`` arrays of each ``row``: first in groups of tasks, then over the groups."""

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": part["row"][:1], "task": [0], "values": [np.sum(part["values"].to_numpy(), axis=0)]})

    schema = "row int, task int, values array<double>"
    some = frame.groupBy("row", F.col("task") % groups).applyInPandas(add, schema)
    return {r["row"]: np.array(r["values"]) for r in some.groupBy("row").applyInPandas(add, schema).collect()}


def second_moments(vectors: DataFrame, column: str, centre: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and the sum of y y' where y is a vector less ``centre``.

    Without a centre, only number and sums are computed.  The driver receives one
    matrix of dimension by dimension, whatever the number of vectors.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total, products = None, None
        for batch in batches:
            x = _matrix(batch.column(0))
            if not len(x):
                continue
            sums = np.r_[len(x), x.sum(axis=0)]
            total = sums if total is None else total + sums
            if centre is not None:
                y = x - centre
                products = y.T @ y if products is None else products + y.T @ y
        if total is not None:
            rows = [total, *(products if products is not None else ())]
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(rows)), pa.int32()), "task": pa.array([task] * len(rows), pa.int32()), "values": [r.tolist() for r in rows]})

    rows = _summed(vectors.select(column).mapInArrow(partial, "row int, task int, values array<double>"))
    if not rows:
        return 0, np.zeros(0), np.zeros((0, 0))
    return int(rows[0][0]), rows[0][1:], np.array([rows[i] for i in range(1, len(rows))])


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of sorted values in which neighbours are at most ``gap`` apart, of two values or more."""
    edges = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    for lo, hi in zip(np.r_[0, edges], np.r_[edges, len(values)]):
        if hi - lo > 1:
            yield slice(int(lo), int(hi))


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of a symmetric matrix, from approximate eigenvectors.

    Each round measures how far the vectors are from orthonormal and the matrix from
    diagonal in their basis, and corrects both by one product; the error is squared
    each time.  Eigenvalues too close for that form clusters, whose vectors are
    turned inside their subspace by a solve of its own, shifted so that the small
    differences between the eigenvalues keep their digits.
    """
    a, x = (matrix.astype(np.longdouble) + matrix.T) / 2, vectors.astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    scale, best, idle = np.abs(a).sum(axis=0).max(), (np.inf,), 0
    for _ in range(rounds):
        unit, inner = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(inner) / (1 - np.diag(unit))
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        unit, inner = unit[order][:, order], inner[order][:, order]
        error = np.linalg.norm((inner - np.diag(values)).astype(float)) + scale * np.linalg.norm(unit.astype(float))
        idle = 0 if error < best[0] / 2 else idle + 1
        best = min(best, (error, values, x), key=lambda state: state[0])
        if idle == 2:
            break
        apart = values[None, :] - values[:, None]
        gap = 2 * np.sqrt(scale * error)  # across a smaller one, a correction would do more harm than good
        near = np.abs(apart) <= gap
        step = np.where(near, unit / 2, (inner + values[None, :] * unit) / np.where(near, 1, apart))
        x = x + x @ step
        for run in _clusters(values, gap):
            part = x[:, run]
            shifted = part.T @ (a @ part - part * values[run].mean())
            shifted = (shifted + shifted.T) / 2
            size = np.abs(shifted).max()
            if np.abs(shifted - np.diag(np.diag(shifted))).max() > 1e-15 * size:
                turn = np.linalg.eigh((shifted / size).astype(float))[1][:, ::-1]
                x[:, run] = part @ turn
    return best[1:]


@dataclass
class Whitening:
    """A fitted whitening: ``(x - centre - offset) @ axes`` has identity covariance over the fitted vectors.

    The centre is split in two so that subtracting it from large numbers loses no digits.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    #: Share of the total variance along each component, largest first.
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.offset) @ self.axes


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit on all rows, whose vectors must be usable and of one length.

    Sums are exact for whole numbers.  Components without variance are left out, so
    there can be fewer than asked for: no scale gives them variance 1.
    """
    count, sums, _ = second_moments(vectors, column)
    if not count:
        return Whitening(0, sums, sums, sums, np.zeros((0, 0)), np.zeros(0))
    mean = sums.astype(np.longdouble) / count
    centre = mean.astype(np.float32).astype(np.float64)  # few digits: whole numbers less the centre stay exact
    offset = mean - centre
    _, _, products = second_moments(vectors, column, centre)
    covariance = products.astype(np.longdouble) / count - np.outer(offset, offset)
    scale = np.abs(covariance).max()
    if scale == 0:
        return Whitening(count, sums, centre, offset.astype(float), np.zeros((len(mean), 0)), np.zeros(0))
    values, axes = refine(covariance, np.linalg.eigh((covariance / scale).astype(np.float32))[1])
    kept = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components]
    return Whitening(
        count,
        sums,
        centre,
        offset.astype(float),
        (axes[:, kept] / np.sqrt(values[kept])).astype(float),
        (values[kept] / np.trace(covariance)).astype(float),
    )


def whiten(vectors: DataFrame, column: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened vector of each row in ``output``, replacing a column of that name; other columns stay."""
    vectors = vectors.select([c for c in vectors.columns if c != output or c == column])
    places = vectors.columns

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = model.apply(_matrix(batch.column(places.index(column))))
                ends = np.arange(0, white.size + 1, white.shape[1] or 1, dtype=np.int32) if white.size else np.zeros(len(white) + 1, np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, white.ravel())], names=[*places, output])

    return vectors.mapInArrow(applied, StructType([*vectors.schema.fields, StructField(output, ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the covariance of whitened vectors less the identity."""
    count, sums, products = second_moments(whitened.where(F.size(column) > 0), column, np.zeros(1))
    if not count:
        return 0.0
    mean = sums / count
    return float(np.abs(products / count - np.outer(mean, mean) - np.eye(len(mean))).max())
