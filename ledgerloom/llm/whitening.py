"""Whiten embeddings: turn them to their directions of largest variance and scale each to variance one.

Entries are counted in whole 64ths and centred on the whole number next to
their mean before anything is multiplied.  Products are then whole numbers as
well, and their sums are the same however the rows are partitioned.  Spark adds
up the covariance; its size depends on the width of the vectors alone, so the
driver can solve it: Householder reflections make it tridiagonal, bisection by
Sturm counts finds its leading eigenvalues, inverse iteration their vectors.
All rows are then projected on these with one broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name

STEPS = 64  # entries are counted in steps of 1/64
COMPONENTS = 32
# Eigenvalues closer than this share of the largest one count as one cluster.
_CLUSTER = 1e-3
_LARGEST_ENTRY = 1 << 31


class Whitening(NamedTuple):
    """What is needed to whiten a vector: where to centre it and what to project it on."""

    n: int
    centre: np.ndarray  # whole number next to each dimension's mean, in steps
    rest: np.ndarray  # sum over all rows of what is left after centring
    components: np.ndarray  # one unit eigenvector per column
    variances: np.ndarray  # their eigenvalues, falling
    total_variance: float

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / max(self.n, 1)) @ (self.components / np.sqrt(self.variances))


def complete_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & ~bad)


def _steps(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row of whole steps per vector; entries that a short vector lacks are zero."""
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    steps = np.floor(np.asarray(vectors.flatten(), np.float64) * STEPS)
    if np.abs(steps).max(initial=0) >= _LARGEST_ENTRY:
        raise OverflowError(f"embeddings hold an entry of {_LARGEST_ENTRY // STEPS} or more")
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = steps
    return out


def _add_up(vectors: DataFrame, column: str, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``measure``, which gives one flat array for each block of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(_steps(batch.column(0), width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    parts = vectors.select(column).mapInArrow(partial, f"at long, part {kind}")
    rows = parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()
    return np.array([r["total"] for r in rows])


def _products(rows: np.ndarray) -> np.ndarray:
    """All products of two columns, summed over the rows."""
    # Doubles hold the sums exactly up to 2**53 and are multiplied much faster.
    exact = np.float64 if len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53 else np.int64
    wide = rows.astype(exact)
    return (wide.T @ wide).astype(np.int64).ravel()


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and rotation of a symmetric matrix after Householder reflections."""
    a, turn = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def _below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each limit the number of eigenvalues below it: the negative pivots of the shifted matrix."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    count, pivot = np.zeros(len(limits), int), np.ones(len(limits))
    for d, b in zip(diagonal, np.concatenate(([0.0], beside))):
        pivot = d - limits - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    around = np.abs(np.concatenate((beside, [0.0]))) + np.abs(np.concatenate(([0.0], beside)))
    low = np.full(wanted, (diagonal - around).min())
    high = np.full(wanted, (diagonal + around).max())
    rank = len(diagonal) - np.arange(wanted)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        above = _below(diagonal, beside, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for ``values`` (falling), one per column, by inverse iteration."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size, scale = len(diagonal), max(np.abs(values).max(initial=0), np.finfo(np.float64).tiny)
    draw, found, cluster = np.random.default_rng(0), np.zeros((size, len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLUSTER * scale:
            cluster = i
        # Shifted by a few rounding errors, so that the matrix can be inverted.
        inverse = np.linalg.inv(matrix - (value + 4 * np.finfo(np.float64).eps * scale) * np.eye(size))
        vector = draw.standard_normal(size)
        for _ in range(5):
            vector = inverse @ (vector / np.linalg.norm(vector))
            for _ in range(2):  # once more, for what rounding leaves of close neighbours
                vector -= found[:, cluster:i] @ (found[:, cluster:i].T @ vector)
        found[:, i] = vector / np.linalg.norm(vector)
    return found


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the leading components of all ``vectors`` (see ``complete_vectors``).

    Directions in which the rows do not differ have no variance to scale and
    are left out, so there may be fewer than ``components``; without rows
    there are none.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(column)).alias("width")).first()
    n, width = size["n"], size["width"] or 0
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    sums = _add_up(vectors, column, width, lambda rows: rows.sum(axis=0), "long")
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    products = _add_up(vectors, column, width, lambda rows: _products(rows - centre), "long")
    exact = [Fraction(n * int(p) - int(rest[i // width]) * int(rest[i % width]), n * n) for i, p in enumerate(products)]
    covariance = np.array([float(c) for c in exact]).reshape(width, width)
    diagonal, beside, turn = tridiagonal(covariance)
    variances = leading_eigenvalues(diagonal, beside, min(components, width))
    variances = variances[variances > width * np.finfo(np.float64).eps * variances.max()]
    found = turn @ eigenvectors(diagonal, beside, variances)
    found /= np.linalg.norm(found, axis=0)
    # Either sign is right; the largest entry is made positive, so that reruns agree.
    found *= np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    return Whitening(n, centre, rest, found, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, one number per component, and ``deviation``.

    ``deviation`` is the squared distance from the mean in steps, times the
    square of the number of rows, which makes it a whole number.  Repeated
    rows are whitened each; a vector shorter than the others counts as ending
    in zeros, and a longer one than the model knows is an error.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<whitened: array<double>, squares: long, cross: long>")
    def project(rows: pa.Array) -> pa.Array:
        known = shared.value
        centred = _steps(rows, len(known.centre)) - known.centre
        white = known.project(centred)
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, white.ravel()), pa.array((centred**2).sum(axis=1)), pa.array(centred @ known.rest)],
            ["whitened", "squares", "cross"])

    name = free_name(vectors, "_white")
    white = vectors.withColumn(name, project(F.col(column)))
    big = lambda value: F.lit(value).cast("decimal(38,0)")
    n, constant = big(str(model.n)), big(str(sum(int(r) ** 2 for r in model.rest)))
    # Sum of (n * x - rest) squared, multiplied out.
    deviation = n * (n * F.col(f"{name}.squares") - F.col(f"{name}.cross") * 2) + constant
    return white.select(*[f"`{c}`" for c in vectors.columns], f"{name}.whitened", deviation.cast("decimal(38,0)").alias("deviation"))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened rows is from the identity: its largest difference in any entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        white = model.project(rows - model.centre)
        return (white.T @ white).ravel()

    covariance = _add_up(vectors, column, len(model.centre), products, "double").reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())
