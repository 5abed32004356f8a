"""Whitening of vectors: independent components of equal spread.

The leading eigenvectors of the covariance are found by a block Jacobi-Davidson
method. It never builds the covariance: executors multiply the centred vectors
with a few columns at a time and add up the results. Each round solves the
projected eigenproblem in the space searched so far (Rayleigh-Ritz) and widens
that space by corrections of the pairs that are not exact yet. The correction
equations are solved by a few steps of MINRES, all columns at once, so that a
step reads the vectors once. Pairs are locked when their residual reaches double
precision: they stay in the space but are no longer corrected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType, DoubleType

from platewise.llm.vectors import usable, vector_width

COMPONENTS = 32
EXACT, NEARLY_EXACT = 1e-14, 1e-11
INNER_STEPS = 4

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Columns that span what ``new`` adds to ``basis``; twice, to remove what rounding leaves the first time."""
    for _ in range(2):
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
    return new


def minres(product: Product, right: np.ndarray, steps: int, enough: float = 0.1) -> np.ndarray:
    """Solves ``product(x) = right`` for each column by itself, until all residuals fell to ``enough`` of their start."""
    start = size = np.linalg.norm(right, axis=0)
    x = w = w_before = v_before = np.zeros_like(right)
    v, left = right / size, size
    c = c_before = np.ones_like(size)
    s = s_before = np.zeros_like(size)
    for _ in range(steps):
        image = product(v)
        along = (v * image).sum(axis=0)
        image = image - along * v - size * v_before
        after = np.linalg.norm(image, axis=0)
        turned = c * along - c_before * s * size
        length = np.maximum(np.hypot(turned, after), np.finfo(float).tiny)
        w, w_before = (v - (s * along + c_before * c * size) * w - s_before * size * w_before) / length, w
        c, c_before, s, s_before = turned / length, c, after / length, s
        x = x + c * left * w
        left = -s * left
        v, v_before, size = image / np.maximum(after, np.finfo(float).tiny), v, after
        if (np.abs(left) <= enough * start).all():
            break
    return x


def leading_eigenpairs(product: Product, width: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric matrix.

    ``product`` multiplies the matrix with a block of columns. Stops when all
    residuals are exact to double precision, or when rounding in ``product``
    keeps them from falling further.
    """
    wanted = min(wanted, width)
    most = min(width, 4 * wanted + 8)
    basis = images = np.empty((width, 0))
    new = np.random.default_rng(seed).standard_normal((width, wanted))
    smallest, idle = np.inf, 0
    while True:
        new = _orthonormal(new, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, top = basis @ turn[:, :wanted], values[:wanted]
        residual = images @ turn[:, :wanted] - found * top
        sizes = np.linalg.norm(residual, axis=0)
        open_pairs = sizes > EXACT * np.abs(values).max()
        # Close to double precision, a residual that no longer falls is rounding in the products.
        worst = sizes.max() / np.abs(values).max()
        idle = idle + 1 if smallest / 2 <= worst < NEARLY_EXACT else 0
        smallest = min(smallest, worst)
        if not open_pairs.any() or basis.shape[1] == width or idle == 5:
            return top, found
        if basis.shape[1] + open_pairs.sum() > most and most < width:  # start again from the best half
            kept = turn[:, : 2 * wanted]
            basis, images = basis @ kept, images @ kept
        shift = top[open_pairs]
        project = lambda t: t - found @ (found.T @ t)

        def corrected(t: np.ndarray) -> np.ndarray:
            t = project(t)
            return project(product(t) - t * shift)

        new = minres(corrected, -project(residual[:, open_pairs]), INNER_STEPS)[:, : width - basis.shape[1]]


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums``; ``axes`` (columns) turn and scale a centred vector."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray  # share of each component in the total variance

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Values less their means. The whole part goes first, so large means cost no digits."""
        whole = self.sums // max(self.n, 1)
        return (values - whole).astype(np.float64) - (self.sums - whole * self.n) / max(self.n, 1)


def _add_up(vectors: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``work`` makes of each block of them, added up on executors."""
    schema = pa.schema([("place", pa.int32()), ("part", pa.int64() if kind == "long" else pa.float64())])

    def run(batches):
        total = None
        for batch in batches:
            _, values = usable(batch.column(0), width)
            if len(values):
                made = work(values)
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel(), schema.field(1).type)], schema=schema)

    parts = vectors.mapInArrow(run, f"place int, part {kind}")
    return parts.groupBy("place").agg(F.sum("part").alias("total")).toArrow().sort_by("place")["total"].to_numpy()


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns from all usable vectors: those of the most frequent length whose components are all finite.

    Sums of whole-number vectors are exact. Components without any variance
    cannot be scaled and are left out, so there may be fewer than asked for;
    there are none without vectors.
    """
    vectors, width = df.select(column), vector_width(df, column)
    whole = isinstance(df.schema[column].dataType.elementType, IntegralType)
    count = lambda values: np.append(values.sum(axis=0), len(values))
    sums = _add_up(vectors, width, count, "long" if whole else "double") if width else np.empty(0)
    if not len(sums):
        return Whitening(0, np.zeros(width), np.empty((width, 0)), np.empty(0))
    model = Whitening(int(sums[-1]), sums[:-1], np.empty((width, 0)), np.empty(0))
    n, centred = model.n, model.centred
    total = float(_add_up(vectors, width, lambda values: np.array([(centred(values) ** 2).sum()]))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def multiply(values: np.ndarray) -> np.ndarray:
            block = centred(values)
            return block.T @ (block @ columns)

        return _add_up(vectors, width, multiply).reshape(columns.shape) / n

    if total == 0:
        return model
    values, axes = leading_eigenpairs(product, width, components)
    varied = values > 1e-12 * total
    return Whitening(n, model.sums, axes[:, varied] / np.sqrt(values[varied]), values[varied] / total)


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Adds ``whitened`` (its components by falling variance) to every row; null where the vector is not usable.

    An input column of that name is replaced.
    """
    df = df.select(*(F.col(f"`{name}`") for name in df.columns if name.lower() != "whitened"))
    at, width = df.columns.index(column), len(model.sums)

    def run(batches):
        for batch in batches:
            rows, values = usable(batch.column(at), width)
            made = np.full(batch.num_rows, None, object)
            made[rows] = list(model.centred(values) @ model.axes) if len(rows) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.list_(pa.float64()))], names=[*batch.schema.names, "whitened"])

    return df.mapInArrow(run, StructType([*df.schema, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at the worst entry."""
    size = model.axes.shape[1]
    if not size:
        return 0.0

    def products(values: np.ndarray) -> np.ndarray:
        whitened = model.centred(values) @ model.axes
        return whitened.T @ whitened

    covariance = _add_up(df.select(column), len(model.sums), products).reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())
