"""Embedding whitening on the strongest principal components.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a time,
from the centred rows. A Jacobi-Davidson iteration finds its largest eigenvalues: it
solves projected correction equations by a few steps of MINRES, widens a small subspace by
the corrections, and stops correcting a component once its residual is down to
double precision.

Components are found from distinct points, so copies don't weigh in; every usable
row is then projected. Rows whose vector is null, holds null or non-finite entries, or has
another length than most don't take part; zero vectors do. A component without variance can't be
whitened and is left out, so tables with fewer than two different points give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.common import read_table, staged
from quillstack.llm.vectors import common_length

Product = Callable[[np.ndarray], np.ndarray]

#: Steps of the inner solver for each correction.
INNER_STEPS = 3
#: Components of the subspace, per wanted one, at which it is cut back, and after that.
WIDEST, NARROWEST = 16, 4
#: Residuals count as zero below this share of the largest eigenvalue, times the root of the vectors' length.
PRECISION = 2e-14


class Components(NamedTuple):
    """Points fitted on, their sums by dimension, total variance, and per component variance and direction."""

    n: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float


def points_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("point")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(points: DataFrame, width: int, of_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all points of a matrix with ``width`` columns that ``of_batch`` gives for some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(points_of(b)) for b in batches if len(b))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)], ["row", *names])

    names = [f"v{i}" for i in range(width)]
    rows = (
        points.select("point").mapInArrow(partial, ", ".join(["row int", *(f"{v} double" for v in names)]))
        .groupBy("row").agg(*(F.sum(v).alias(v) for v in names)).collect()
    )
    return np.array([r[1:] for r in sorted(rows)])


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``new`` adds to ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES steps on (I - QQ')(A - value I)(I - QQ') t = -residual for each column, Q being ``found``."""

    def outside(v: np.ndarray) -> np.ndarray:
        return v - found @ (found.T @ v)

    v = outside(-residuals)
    length = left = np.linalg.norm(v, axis=0)
    v = v / length
    t = before = step = last_step = np.zeros_like(v)
    coupling = sine = last_sine = np.zeros(v.shape[1])
    cosine = last_cosine = np.ones(v.shape[1])
    for _ in range(INNER_STEPS):
        av = outside(product(v) - values * v) - coupling * before
        own = (v * av).sum(axis=0)
        av = av - own * v
        following = np.linalg.norm(av, axis=0)
        diagonal = cosine * own - last_cosine * sine * coupling
        turned = np.maximum(np.hypot(diagonal, following), 1e-300)
        next_step = (v - last_sine * coupling * last_step - (sine * own + last_cosine * cosine * coupling) * step) / turned
        last_step, step = step, next_step
        last_cosine, cosine, last_sine, sine = cosine, diagonal / turned, sine, following / turned
        t = t + cosine * left * step
        left = -sine * left
        before, v, coupling = v, av / np.maximum(following, 1e-300), following
    return t


def largest_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix
    with ``size`` rows, known only by its products."""
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, 2 * wanted))))[0]
    image = product(basis)
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = (image - basis * values)[:, :wanted]
        unlocked = np.linalg.norm(residuals, axis=0) > PRECISION * size**0.5 * values[0]
        if basis.shape[1] == size or not unlocked.any():
            return values[:wanted], basis[:, :wanted]
        if basis.shape[1] > WIDEST * wanted:
            basis, image = basis[:, :NARROWEST * wanted], image[:, :NARROWEST * wanted]
        new = orthonormal(corrections(product, basis[:, :wanted], values[:wanted][unlocked], residuals[:, unlocked]), basis)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(basis.shape[1]).normal(size=(size, 1)), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def fit(points: DataFrame, size: int, wanted: int) -> Components:
    """The strongest components of ``points`` (point: array<long> of ``size`` entries), each row counting once."""
    n = points.count()
    sums = points.select(F.posexplode("point")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = np.array([r[1] for r in sums], np.int64)
    if n < 2 or not size:
        return Components(n, sums, 0.0, np.zeros(0), np.zeros((size, 0)), 0.0)
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        def of_batch(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ directions)

        return summed(points, directions.shape[1], of_batch) / n

    trace = float(summed(points, 1, lambda rows: ((rows - mean) ** 2).sum(axis=0)[:, None]).sum() / n)
    values, directions = largest_eigenpairs(product, size, wanted)
    real = values > 1e-12 * trace
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Components(n, sums, trace, values, directions, error)


def project(points: DataFrame, components: Components) -> DataFrame:
    """A row per row of ``points`` (id, point) and component: ``id``, ``component`` from 1, ``deviation``
    (exact squared distance of n times the point from the sums) and ``whitened``.

    Fails when a deviation doesn't fit a long."""
    n, sums = components.n, components.sums
    scaled, count = components.directions / np.sqrt(components.variances), len(components.variances)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = points_of(batch)
            if ((n * (rows - sums / n)) ** 2).sum(axis=1).max() > 9.2e18:
                raise OverflowError("a squared deviation doesn't fit 64 bits")
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(rows)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                "deviation": pa.array(np.repeat(((n * rows - sums) ** 2).sum(axis=1), count)),
                "whitened": pa.array(((rows - sums / n) @ scaled).ravel()),
            })

    schema = f"id {points.schema['id'].dataType.simpleString()}, component int, deviation long, whitened double"
    return (points if count else points.limit(0)).select("id", "point").mapInArrow(rows_of, schema)


def embedding_whitening(spark: SparkSession, data_dir: str, wanted: int = 4, scale: int = 256) -> DataFrame:
    """Every embedding on the four strongest components, whitened. Entries are rounded down to
    1/``scale``, so that counts, sums and deviations are exact."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite)
    size = common_length(usable)
    points = usable.where(F.size("vector") == size).select(
        F.col("vec_id").alias("id"), F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("point")
    )
    found = fit(staged(points.select("point").distinct(), "points"), size, wanted)
    explained = F.element_at(F.lit([float(v / found.trace) for v in found.variances] or [0.0]), F.col("component"))
    return project(points, found).select(
        F.col("id").alias("vec_id"), "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
