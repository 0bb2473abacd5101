"""Whiten embeddings by the exact characteristic polynomial of their scatter.

Embeddings are put on an integer grid, so their scatter matrix is exact whatever the
order in which tasks add it up. Its characteristic polynomial follows modulo many
primes, each by Hessenberg reduction in a task of its own, and the Chinese remainder
theorem joins the residues to the true integer coefficients. All roots of a scatter's
polynomial are real, so the sign changes of the polynomial shifted to a point count the
roots beyond it (Descartes' rule is exact there), repeated ones included. Bisection on
these counts isolates the largest roots to many more digits than a double holds, and
inverse iteration with as many digits gives the components.

What reaches the driver depends on the number of dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: Steps of the integer grid in a unit, and what is added to keep numbers positive.
GRID, OFFSET = 1024, 100_000
#: Grid numbers further out count as this, so that sums of squares fit three limbs.
_LARGEST = 1 << 50
_LIMB = 40
#: Binary digits after the point of an eigenvalue of the scatter.
_ROOT_BITS = 160


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: row i of ``components`` is the direction with ``eigenvalues[i]``."""

    n: int
    #: Per dimension, the sum over all vectors on the grid, without the offset.
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    #: Each component's share of the total variance.
    explained: np.ndarray

    def apply(self, grid: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (grid - mean) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviation(self, grid: np.ndarray) -> list[int]:
        """Squared distances from the mean, times ``n ** 2``, exact."""
        reach = self.n * int(np.abs(grid).max(initial=0)) + max(map(abs, self.sums))
        exact = np.int64 if len(self.sums) * reach ** 2 < 1 << 63 else object
        return ((grid.astype(exact) * self.n - np.array(self.sums, exact)) ** 2).sum(1).tolist()


def on_grid(batch: pa.RecordBatch, dimensions: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and grid numbers (without the offset) of the vectors with only finite entries."""
    vectors = batch.column("embedding")
    whole = np.asarray(vectors.value_lengths().fill_null(-1)) == dimensions
    ids, vectors = batch.column("vec_id").filter(pa.array(whole)), vectors.filter(pa.array(whole))
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(entries).all(1)
    grid = np.clip(np.floor(entries[finite] * GRID), -_LARGEST, _LARGEST).astype(np.int64)
    return ids.filter(pa.array(finite)), grid


def exact_square(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python integers. Products of 20-bit limbs are exact as doubles."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for part in np.array_split(rows, len(rows) // 4096 + 1):
        limbs = []
        while part.any() and not (part == -1).all():
            limbs.append((part & 0xFFFFF).astype(float))
            part = part >> 20
            if len(limbs) == 3:
                break
        limbs.append(part.astype(float))
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def _scatter_sums(dimensions: int):
    """Per task, sums of products (upper triangle) and of entries (row -1), in limbs of 40 bits."""
    upper = np.triu_indices(dimensions)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(dimensions, object), np.zeros((dimensions,) * 2, object)
        for batch in batches:
            _, grid = on_grid(batch, dimensions)
            n, sums, squares = n + len(grid), sums + grid.astype(object).sum(0), squares + exact_square(grid)
        if n:
            values = np.concatenate([[n], sums, squares[upper]])
            limbs = [values & (1 << _LIMB) - 1, values >> _LIMB & (1 << _LIMB) - 1, values >> 2 * _LIMB]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values))), *[pa.array(x.astype(np.int64)) for x in limbs]],
                names=["at", "low", "middle", "high"])
    return add_up


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums per dimension and ``n ** 2`` times the covariance, all exact."""
    added = (vectors.select("vec_id", "embedding").mapInArrow(_scatter_sums(dimensions), "at long, low long, middle long, high long")
             .groupBy("at").agg(F.sum("low"), F.sum("middle"), F.sum("high")).collect())
    values = [low + (middle << _LIMB) + (high << 2 * _LIMB) for _, low, middle, high in sorted(added)]
    if not values:
        return 0, [], np.zeros((0, 0), object)
    n, sums, upper = values[0], np.array(values[1:dimensions + 1], object), np.triu_indices(dimensions)
    squares = np.zeros((dimensions,) * 2, object)
    squares[upper] = values[dimensions + 1:]
    squares.T[upper] = values[dimensions + 1:]
    return n, sums.tolist(), n * squares - np.outer(sums, sums)


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2 ** 31) whose product exceeds ``product``."""
    small = np.arange(2, math.isqrt(limit) + 1)
    small = small[[all(x % d for d in range(2, math.isqrt(x) + 1)) for x in small.tolist()]]
    found, reached, x = [], 1, limit
    while reached <= product:
        x -= 1
        if (x % small).all():
            found.append(x)
            reached *= x
    return found


def characteristic_polynomial(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime ``p``, from the constant upwards; ``matrix`` holds residues."""
    h, size = matrix.astype(np.int64) % p, len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1 + below[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(1)) % p
    # Row k: the polynomial of the leading k rows and columns.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weight, step = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = h[i, k] * step % p
            step = step * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weight[:, None] * leading[:k + 1] % p).sum(0)) % p
    return leading[size]


def exact_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Characteristic polynomial of a scatter matrix, from the constant upwards."""
    size = len(matrix)
    # Coefficients are sums of products of eigenvalues, none of them negative.
    bound = (1 + int(np.trace(matrix)) // size + 1) ** size
    primes = primes_below(1 << 31, 2 * bound)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in frame["id"]:
                found = characteristic_polynomial(shared.value % primes[i], primes[i])
                yield pd.DataFrame({"id": [i], "residues": [found.tolist()]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInPandas(reduce, "id long, residues array<long>").collect()
    modulus, result = 1, [0] * (size + 1)
    for i, residues in found:
        p, inverse = primes[i], pow(modulus, -1, primes[i])
        result = [c + modulus * ((r - c) * inverse % p) for c, r in zip(result, residues)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in result]


def _beyond(polynomial: list[int], at: int) -> int:
    """Number of roots above ``at``: sign changes of the polynomial shifted there."""
    shifted, rest = [], polynomial[::-1]
    while rest:
        for i in range(1, len(rest)):
            rest[i] += at * rest[i - 1]
        shifted.append(rest.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots, falling, repeated ones repeated, times ``2 ** _ROOT_BITS``.

    ``polynomial`` is monic and has only real roots, none negative.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    degree = len(polynomial) - 1 - zeros
    scaled = [c << _ROOT_BITS * (degree - i) for i, c in enumerate(polynomial[zeros:])]
    if not degree:
        return []
    top = 1 - scaled[-2]
    found, spans = [], [(0, top, degree, 0)]
    while spans and len(found) < count:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        if above_low - above_high == 1:
            # A single root: the polynomial's sign tells on which side it is.
            value = 0
            for c in reversed(scaled):
                value = value * middle + c
            above = above_high + (value != 0 and (value < 0) == (above_low % 2 == 1))
        else:
            above = _beyond(scaled, middle)
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors for a root from ``largest_roots``, by inverse iteration."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = len(str(np.trace(matrix))) + _ROOT_BITS // 3 + 30
        # Half a step beside the root: such a fraction is never an eigenvalue of integers.
        shift = Decimal(2 * root - 1) / (1 << _ROOT_BITS + 1)
        rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        rows[np.diag_indices(size)] -= shift
        rng, found = np.random.default_rng(size), []
        start = np.array([[Decimal(int(x)) for x in row] for row in rng.integers(1, 1000, (size, count))], object)
        rows = np.concatenate([rows, np.array([[Decimal(int(i == j)) for j in range(size)] for i in range(size)], object)], 1)
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k:] = rows[k, k:] / rows[k, k]
            others = np.arange(size) != k
            rows[others, k:] -= np.outer(rows[others, k], rows[k, k:])
        inverse = rows[:, size:]
        for i in range(count):
            v = start[:, i]
            for _ in range(3):
                v = inverse @ v
                for other in found:
                    v = v - other * (other @ v)
                v = v / (v @ v).sqrt()
            found.append(v)
        return np.array([[float(x) for x in v] for v in found])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors (``vec_id, embedding``) that hold only finite entries.

    Vectors of another length than most are left out too. Components without any
    variance don't exist, so there can be fewer than asked for. None if nothing is left.
    """
    spark = vectors.sparkSession
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("d")).count()
    usual = lengths.orderBy(F.desc("count"), "d").first()
    n, sums, matrix = scatter(vectors, usual["d"]) if usual else (0, [], None)
    if not n:
        return None
    roots = largest_roots(exact_polynomial(spark, matrix), components)
    distinct = sorted(set(roots), reverse=True)
    shared = spark.sparkContext.broadcast(matrix)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in frame["id"]:
                found = null_vectors(shared.value, distinct[i], roots.count(distinct[i]))
                yield pd.DataFrame({"id": [i], "vectors": [found.ravel().tolist()]})

    solved = sorted(spark.range(0, len(distinct), 1, max(1, len(distinct))).mapInPandas(solve, "id long, vectors array<double>").collect())
    total = int(np.trace(matrix)) << _ROOT_BITS
    return Whitening(n, sums, np.array([r / (n * n << _ROOT_BITS) for r in roots]),
                     np.array([x for _, v in solved for x in v]).reshape(-1, len(sums)),
                     np.array([r / total for r in roots]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest deviation."""
    size = len(model.eigenvalues)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            white = model.apply(on_grid(batch, len(model.sums))[1])
            products += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.ravel())], names=["at", "total"])

    added = vectors.select("vec_id", "embedding").mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    covariance = np.array([x for _, x in sorted(added)]).reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit a whitening to all vectors and apply it: one row per vector and component.

    Components are numbered from 1 by falling variance. ``deviation`` is the vector's
    squared distance from the mean on the integer grid, times ``n ** 2``. Rows without
    finite vectors are left out, as ``fit_whitening`` does; other columns are ignored and
    repeated rows are repeated. An empty table gives an empty result, and so do vectors
    that are all equal, since they have no direction of variance.
    """
    model = fit_whitening(vectors, components)
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error, size = identity_error(vectors, model), len(model.eigenvalues)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grid = on_grid(batch, len(model.sums))
            count = len(grid)
            row = pa.array(np.repeat(np.arange(count), size))
            deviation = pa.array([Decimal(x) for x in model.deviation(grid)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()).take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * size, model.n)), deviation.take(row), pa.array(model.apply(grid).ravel()),
                 pa.array(np.tile(model.explained, count)), pa.array(np.full(count * size, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(apply, WHITENED)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their eight main components; a deviation beyond a long is null."""
    found = whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
