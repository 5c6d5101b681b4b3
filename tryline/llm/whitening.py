"""Embedding whitening: vectors turned and scaled so that their components are uncorrelated with variance 1.

Entries are counted in whole steps of 1/64, so every sum is an exact integer.
Tasks only ever add up squares: those of each centred dimension and those of
the sum of each pair of dimensions. As var(a + b) = var(a) + var(b) + 2 cov(a, b),
differences of these variances give all covariances, without a rounding error
before the last division. What leaves a task grows with the square of the
dimensions, never with the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS, SHIFT = 64, 1_000_000
#: Entries count up to this many steps from 0; embeddings stay far below.
FARTHEST = 1 << 40
ROWS = 4096


def blocks(batches, vector: str, size: int):
    """Row batches of a few thousand vectors, each with its entries in whole steps: rows x size."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            values = part.column(vector).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            yield part, np.clip(np.floor(values * STEPS), -FARTHEST, FARTHEST).astype(np.int64) + SHIFT


def exact(values: np.ndarray, largest: int) -> np.ndarray:
    """The values as 64-bit integers where results up to ``largest`` fit, else as Python's unbounded ones."""
    return values if largest < 1 << 62 else values.astype(object)


def totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of the numbers that ``measure`` makes of a block; one row a number and task is shuffled."""
    def count(batches):
        total = 0
        for _, steps in blocks(batches, "vector", size):
            total = total + measure(steps).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))], names=["place", "total"])

    rows = vectors.select("vector").mapInArrow(count, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [int(r["total"]) for r in sorted(rows)]


class Whitening:
    """The fitted turn: ``matrix`` has a column for each component, ``middle`` is the rounded mean that sums are taken from."""

    def __init__(self, n: int, middle: np.ndarray, rest: list[int], squares: list[int], components: int):
        size = len(middle)
        self.n, self.middle, self.rest = n, middle, np.array(rest, object)
        i, j = np.triu_indices(size, 1)
        # n * n times a variance, from the sum and the sum of squares of centred whole numbers.
        spread = [n * s - r * r for s, r in zip(squares, [*rest, *(self.rest[i] + self.rest[j])])]
        own, joint = spread[:size], spread[size:]
        covariance = np.diag([s / n**2 for s in own])
        covariance[i, j] = covariance[j, i] = [(s - own[a] - own[b]) / (2 * n**2) for s, a, b in zip(joint, i, j)]
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
        trace = np.trace(covariance)
        self.varies = values > max(trace, 0) * size * 1e-15
        self.explained = values / trace if trace > 0 else np.zeros(len(values))
        self.matrix = directions / np.sqrt(np.where(self.varies, values, np.inf))
        self.identity_error: float | None = None

    def apart(self, steps: np.ndarray) -> np.ndarray:
        """n times each entry's distance from the mean, exact."""
        near = steps - self.middle
        largest = int(np.abs(near).max(initial=0)) * self.n + max(map(abs, self.rest))
        return exact(near, largest) * self.n - exact(self.rest.astype(np.int64) if largest < 1 << 62 else self.rest, largest)

    def components(self, steps: np.ndarray) -> np.ndarray:
        return (self.apart(steps) / self.n).astype(float) @ self.matrix

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Sum of the squares of ``apart`` for each vector; None beyond 64 bits."""
        apart = self.apart(steps)
        largest = int(np.abs(apart).max(initial=0)) ** 2 * len(self.middle)
        sums = (exact(apart, largest) ** 2).sum(axis=1).tolist()
        return [s if s < 1 << 63 else None for s in sums]


def usable(rows: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """Rows with a vector of the usual length and finite entries only, that length, and how many rows there are."""
    x = F.col(vector)
    whole = rows.where(x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    sizes = whole.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    return whole.where(F.size(x) == size), size, n


def fit(vectors: DataFrame, size: int, n: int, components: int) -> Whitening:
    """The whitening of all ``vectors`` (column vector), with its measured error."""
    sums = totals(vectors, size, lambda steps: exact(steps, FARTHEST * 2 * ROWS).sum(axis=0))
    middle = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, middle)]

    def squares(steps):
        near = steps - middle
        near = exact(near, (2 * int(np.abs(near).max(initial=0))) ** 2 * ROWS)
        pairs = [((near[:, i:i + 1] + near[:, i + 1:]) ** 2).sum(axis=0) for i in range(size)]
        return np.concatenate([(near ** 2).sum(axis=0), *pairs])

    model = Whitening(n, middle, rest, totals(vectors, size, squares), components)
    k = len(model.varies)

    def moments(batches):
        total = np.zeros((k + 1, k))
        for _, steps in blocks(batches, "vector", size):
            z = model.components(steps)
            total += np.vstack([z.sum(axis=0), z.T @ z])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    rows = vectors.select("vector").mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    mean, products = np.split(np.array([r["total"] for r in sorted(rows)]).reshape(k + 1, k) / n, [1])
    error = products - mean.T @ mean - np.eye(k)
    error = error[np.ix_(model.varies, model.varies)]
    model.identity_error = float(np.abs(error).max()) if error.size else None
    return model


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """A row for each vector and component, with the vector's place on that component in ``whitened``.

    Components are numbered from 1 by falling variance, as many as there are
    dimensions but ``components`` at most. ``explained`` is a component's share of all variance,
    ``deviation`` the exact sum over dimensions of (n * x - sum of x) squared, with x in steps of 1/64,
    or NULL where it passes 64 bits. ``identity_error`` says how far the
    covariance of all results is from the identity at most. Rows whose vector is
    NULL, empty, of another length than most, or holds NULL or non-finite entries are
    left out. A component along which nothing varies has NULL in ``whitened``. Repeated
    rows count each time; other columns are ignored.
    """
    kind = rows.schema[key].dataType
    vectors, size, n = usable(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    schema = T.StructType([
        T.StructField(key, kind), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    model = fit(vectors, size, n, components)

    def turn(batches):
        k = len(model.varies)
        for part, steps in blocks(batches, "vector", size):
            row = np.repeat(np.arange(len(steps)), k)
            flat = np.tile(~model.varies, len(steps))
            yield pa.RecordBatch.from_arrays([
                part.column("key").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(steps))),
                pa.array(np.full(len(row), n)), pa.array(model.deviations(steps), pa.int64()).take(pa.array(row)),
                pa.array(model.components(steps).ravel(), mask=flat), pa.array(np.tile(model.explained, len(steps))),
                pa.array([model.identity_error] * len(row), pa.float64())], names=schema.names)

    return vectors.mapInArrow(turn, schema)
