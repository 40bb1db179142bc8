"""Whitening of vectors from an exact covariance, counted on bit planes.

Components become whole numbers. For each dimension, bit b of its numbers is
gathered over many rows into machine words, a bit plane. The product sum of two
dimensions is then the sum of 2^(a+b) times the ones that their planes a and b
share, which costs one AND and one popcount for 64 rows. All sums are exact, and
the covariance is centred in whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import read_texts

SCALE, SHIFT = 1024, 100_000
BLOCK_ROWS = 8192
COMPONENTS = 8
_LARGEST = 2.0**50  # larger components have no exact whole number here


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + SHIFT


def bit_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes of 64-bit words over the rows of non-negative ``numbers``, with the dimension and bit of each."""
    bits = [int(m).bit_length() for m in numbers.max(0)]
    words = -(-len(numbers) // 64)
    planes, dims, places = [np.empty((0, words), np.uint64)], [], []
    for b in range(max(bits)):
        used = np.flatnonzero(np.array(bits) > b)
        packed = np.packbits((numbers[:, used] >> b & 1).astype(bool), axis=0).T
        planes.append(np.pad(packed, ((0, 0), (0, words * 8 - packed.shape[1]))).copy().view(np.uint64))
        dims += used.tolist()
        places += [b] * len(used)
    return np.concatenate(planes), np.array(dims, np.int64), np.array(places, np.int64)


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and product sums of the columns of ``x``, as Python integers."""
    low = x.min(0)
    planes, dims, places = bit_planes(x - low)
    # Each sum of weighted counts fits 64 bits unless components spread very widely.
    kind = np.int64 if 2 * int(places.max(initial=0) + 1) + len(x).bit_length() < 63 else object
    weights = np.array([1 << int(b) for b in places], kind)
    half, diagonal, sums = np.zeros((x.shape[1],) * 2, kind), np.zeros(x.shape[1], kind), np.zeros(x.shape[1], kind)
    for p in range(len(planes)):
        shared = np.bitwise_count(planes[p] & planes[p:]).sum(1, dtype=np.int64).astype(kind)
        np.add.at(half[dims[p]], dims[p:], weights[p] * weights[p:] * shared)
        diagonal[dims[p]] += weights[p] ** 2 * shared[0]
        sums[dims[p]] += weights[p] * shared[0]
    products = (half + half.T - np.diag(diagonal)).astype(object)
    low, sums = low.astype(object), sums.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or empty, and every component a number of at most 2^50 either way."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= _LARGEST))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: number of fitted rows, exact sums, and unit components by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each
    eigenvalues: np.ndarray
    trace: float


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit on every usable vector, or return None if there is none.

    Vectors of another length than most are left out (of equally common lengths
    the larger counts). Tasks send exact partial sums, which Spark adds up; what
    reaches the driver is one number for each pair of dimensions. Components
    without variance are dropped.
    """
    sound = vectors.where(usable(column)).select(column)
    common = sound.groupBy(F.size(column).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims = common["dims"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            x = whole_numbers(_matrix(batch.column(0), dims))
            for at in range(0, len(x), BLOCK_ROWS):
                s, p = scatter(x[at:at + BLOCK_ROWS])
                n, total, products = n + len(x[at:at + BLOCK_ROWS]), total + s, products + p
        if n:
            i, j = np.triu_indices(dims)
            values = [n, *total, *products[i, j]]
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(np.concatenate(([-1], np.arange(dims), i)), pa.int32()),
                "j": pa.array(np.concatenate(([-1], np.full(dims, -1), j)), pa.int32()),
                "value": pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))})

    parts = sound.where(F.size(column) == dims).mapInArrow(sums, "i int, j int, value decimal(38,0)")
    found = {(r["i"], r["j"]): int(r["value"]) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    n, total = found[-1, -1], [found[i, -1] for i in range(dims)]
    centred = [[n * found[min(i, j), max(i, j)] - total[i] * total[j] for j in range(dims)] for i in range(dims)]
    covariance = np.array([[v / n**2 for v in row] for row in centred])
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1], components[:, ::-1]
    real = values > max(values[0], 0) * dims * np.finfo(float).eps
    return Whitening(n, total, components[:, real], values[real], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, *, column: str = "embedding", keep: tuple[str, ...] = ("vec_id",),
           components: int = COMPONENTS) -> DataFrame:
    """The ``keep`` columns, ``whitened`` (one number for each of the first components) and ``deviation``.

    ``deviation`` is the exact sum over dimensions of (n*x - S)^2, with S the fitted
    sums. Unusable vectors and those of another length give no row.
    """
    n, dims = fitted.n, len(fitted.sums)
    project = fitted.components[:, :components] / np.sqrt(fitted.eigenvalues[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = whole_numbers(_matrix(batch.column(len(keep)), dims))
            edges = np.stack((x.min(0), x.max(0))).astype(object) * n
            widest = max(np.abs(edges).max(), np.abs(edges - fitted.sums).max())
            kind = np.int64 if dims * widest**2 < 2**63 else object
            off = x.astype(kind) * n - np.array(fitted.sums, kind)
            deviation = (off * off).sum(1)
            flat = (off.astype(np.float64) / n @ project).ravel()
            bounds = np.arange(len(x) + 1, dtype=np.int32) * project.shape[1]
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(i) for i, name in enumerate(keep)},
                "whitened": pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                "deviation": pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0))})

    rows = vectors.where(usable(column) & (F.size(column) == dims)).select(*keep, column)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(keep)])
    return rows.mapInArrow(run, f"{kept}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity matrix."""
    w = [F.col("whitened")[i] for i in range(components)]
    entries = [F.abs(F.avg(w[i] * w[j]) - F.avg(w[i]) * F.avg(w[j]) - float(i == j))
               for i in range(components) for j in range(i, components)]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` whitened by a fit on all of them: one row for each of 8 components.

    ``deviation`` is null where it does not fit a long. Without two different vectors there are no rows.
    """
    vectors, schema = read_texts(spark, tables_dir, "embeddings"), (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    fitted = fit(vectors)
    if fitted is None or not len(fitted.eigenvalues):
        return spark.createDataFrame([], schema)
    rows = whiten(vectors, fitted)
    shares = [float(e) / fitted.trace for e in fitted.eigenvalues[:COMPONENTS]]
    error = identity_error(rows, len(shares))
    return rows.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.array(*map(F.lit, shares))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
