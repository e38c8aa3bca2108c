"""Principal components and whitening of embeddings, by shifted Cholesky QR.

The centred vectors form a tall matrix. Each pass over the table sums the
products of its columns (a small square matrix), factors that sum by
Cholesky, and divides the rows by the triangular factor. The first factor
comes from a slightly shifted sum, so it exists for any data; each further
pass makes the columns more nearly orthogonal. The product of all factors is
the R of a QR decomposition, whose singular value decomposition gives the
components without the loss of digits that a single covariance brings.

Only sums with one cell per pair of dimensions leave the executors.

Vectors that are null or hold null or non-finite numbers are left out.
Vectors of different lengths can't be compared, so each length is whitened
for itself. Repeated vectors count as often as they occur. Directions in
which the vectors don't vary have no components: a single vector, or equal
ones, give no rows. Numbers are expected within a few billions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import table
from marquee.session import ship_package

# Numbers become whole: SCALE steps a unit, moved by OFFSET.
SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# A column counts as orthogonal to the others, or as zero, within this.
TOLERANCE = 1e-12
MOST_PASSES = 10
LARGEST_LONG = 2**63 - 1

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)

Rows = Callable[[np.ndarray], np.ndarray]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the numbers as whole steps, of all usable vectors."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long") + OFFSET)
    return vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", steps.alias("x")
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, of: Rows, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all batches of ``of(batch)``, an array of ``shape``.

    Every task adds up its own batches; Spark adds the tasks' sums cell by
    cell, so the driver gets one value a cell however many tasks there are.
    """
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_matrix(batch)) for batch in batches if batch.num_rows), np.zeros(shape, dtype))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)), dtype)
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(shape)


def triangular_factor(vectors: DataFrame, centred: Rows, size: int) -> np.ndarray:
    """R of the QR decomposition of the centred rows, divided by the root of their number."""
    factor = np.eye(size)
    for number in range(MOST_PASSES):
        def gram(x: np.ndarray, factor=factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, centred(x).T)
            return rows @ rows.T

        products = summed(vectors, gram, (size, size), "double")
        products = (products + products.T) / 2
        spread = np.linalg.eigvalsh(products)
        if not spread[-1] > 0:
            return np.zeros((size, size))
        shift = 11 * size * (size + 1) * np.finfo(float).eps * spread[-1]
        # Later passes need the shift only where some direction has no variance.
        needed = shift if number == 0 or spread[0] < shift else 0.0
        factor = np.linalg.cholesky(products + needed * np.eye(size)).T @ factor
        if np.all(np.minimum(np.abs(spread - 1), np.abs(spread)) < TOLERANCE * size):
            break
    return factor


def _whitened(vectors: DataFrame, size: int, components: int) -> DataFrame | None:
    """``WHITENED`` rows of vectors that all have ``size`` numbers."""
    n = vectors.count()
    sums = summed(vectors, lambda x: x.sum(0), (size,), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    _, spread, directions = np.linalg.svd(triangular_factor(vectors, lambda x: centred(x) / np.sqrt(n), size))
    variances = spread**2
    used = [k for k in range(min(components, size)) if variances[k] > variances[0] * size * np.finfo(float).eps]
    if not used:
        return None
    explained = variances / variances.sum()
    project = directions[used].T / spread[used]

    def products(x: np.ndarray) -> np.ndarray:
        values = centred(x) @ project
        return values.T @ values

    covariance = summed(vectors, products, (len(used), len(used)), "double") / n
    error = float(np.abs(covariance - np.eye(len(used))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                ids = np.repeat(np.arange(batch.num_rows), len(used))
                per_component = [np.tile(v, batch.num_rows) for v in (np.array(used, np.int32) + 1, explained[used])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(ids)), pa.array(per_component[0]),
                        pa.array(np.full(len(ids), n)), deviations(n * x - sums).take(pa.array(ids)),
                        pa.array((centred(x) @ project).ravel()), pa.array(per_component[1]),
                        pa.array(np.full(len(ids), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(rows, WHITENED)


def deviations(apart: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null where it is beyond a long."""
    if float(np.abs(apart).max()) ** 2 * apart.shape[1] < LARGEST_LONG / 2:
        return pa.array((apart * apart).sum(1))
    exact = (apart.astype(object) ** 2).sum(1)
    return pa.array([int(v) if v <= LARGEST_LONG else None for v in exact], pa.int64())


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's whitened values on the leading components.

    ``vectors`` has ``vec_id`` and ``embedding``. ``deviation`` is the exact
    squared distance from the mean, times the square of ``n`` vectors;
    ``explained`` is the component's share of all variance, and
    ``identity_error`` tells how far the whitened values' covariance is from
    the identity.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors)
    sizes = sorted(r[0] for r in whole.select(F.size("x")).distinct().collect())
    parts = [_whitened(whole.filter(F.size("x") == size), size, components) for size in sizes]
    empty = vectors.sparkSession.createDataFrame([], WHITENED)
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None] or [empty])


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``embeddings`` on their eight leading components, whitened."""
    return whitened(table(spark, folder, "embeddings"))
