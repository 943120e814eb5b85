"""Whitened embeddings: the strongest common directions of all vectors, each on a scale of its own.

The directions are the leading eigenvectors of the covariance of the distinct vectors. They are
found by the Jacobi-Davidson method (Sleijpen and Van der Vorst, "A Jacobi-Davidson iteration
method for linear eigenvalue problems", 1996), which never forms the covariance. It only asks for
products with it, and a product is one pass over the vectors in Spark:

1. In the subspace searched so far, the best approximate pairs are taken (Rayleigh-Ritz).
2. A pair whose residual is down to double precision is locked: it gets no further corrections.
3. For each open pair, a correction equation on the complement of all approximations is solved
   roughly by a few steps of MINRES. The equations are solved side by side, so they share passes.
4. The corrections widen the subspace.

Only matrices with one row for each dimension reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import complete, in_steps, table
from linkqa.session import stored

#: A residual this small, beside the largest eigenvalue, counts as double precision.
PRECISION = 1e-13
#: MINRES steps for a correction; more make it better, but each is a pass over the vectors.
INNER = 3
#: Directions in the first subspace and in the largest, for each pair that is wanted.
FIRST, MOST = 8, 16
#: Rounds without a smaller residual after which rounding is taken to hide all progress.
PATIENCE = 10
#: Vectors in a stored block.
BLOCK = 4096

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions x of product(x) = right, for the columns of ``right`` side by side."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / np.where(b == 0, 1, b)  # what is divided by zero is zero itself

    size = np.linalg.norm(right, axis=0)
    left, x = size.copy(), np.zeros_like(right)
    before, now = np.zeros_like(right), over(right, size)
    step_before, step = np.zeros_like(right), np.zeros_like(right)
    cos_before, cos = np.ones_like(size), np.ones_like(size)
    sin_before, sin = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        new = product(now)
        own = (now * new).sum(axis=0)
        new -= own * now + size * before
        next_size = np.linalg.norm(new, axis=0)
        # the next column of the triangular factor, by the two last rotations and a new one
        turned = cos * own - cos_before * sin * size
        length = np.hypot(turned, next_size)
        direction = now - (sin * own + cos_before * cos * size) * step - sin_before * size * step_before
        step_before, step = step, over(direction, length)
        cos_before, cos, sin_before, sin = cos, over(turned, length), sin, over(next_size, length)
        x += cos * left * step
        left = -sin * left
        before, now, size = now, over(new, next_size), next_size
    return x


def leading_pairs(product: Product, d: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns, of a symmetric
    matrix with d rows and no negative eigenvalue, given by its products."""
    k = min(d, k)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(d, min(d, FIRST * k))))[0]
    image, best, waited = product(basis), np.inf, 0
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        pairs = basis @ turn[:, :k]
        residuals = image @ turn[:, :k] - pairs * values[:k]
        sizes = np.linalg.norm(residuals, axis=0)
        still_open = np.flatnonzero(sizes > PRECISION * values[0])
        waited = 0 if sizes.max() < best else waited + 1
        best = min(best, sizes.max())
        if not len(still_open) or basis.shape[1] == d or waited == PATIENCE:
            return values[:k], pairs

        def outside(x: np.ndarray) -> np.ndarray:
            return x - pairs @ (pairs.T @ x)

        def shifted(x: np.ndarray) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * values[still_open])

        if basis.shape[1] + len(still_open) > max(MOST * k, FIRST * k + k):
            basis, image = basis @ turn[:, : 2 * k], image @ turn[:, : 2 * k]
        if basis.shape[1] + len(still_open) >= d:
            new = np.linalg.qr(basis, mode="complete")[0][:, basis.shape[1] :]  # all that is left
        else:
            new = minres(shifted, -outside(residuals[:, still_open]), INNER)
            for _ in range(2):  # once more, against rounding
                new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Distinct vectors as matrices of up to BLOCK rows, in the smallest whole numbers that hold
    them: size, kind, data and the sums of the columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            rows = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1)
            kind = np.result_type(np.min_scalar_type(rows.min()), np.min_scalar_type(rows.max()), np.int8)
            sums = rows.sum(axis=0, dtype=object if kind.itemsize > 4 else np.int64)
            yield pa.RecordBatch.from_pylist(
                [{"size": b.num_rows, "kind": kind.str, "data": rows.astype(kind).tobytes(), "sums": [str(s) for s in sums]}]
            )

    return stored(vectors.mapInArrow(pack, "size long, kind string, data binary, sums array<string>"))


@dataclass
class Whitening:
    """What whitening learns from ``n`` distinct vectors: sums and variance of their columns, and
    the components with their variances."""

    n: int
    sums: list[int]
    variance: float
    components: np.ndarray
    values: np.ndarray
    identity_error: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Each row on each component. The mean goes first, by whole numbers."""
        mean = np.array([s / self.n for s in self.sums])
        return (rows - mean) @ self.components / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row, the sum of (n * x - sum)^2 over the columns, exact up to a long's limit."""
        largest = self.n * max(1, int(np.abs(rows.astype(float)).max(initial=0)) + 1) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * largest**2 < 2**63 else object
        away = rows.astype(kind) * self.n - np.array(self.sums, kind)
        return [min(int(x), 2**63 - 1) for x in (away * away).sum(axis=1)]


def fit(vectors: DataFrame, k: int) -> Whitening | None:
    """Learn from the distinct rows of ``vectors``, whose one column has whole numbers in arrays of
    equal length. None if no two rows differ. Components without variance are left out."""
    blocks = _blocks(vectors.distinct())
    sums = blocks.select("size", F.posexplode("sums").alias("i", "s")).groupBy("i")
    sums = sorted(sums.agg(F.sum("size"), F.sum(F.col("s").cast("decimal(38,0)"))).collect())
    if not sums or sums[0][1] < 2:
        return None
    n, sums = sums[0][1], [int(s) for *_, s in sums]
    mean, d = np.array([s / n for s in sums]), len(sums)

    def mean_of(part: Product, width: int) -> np.ndarray:
        """The sum of ``part`` over the centred blocks, divided by n."""
        names = [f"v{j}" for j in range(width)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for row in (r for b in batches for r in b.to_pylist()):
                found = part(np.frombuffer(row["data"], row["kind"]).reshape(-1, d) - mean)
                total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names=["i", *names])

        added = blocks.select("kind", "data").mapInArrow(run, "i long, " + ", ".join(f"{v} double" for v in names))
        return np.array([r[1:] for r in sorted(added.groupBy("i").agg(*map(F.sum, names)).collect())]) / n

    variance = float(mean_of(lambda x: np.square(x).sum(axis=0)[:, None], 1).sum())
    values, components = leading_pairs(lambda t: mean_of(lambda x: x.T @ (x @ t), t.shape[1]), d, k)
    real = values > d * np.finfo(float).eps * variance
    values, components = values[real], components[:, real]
    if not len(values):
        return None
    # of the two signs, the one that makes the largest entry positive
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(values))])

    def square(x: np.ndarray) -> np.ndarray:
        white = x @ components / np.sqrt(values)
        return white.T @ white

    error = float(np.abs(mean_of(square, len(values)) - np.eye(len(values))).max())
    return Whitening(n, sums, variance, components, values, error)


def whiten(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the k leading components, one row for each: vec_id, component (from 1), n,
    deviation, whitened, explained, identity_error.

    n is the number of distinct vectors, deviation the squared distance from their mean, times n^2,
    explained the component's share of all variance, and identity_error how far the whitened
    distinct vectors are from unit covariance.

    Components are taken down to whole steps. Rows without a vector, or with an entry that is null
    or not finite, take no part; nor do those with another number of dimensions than most (of
    equally frequent numbers the largest counts). Repeated rows and rows without an id are whitened
    like others. There are fewer components if the vectors have fewer dimensions or differ in fewer,
    and no rows at all if no two vectors differ.
    """
    usable = vectors.where(complete(vector_col) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), in_steps(vector_col).alias("vector")
    )
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    most = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    usable = usable.where(F.size("vector") == (most["d"] if most else 0))
    found = fit(usable.select("vector"), k)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shares = found.values / found.variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(shares)
        for b in batches:
            rows = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": b.column(0).take(pa.array(np.repeat(np.arange(b.num_rows), m))),
                    "component": pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), b.num_rows)),
                    "n": pa.array(np.full(m * b.num_rows, found.n)),
                    "deviation": pa.array(np.repeat(np.array(found.deviations(rows), np.int64), m)),
                    "whitened": pa.array(found(rows).ravel()), "explained": pa.array(np.tile(shares, b.num_rows)),
                    "identity_error": pa.array(np.full(m * b.num_rows, found.identity_error)),
                }
            )

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(table(spark, root, "embeddings"), 4)
