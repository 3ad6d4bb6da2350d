"""Whitening of vectors: principal components from shifted Cholesky QR, by passes over the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import run_dir, stored

_ORTHOGONAL = 1e-13
_MOST_PASSES = 8
_NO_VARIANCE = 1e-11
_EPS = float(np.finfo(np.float64).eps)
_LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """What a fit found, for vectors of one length.

    ``n`` distinct vectors with sums ``sums`` by dimension; ``components`` has
    one unit vector a row, by falling ``variances``; ``explained`` is each
    one's share of the total variance.  ``identity_error`` is the largest
    entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of rows along the components, each with variance 1 over the fitted vectors."""
        return (x - self.mean) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sums)**2 of each row of integers; null where it exceeds a 64-bit integer."""
        reach = max((self.n * max(abs(int(v)) for v in (x.min(), x.max())) + max(map(abs, self.sums))), 1) if x.size else 1
        kind = np.int64 if reach * reach * len(self.sums) < _LONG else object
        away = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [total if total < _LONG else None for total in (away * away).sum(axis=1).tolist()]


def whole_steps(vector: Column | str, steps: int = 256) -> Column:
    """Entries in whole steps of 1/``steps``, rounded down, as bigints; null for vectors that cannot be used.

    Unusable are null vectors and those with null, NaN or infinite entries.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _rows(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _gram(x: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the products of each prepared row's entries, as a ``size`` by ``size`` matrix.

    Each task sums its own rows; Spark adds the tasks' matrices up entry by
    entry, so the driver gets one matrix whatever the number of rows.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepare(_rows(batch.column(0), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "row"])

    entries = x.select("x").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row"))
    summed = entries.groupBy("i", "pos").agg(F.sum("col").alias("v")).toArrow()
    matrix = np.zeros((size, size))
    matrix[summed["i"].to_numpy(), summed["pos"].to_numpy()] = summed["v"].to_numpy()
    return (matrix + matrix.T) / 2


def _triangle(x: DataFrame, width: int, mean: np.ndarray) -> tuple[np.ndarray, float]:
    """Upper triangular R with R'R = X'X + ridge * I for the centred rows X, and the ridge.

    Each pass orthogonalises the rows by the R found so far, through a
    triangular solve, and takes the Cholesky factor of their Gram matrix; the
    factors multiply up to R.  The first pass adds a shift, so that it succeeds
    however close to singular the rows are.  The ridge stands for ``width`` more
    rows, a small multiple of the identity: it moves no component, adds the
    same known amount to every squared singular value, and keeps dimensions
    without variance from stopping the factorisation.
    """
    gram = _gram(x, width, lambda rows: rows - mean, width)
    size = float(np.trace(gram))
    ridge = _EPS * size
    r = np.linalg.cholesky(gram + (ridge + 11 * width * _EPS * size) * np.eye(width)).T
    for _ in range(_MOST_PASSES):
        gram = _gram(x, width, lambda rows, r=r: np.linalg.solve(r.T, (rows - mean).T).T, width)
        extra = np.linalg.solve(r.T, np.sqrt(ridge) * np.eye(width))
        gram += extra @ extra.T
        r = np.linalg.cholesky(gram).T @ r
        if np.abs(gram - np.eye(width)).max() < _ORTHOGONAL * width:
            break
    return r, ridge


def fit_whitening(x: DataFrame, width: int, most: int | None = None) -> Whitening:
    """Fit on rows of distinct integer vectors ``x`` (array of bigint, all ``width`` long, at least one row).

    Keeps the first ``most`` components (all by default).  Components whose
    variance is below 1e-11 of the largest cannot be told from rounding and are
    left out, so equal vectors, or a single one, have none.
    """
    sums = x.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    by_place = {r["pos"]: int(r["s"]) for r in sums.collect()}
    n, places = x.count(), tuple(by_place[i] for i in range(width))
    mean = np.array([s / n for s in places])
    if n == 1:
        return Whitening(n, places, np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    r, ridge = _triangle(x, width, mean)
    _, singular, components = np.linalg.svd(r)
    variances = np.maximum(singular**2 - ridge, 0) / n
    kept = int((variances > _NO_VARIANCE * variances[0]).sum())
    kept = kept if most is None else min(kept, most)
    explained = variances[:kept] / variances.sum()
    found = Whitening(n, places, components[:kept], variances[:kept], explained, 0.0)
    covariance = _gram(x, width, found.whiten, kept) / n
    error = float(np.abs(covariance - np.eye(kept)).max()) if kept else 0.0
    return Whitening(n, places, components[:kept], variances[:kept], explained, error)


def whiten(vectors: DataFrame, most: int | None = None, steps: int = 256) -> DataFrame:
    """Coordinates of ``vectors`` (``vec_id``, ``embedding``) along their principal components, each with variance 1.

    Entries are first rounded down to whole ``steps``; every distinct vector of
    steps counts once in the fit, so copies do not pull the components.
    Returns one row per usable vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (exact sum of (n * x - sum)**2 over the dimensions; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``.

    Unusable vectors (see ``whole_steps``) and empty ones have no rows.
    Vectors of different length are separate spaces, each fitted by itself.
    Repeated ``vec_id`` and null ones are kept; other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole_steps("embedding", steps).alias("x"))
    rows = rows.filter("size(x) > 0")
    distinct = stored(rows.select("x").distinct(), f"{folder}/distinct")
    widths = [r[0] for r in distinct.select(F.size("x")).distinct().collect()]
    fits = {w: fit_whitening(distinct.filter(F.size("x") == w), w, most) for w in widths}
    schema = pa.schema([
        ("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64()),
    ])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for width in np.unique(lengths).tolist():
                fit, some = fits[width], batch.filter(pa.array(lengths == width))
                x, k = _rows(some.column(1), width), len(fits[width].components)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    some.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fit.n)),
                    pa.array(fit.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(fit.whiten(x).ravel()),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array(np.full(len(each), fit.identity_error)),
                ], schema=schema)

    return rows.mapInArrow(
        project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
