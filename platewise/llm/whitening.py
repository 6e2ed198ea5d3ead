"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are put on an integer grid, so equal ones are recognised and every sum is exact, in whatever
order Spark adds up the tasks. The scatter matrix of the distinct vectors is the only thing that
reaches the driver; its size depends on the width of the vectors alone. It is factored by a Cholesky
decomposition with pivots, and one-sided Jacobi rotations then make the columns of the factor
orthogonal. The squared lengths of the columns are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import stored
from platewise.sources.tables import read_table

# Grid steps per unit, and the largest grid value that a double holds exactly.
STEPS = 256
LARGEST = 2.0 ** 53
COMPONENTS = 4
# The scatter matrix of wider vectors would not fit the driver's memory comfortably.
MAX_WIDTH = 4096
_EXACT_SQUARE = 1 << 20
_ROWS_AT_ONCE = 4096


@dataclass
class Whitening:
    """What a fit leaves: ``n`` distinct vectors, their ``sums``, and the components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one column per component."""
        return (grid - self.sums.astype(np.float64) / self.n) @ (self.components / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum)^2 of each vector; None if it takes more than 63 bits."""
        bound = self.n * int(np.abs(grid).max(initial=0)) + max((abs(int(s)) for s in self.sums), default=0)
        if bound * bound * grid.shape[1] < 1 << 63:
            away = grid * self.n - self.sums.astype(np.int64)
            return (away * away).sum(axis=1).tolist()
        away = grid.astype(object) * self.n - self.sums
        return [v if v < 1 << 63 else None for v in (away * away).sum(axis=1)]


def on_grid(vector: Column, steps: int = STEPS) -> Column:
    """Grid position of each entry, or null if an entry is null, not finite or beyond the grid."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c * steps) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sums of a task's vectors, as (i, total) with the count at -1."""
    count, total = 0, None
    for batch in batches:
        if batch.num_rows:
            # Python's integers do not overflow; a batch's own sums of values below 2^53 may.
            x = _matrix(batch.column(0))
            part = x.sum(axis=0) if np.abs(x).max() < _EXACT_SQUARE else x.astype(object).sum(axis=0)
            count, total = count + len(x), part.astype(object) + (0 if total is None else total)
    if count:
        yield _cells([(-1, -1, count)] + [(i, i, v) for i, v in enumerate(total)])


def _cells(cells: list[tuple[int, int, int]]) -> pa.RecordBatch:
    i, j, values = zip(*cells)
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                       pa.array([str(int(v)) for v in values])], ["i", "j", "v"])


def _scatter(centre: np.ndarray):
    """Sums of products of a task's vectors, taken from the nearest grid point to their mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), dtype=object)
        for batch in batches:
            x = _matrix(batch.column(0)) - centre
            for at in range(0, len(x), _ROWS_AT_ONCE):
                part = x[at:at + _ROWS_AT_ONCE]
                if np.abs(part).max() < _EXACT_SQUARE:  # then no sum of products passes 2^53
                    part = part.astype(np.float64)
                    total += (part.T @ part).astype(np.int64)
                else:
                    total += part.T.astype(object) @ part.astype(object)
        rows, cols = np.triu_indices(len(centre))
        if total.any():
            yield _cells(list(zip(rows.tolist(), cols.tolist(), total[rows, cols])))
    return run


def _added_up(cells: DataFrame) -> dict[tuple[int, int], int]:
    """The tasks' cells, added up by Spark as exact decimals; one row per cell reaches the driver."""
    rows = cells.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    return {(r["i"], r["j"]): int(r["v"]) for r in rows}


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with G @ G.T equal to a positive semidefinite ``matrix``, with as many columns as its rank.

    Each step takes the largest diagonal entry left; the rest counts as zero once no entry stands
    out from rounding errors.
    """
    left, width = np.diag(matrix).astype(np.float64).copy(), len(matrix)
    least = left.max(initial=0.0) * width * np.finfo(np.float64).eps
    factor, open_rows = np.zeros((width, width)), np.ones(width, dtype=bool)
    for k in range(width):
        pivot = int(np.argmax(np.where(open_rows, left, -np.inf)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_rows, k] = column[open_rows]
        left -= factor[:, k] ** 2
        open_rows[pivot] = False
    return factor


def _disjoint_pairs(width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in rounds of pairs that share no column."""
    ring = list(range(width + width % 2))
    half = len(ring) // 2
    for _ in range(len(ring) - 1):
        pairs = [(min(a, b), max(a, b)) for a, b in zip(ring[:half], ring[:half - 1:-1]) if max(a, b) < width]
        yield tuple(np.array(side, dtype=np.int64) for side in zip(*pairs))
        ring = [ring[0], ring[-1], *ring[1:-1]]


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first (one-sided Jacobi)."""
    g = factor.copy()
    for _ in range(sweeps if g.shape[1] > 1 else 0):
        worst = 0.0
        for p, q in _disjoint_pairs(g.shape[1]):
            a, b = g[:, p], g[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            cosine = np.abs(np.divide(ab, scale, out=np.zeros_like(ab), where=scale > 0))
            worst = max(worst, cosine.max())
            turn = cosine > 1e-16
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            g[:, p], g[:, q] = cos * (a - tangent * b), cos * (b + tangent * a)
        if worst < 1e-15:
            break
    return g[:, np.argsort(-(g * g).sum(axis=0), kind="stable")]


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Fit on the grid vectors in the column ``x``; None without any vector.

    All vectors need the same length, of at most ``MAX_WIDTH``.
    """
    schema = "i int, j int, v string"
    sums = _added_up(distinct.mapInArrow(_sums, schema))
    n = sums.pop((-1, -1), 0)
    if not n:
        return None
    if len(sums) > MAX_WIDTH:
        raise ValueError(f"vectors of {len(sums)} entries are too wide; at most {MAX_WIDTH} are supported")
    total = np.array([sums[i, i] for i in range(len(sums))], dtype=object)
    centre = np.array([round(int(s) / n) for s in total], dtype=np.int64)
    products = _added_up(distinct.mapInArrow(_scatter(centre), schema))
    # The true mean lies off the grid: its exact distance from the centre is rest / n.
    rest = total - centre.astype(object) * n
    covariance = np.zeros((len(total), len(total)))
    for i in range(len(total)):
        for j in range(i, len(total)):
            covariance[i, j] = covariance[j, i] = (products.get((i, j), 0) * n - rest[i] * rest[j]) / (n * n)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(axis=0)
    return Whitening(n, total, columns / np.sqrt(variances), variances, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            w = fit.apply(_matrix(batch.column(0)))
            total += w.T @ w
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                          pa.array(total.ravel())], ["i", "j", "v"])

    off = F.abs(F.sum("v") / fit.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    cells = distinct.mapInArrow(products, "i int, j int, v double").groupBy("i", "j")
    return cells.agg(off.alias("off")).agg(F.max("off")).first()[0] or 0.0


def common_width(grid: DataFrame) -> int:
    """The most frequent length of the vectors in ``x``, of equally frequent ones the largest; 0 without any."""
    top = grid.groupBy(F.size("x").alias("width")).count().agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    return top or 0


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """The leading whitened coordinates of every vector, one row per vector and component.

    Returns the key, component (from 1, by falling variance), n (distinct vectors), deviation (exact
    sum of squares of n * x - sum over the entries), whitened, explained (the component's share of all
    variance) and identity_error. Rows whose vector is null, empty, or holds entries that are null, not
    finite or beyond 2^53 grid steps are left out, and so are rows whose vector has another length
    than most. Repeated rows and keys each give their own rows. There are no more components than
    the vectors span, so a table with one distinct vector gives none. Other columns are not read.
    """
    grid = stored(vectors.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x"))
                  .filter("x IS NOT NULL"), "vectors-on-grid")
    grid = grid.filter(F.size("x") == common_width(grid))
    distinct = stored(grid.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct)
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fit.components, fit.variances = fit.components[:, :components], fit.variances[:components]
    error, size = identity_error(distinct, fit), len(fit.variances)
    explained = fit.variances / fit.total_variance if size else fit.variances

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, many = _matrix(batch.column("x")), batch.num_rows
            at = np.repeat(np.arange(many), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at)), pa.array(np.tile(np.arange(1, size + 1), many), pa.int32()),
                 pa.array(np.full(many * size, fit.n), pa.int64()),
                 pa.array(fit.deviations(x), pa.int64()).take(pa.array(at)), pa.array(fit.apply(x).ravel()),
                 pa.array(np.tile(explained, many)), pa.array(np.full(many * size, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(rows, schema)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding, for clustering and selection."""
    return whiten(read_table(spark, root, "embeddings"))
