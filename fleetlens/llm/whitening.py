"""Whitening of embedding vectors: projections on their main components, scaled to unit variance.

Entries are rounded down to whole multiples of a step, so that sums and products of all vectors are whole
numbers: they don't depend on how rows are dealt to tasks, and equal vectors count once.  Spark sums the products of the
centred vectors; what reaches the driver is one square matrix, whose size depends on the dimensions only.

Its eigenvectors come from a single-precision solver and are then corrected by the iteration of Ogita and
Aishima: matrix products in extended precision show how far the vectors are from being
orthogonal and from making the matrix diagonal, and give the correction.  Where eigenvalues are too
close for that, the vectors of the cluster are turned by the solution of a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import written

_EXACT = 1 << 53  # doubles hold all whole numbers up to here


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of a symmetric matrix, from approximate vectors, in the precision of the matrix."""
    x, size = vectors.astype(matrix.dtype), np.linalg.norm(matrix.astype(np.float64))
    one, least, before = np.eye(len(matrix), dtype=matrix.dtype), np.finfo(matrix.dtype).eps, np.inf
    for _ in range(rounds):
        skew, turned = one - x.T @ x, x.T @ matrix @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        x, values, skew, turned = x[:, order], values[order], skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        beside = turned - np.diag(np.diag(turned))
        unsure = 2 * (np.linalg.norm(beside.astype(np.float64)) + size * np.linalg.norm(skew.astype(np.float64)))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= unsure
        step = np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, gap))
        x = x + x @ step
        ends = [0, *(np.flatnonzero(-np.diff(values) > unsure) + 1).tolist(), len(values)]
        turns = [solve_cluster(matrix, x, a, b, values[a:b].mean()) for a, b in zip(ends, ends[1:], strict=False) if b - a > 1]
        left = max(np.abs(step).max(), max(turns, default=0) / size)
        if left <= 8 * least or before / 2 < left < 1e-7:  # what is left is rounding
            break
        before = left
    return values, x


def solve_cluster(matrix: np.ndarray, x: np.ndarray, a: int, b: int, middle: float) -> float:
    """Turn columns ``a`` to ``b`` of ``x`` within the space they span, and say how far they were from solving it.

    The middle of the cluster is taken off first, so that what tells its eigenvalues apart is not lost in rounding.
    """
    part = x[:, a:b]
    small = part.T @ (matrix @ part - middle * part)
    small = (small + small.T) / 2
    apart = np.abs(small - np.diag(np.diag(small))).max()
    if apart > 0:
        scale = np.abs(small).max()
        _, turn = np.linalg.eigh((small / scale).astype(np.float64))
        x[:, a:b] = part @ turn[:, ::-1].astype(x.dtype)
    return float(apart)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, right to double precision."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    even = matrix / scale
    values, vectors = refine(even, np.linalg.eigh(even.astype(np.float32))[1])
    return (values * scale).astype(np.float64), (vectors / np.sqrt((vectors**2).sum(0))).astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` distinct vectors of whole numbers with the given ``sums``.

    ``components`` are unit columns by falling ``variances``; those without variance are left out.
    ``identity_error`` is the largest entry of the fitted vectors' whitened covariance minus the identity.
    """

    step: float
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None = None


def whole(column: pa.Array, width: int, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and those as rows of whole multiples of ``step``, rounded down."""
    kept = np.array([v.is_valid and len(v) == width and not v.values.null_count for v in column], bool)
    rows = column.filter(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    usable = np.isfinite(rows).all(1) & (np.abs(rows) < step * (1 << 62)).all(1)
    kept[np.flatnonzero(kept)[~usable]] = False
    return kept, np.floor(rows[usable] / step).astype(np.int64)


def dimensions(rows: DataFrame, vector: str) -> int:
    """The most frequent length of a vector (of equals the smallest); 0 if there is none."""
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width)


def _sum(found: DataFrame) -> dict[tuple[int, int], int]:
    return {(r["i"], r["j"]): int(r["s"]) for r in found.groupBy("i", "j").agg(F.sum("s").alias("s")).collect()}  # one for each entry of the matrix


def centred_products(distinct: DataFrame, width: int, centre: np.ndarray | None) -> dict[tuple[int, int], int]:
    """Exact sums over all vectors: of their entries at (i, -1), or with a ``centre`` of the products of what is left at (i, j)."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = width if centre is None else width * width
        totals = np.zeros(size, object)
        for batch in batches:
            rows = _rows(batch, width)
            if centre is None:
                totals += rows.sum(0) if np.abs(rows).max(initial=0) < _EXACT >> 14 else rows.astype(object).sum(0)
                continue
            rows = rows - centre
            exact = float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < _EXACT
            products = (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64) if exact else rows.T.astype(object) @ rows.astype(object)
            totals += products.reshape(-1)
        i, j = (np.arange(size), np.full(size, -1)) if centre is None else np.divmod(np.arange(size), width)
        upper = (j < 0) | (i <= j)
        sums = pa.array([Decimal(int(t)) for t in totals[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i[upper], pa.int32()), pa.array(j[upper], pa.int32()), sums], names=["i", "j", "s"])

    return _sum(distinct.mapInArrow(summed, "i int, j int, s decimal(38,0)"))


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", components: int = 4, step: float = 1 / 256) -> Whitening:
    """Fit up to ``components`` main components to all distinct vectors, each rounded down to multiples of ``step``.

    Vectors that are null or hold null or non-finite entries are left out, and so are those of another
    length than most.  Without any vector, ``n`` is 0 and there are no components.
    """
    width = dimensions(embeddings, vector)
    empty = Whitening(step, 0, [], np.zeros((width, 0)), np.zeros(0), 0.0)
    if not width:
        return empty

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = whole(batch.column(0), width, step)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["x"])

    distinct = written(embeddings.select(vector).mapInArrow(packed, "x binary").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return empty
    found = centred_products(distinct, width, None)
    sums = [found[i, -1] for i in range(width)]
    centre = [round(Fraction(s, n)) for s in sums]
    products = centred_products(distinct, width, np.array(centre, np.int64))
    off = [s - n * c for s, c in zip(sums, centre, strict=True)]  # n times what the whole centre leaves of the mean
    covariance = np.zeros((width, width), np.longdouble)
    for (i, j), p in products.items():
        exact = Fraction(n * p - off[i] * off[j], n * n)
        high = float(exact)
        covariance[i, j] = covariance[j, i] = np.longdouble(high) + np.longdouble(float(exact - Fraction(high)))
    values, vectors = eigen(covariance)
    total, mean = float(np.trace(covariance)), [float(Fraction(s, n)) for s in sums]
    used = [k for k in range(min(components, width)) if values[k] > total * 1e-14]
    values, vectors = values[used], vectors[:, used]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and products of the whitened vectors, as rows of one more column of ones."""
        totals = np.zeros((len(used) + 1, len(used) + 1))
        for batch in batches:
            projected = (_rows(batch, width) - np.array(mean)) @ vectors / np.sqrt(values)
            projected = np.column_stack([projected, np.ones(len(projected))])
            totals += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(a.reshape(-1)) for a in (*np.indices(totals.shape), totals)], names=["i", "j", "s"])

    moments = np.zeros((len(used) + 1, len(used) + 1))
    for row in distinct.mapInArrow(spread, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        moments[row["i"], row["j"]] = row["s"] / n
    error = np.abs(moments[:-1, :-1] - np.outer(moments[:-1, -1], moments[-1, :-1]) - np.eye(len(used))).max(initial=0)
    return Whitening(step, n, sums, vectors, values, total, float(error))


def whiten(embeddings: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The components of every vector: one row for each vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors that the model was fitted to), ``deviation``
    (sum over the dimensions of (n * x - sum of all x)^2, exact; null if it doesn't fit a long), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``.  Vectors that can't be used are left out, as in
    ``fit_whitening``; components without variance have no rows.  Repeated rows and null keys each come back; other columns
    are not looked at.
    """
    source = embeddings.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
    schema = T.StructType([source.schema["_key"], *T.StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")])
    width, count = model.components.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.components / np.sqrt(model.variances)
        for batch in batches:
            kept, rows = whole(batch.column(1), width, model.step)
            if not count or not len(rows):
                continue
            bound = model.n * int(np.abs(rows).max()) + max(map(abs, model.sums))
            kind = np.int64 if bound * bound * width < 1 << 63 else object
            off = rows.astype(kind) * model.n - np.array(model.sums, kind)
            squares = [s if s < 1 << 63 else None for s in (off * off).sum(1).tolist()]
            each = [np.full(len(rows), v) for v in (model.n, model.identity_error)]
            columns = [
                batch.column(0).filter(pa.array(kept)).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                pa.array(np.repeat(each[0], count), pa.int64()),
                pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                pa.array((off.astype(np.float64) / model.n @ scaled).reshape(-1)),
                pa.array(np.tile(model.variances / model.total, len(rows))),
                pa.array(np.repeat(each[1], count)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return source.mapInArrow(project, schema).withColumnRenamed("_key", key)
