"""Whitening of embeddings: decorrelated components of equal variance.

Components become whole numbers, so that sums over all rows are exact in any
order.  The cross-products of two dimensions come from their bits: each bit of
a dimension is a plane, 64 rows to a word, and the set bits that two planes share
are counted with AND and popcount.  Weighted by their powers of two, these
counts add up to the products (``scatter``).  They are centred as whole numbers,
and only the finished covariance becomes floating point.

The covariance is fitted on the distinct vectors, so repeated rows don't pull it
towards themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored
from ledgerlift.llm.vectors import is_finite, matrix

RESULT = {
    "id": "long", "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
}
# Components with a smaller share of the largest variance are rounding noise.
NOISE = 1e-11


def scatter(values: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each column and sums of the products of all columns, exact.

    ``values`` are whole numbers from zero up; column i is below 2**bits[i] and
    every ``bits`` is at least 1.
    """
    column = np.repeat(np.arange(len(bits)), bits)
    first = np.cumsum(bits) - bits
    power = np.arange(len(column)) - first[column]
    words = -(-len(values) // 64)
    planes = np.zeros((len(column), words * 8), np.uint8)
    for b in range(int(bits.max(initial=0))):
        mine = power == b
        packed = np.packbits(((values[:, column[mine]] >> b) & 1).astype(np.uint8), 0)
        planes[mine, :len(packed)] = packed.T
    planes = planes.view(np.uint64)
    shared = np.zeros((len(column), len(column)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(1)
    # Sums that may not fit 64 bits are made of Python's numbers.
    fits = len(values) << 2 * int(bits.max(initial=0)) < 1 << 63
    weight = np.array([1 << int(p) for p in power], np.int64 if fits else object)
    sums = np.add.reduceat(np.diagonal(shared) * weight, first)
    products = np.add.reduceat(np.add.reduceat(shared * weight * weight[:, None], first, 0), first, 1)
    return sums, products


def _whole(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    rows = np.floor(scale * matrix(vectors, width))
    if np.abs(rows).max(initial=0) >= 2.0**61:
        raise ValueError("components are too large for whole numbers")
    return rows.astype(np.int64)


def _ranges(table: DataFrame, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest whole number of each dimension."""
    width = table.select(F.max(F.size("vector"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _whole(batch.column(0), scale, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width)), pa.array(rows.min(0)), pa.array(rows.max(0))], ["at", "low", "high"])

    found = table.select("vector").mapInArrow(run, "at long, low long, high long").groupBy("at").agg(
        F.min("low"), F.max("high"))
    rows = np.array(sorted(map(tuple, found.collect())), np.int64).reshape(-1, 3)
    return rows[:, 1], rows[:, 2]


def _fit(distinct: DataFrame, kind: str, bits: np.ndarray) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and covariance."""
    d = len(bits)
    rows, columns = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(d, object), np.zeros((d, d), object)
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind).reshape(-1, d)
                more, crossed = scatter(values, bits)
                n, sums, products = n + len(values), sums + more, products + crossed
        # Column -1 holds the sums and row -1 the number of vectors.
        total = [n, *sums, *products[rows, columns]]
        yield pa.RecordBatch.from_arrays([
            pa.array([-1, *range(d), *rows]), pa.array([-1, *[-1] * d, *columns]),
            pa.array([int(x) for x in total], pa.decimal128(38, 0))], ["i", "j", "total"])

    found = distinct.mapInArrow(run, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total"))
    total = {(i, j): int(x) for i, j, x in found.collect()}
    n, sums = total[-1, -1], [total[i, -1] for i in range(d)]
    covariance = np.zeros((d, d))
    for i, j in zip(rows.tolist(), columns.tolist()):
        covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / (n * n)
    return n, sums, covariance


def whiten(
    rows: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Every vector's value on each of the first principal components, scaled to variance 1.

    A component x counts as the whole number floor(``scale`` * x).  Returns one
    row for each vector and component: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times n squared; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity).

    Vectors that are missing or have a missing or non-finite component are left
    out; shorter ones end in zeros.  Repeated rows and rows without an id are
    kept.  Components without variance are left out, so the result is empty if
    all vectors are equal or there are none.  A few thousand dimensions at most:
    the driver holds their covariance.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"{name} {kind}" for name, kind in RESULT.items())
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector")).where(is_finite(F.col("vector")))
    low, high = _ranges(table, scale)
    live = np.flatnonzero(high > low)
    if not len(live):
        return spark.createDataFrame([], f"{schema}, identity_error double")
    width, low = len(low), low[live]
    bits = np.array([int(x).bit_length() for x in high[live] - low])
    kind = next(k for k in ("<u1", "<u2", "<u4", "<u8") if 8 * np.dtype(k).itemsize >= bits.max())

    def shifted(vectors: pa.Array) -> np.ndarray:
        return (_whole(vectors, scale, width)[:, live] - low).astype(kind)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in shifted(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["packed"])

    distinct = stored(table.select("vector").mapInArrow(pack, "packed binary").distinct(), "vectors")
    n, sums, covariance = _fit(distinct, kind, bits)
    variance, axes = np.linalg.eigh(covariance)
    best = np.argsort(-variance, kind="stable")[:components]
    best = best[variance[best] > NOISE * variance.max()]
    explained = variance[best] / np.trace(covariance)
    projection = axes[:, best] / np.sqrt(variance[best])
    whole = np.int64 if n << int(bits.max()) < 1 << 62 else object
    centre = np.array(sums, whole)

    def centred(values: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, as whole numbers."""
        return values.astype(whole) * n - centre

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(best), len(best)))
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind).reshape(-1, len(live))
            white = centred(values).astype(float) / n @ projection
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    found = distinct.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    measured = np.array([x for _, x in sorted(map(tuple, found))]).reshape(len(best), -1) / n
    error = float(np.abs(measured - np.eye(len(best))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = centred(shifted(batch.column(1)))
            white = apart.astype(float) / n @ projection
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
            apart[~fits] = 0
            size = (apart * apart).sum(1).astype(np.int64)
            each = np.repeat(np.arange(len(white)), len(best))
            columns = [
                batch.column(0).take(pa.array(each)), np.tile(np.arange(1, len(best) + 1, dtype=np.int32), len(white)),
                np.full(len(each), n), pa.array(size[each], mask=~fits[each]), white.ravel(), np.tile(explained, len(white)),
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], list(RESULT))

    return table.mapInArrow(run, schema).withColumn("identity_error", F.lit(error))
