"""Whitening of embeddings with exact covariances.

Vectors become whole numbers.  Each dimension is shifted to start at zero and
sliced into bit planes; a plane packs that bit of 64 rows into a word.  The
number of rows in which two bits are both set is the bit count of the planes'
AND, so weighted bit counts add up to exact cross-products, which are centred as
whole numbers too.  Only then does floating point begin: the covariance's
eigenvectors are found on one small matrix.

Defined results: rows whose vector is null or empty, has another width than most,
or holds entries that are null, not finite or beyond ``LARGEST`` take no part;
copies of a vector count once in the statistics but all get results; directions
in which the vectors don't vary have no component; an empty table gives an empty
result."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.session import checkpointed, read_table

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000

#: Entries from this size on don't fit.
LARGEST = 2.0 ** 55

#: Components that are returned at most.
COMPONENTS = 16

#: Rows whose bit planes are held at once, a multiple of 64.
_AT_ONCE = 4096

#: Products are added up apart for each of these many powers of two, so that no
#: sum of a task leaves 64 bits.
_POWERS = 31


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """``vec_id`` and the whole numbers ``x`` of the rows that take part."""
    entries = F.col("embedding")
    rows = (vectors.where(F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST)))
            .where(F.size(entries) > 0)
            .select("vec_id", F.transform(entries, lambda v: F.floor(v.cast("double") * scale) + shift).alias("x")))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (width["width"] if width else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each bit of each column of ``values``."""
    column = np.repeat(np.arange(len(bits)), bits)
    power = np.arange(len(column)) - np.repeat(bits.cumsum() - bits, bits)
    planes = np.zeros((len(column), -(-len(values) // 64) * 64), np.uint8)
    planes[:, :len(values)] = (values.T[column] >> power[:, None]) & 1
    return np.packbits(planes, axis=1).view(np.uint64)


def cross_products(blocks: Iterator[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns, from weighted bit counts.
    The first axis holds sums to be multiplied by rising powers of 2 ** 31; only
    pairs in order are filled."""
    column = np.repeat(np.arange(len(bits)), bits)
    power = np.arange(len(column)) - np.repeat(bits.cumsum() - bits, bits)
    total = np.zeros((2 * int(bits.max()) // _POWERS + 1, len(bits), len(bits)), np.int64)
    for values in blocks:
        planes = bit_planes(values, bits)
        for i, plane in enumerate(planes):
            first = np.searchsorted(column, column[i])
            both = np.bitwise_count(planes[first:] & plane).sum(axis=1, dtype=np.int64)
            weight = power[i] + power[first:]
            np.add.at(total, (weight // _POWERS, column[i], column[first:]), both << (weight % _POWERS))
    return total


@dataclass(frozen=True)
class Whitener:
    """``rows`` distinct vectors, each dimension's least value ``low`` and sum
    above it, and the components with their variances; ``spread`` is the sum of
    all variances."""

    rows: int
    low: np.ndarray
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    spread: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors along the components, in units of their deviation."""
        mean = np.array([s / self.rows for s in self.sums])
        return ((x - self.low) - mean) @ (self.components / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """For each vector, the exact sum of (rows * x - sum over rows) squared."""
        above, sums = x - self.low, np.array(self.sums, object)
        largest = max(self.rows * int(above.max(initial=0)), *self.sums)
        if len(sums) * largest ** 2 < 2 ** 63:
            return pa.array(((self.rows * above - sums.astype(np.int64)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((self.rows * above.astype(object) - sums) ** 2).sum(axis=1)
        return pa.array([Decimal(v) if v < 10 ** 38 else None for v in exact], pa.decimal128(38, 0))


def _ranges(distinct: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest value of each dimension."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.stack([x.min(axis=0), x.max(axis=0)]) for b in batches if b.num_rows for x in [_matrix(b.column(0))]]
        if found:
            low, high = np.min([f[0] for f in found], axis=0), np.max([f[1] for f in found], axis=0)
            yield pa.record_batch([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["dim", "low", "high"])

    rows = (distinct.select("x").mapInArrow(of_task, "dim long, low long, high long")
            .groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas().sort_values("dim"))
    return rows["low"].to_numpy(np.int64), rows["high"].to_numpy(np.int64)


def fit_whitener(distinct: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Learn from a table of distinct whole vectors ``x``; None if it is empty.
    What reaches the driver depends on the vectors' width alone."""
    low, high = _ranges(distinct)
    if not len(low):
        return None
    # One more column of ones makes the cross-products count and sum the rows.
    bits = np.array([*(int(h) - int(l) for l, h in zip(low, high)), 1], object)
    bits = np.array([int(b).bit_length() for b in bits])
    width = len(low)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (_matrix(b.column(0)) - low for b in batches if b.num_rows)
        blocks = (np.column_stack([x[a:a + _AT_ONCE], np.ones(len(x[a:a + _AT_ONCE]), np.int64)])
                  for x in matrices for a in range(0, len(x), _AT_ONCE))
        total = cross_products(blocks, bits)
        part, i, j = np.nonzero(total)
        yield pa.record_batch([pa.array(v) for v in (part, i, j, total[part, i, j])], ["part", "i", "j", "total"])

    sums = (distinct.select("x").mapInArrow(of_task, "part long, i long, j long, total long")
            .groupBy("part", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    products = np.zeros((width + 1, width + 1), object)
    for part, i, j, total in sums:
        products[i, j] += int(total) << (_POWERS * part)
    products = np.triu(products) + np.triu(products, 1).T
    n, total = products[width, width], products[:width, width]
    centred = n * products[:width, :width] - np.outer(total, total)
    covariance = np.array([[v / n ** 2 for v in row] for row in centred], float)
    variances, vectors = np.linalg.eigh(covariance)
    spread = float(np.trace(covariance))
    order = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > 1e-12 * spread]
    return Whitener(n, low, total.tolist(), vectors[:, order], variances[order], spread)


def identity_error(distinct: DataFrame, whitener: Whitener) -> float:
    """How far the whitened vectors' own covariance is from the identity."""
    width = len(whitener.variances)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            white = whitener.whiten(_matrix(batch.column(0))) if batch.num_rows else np.zeros((0, width))
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(v.ravel()) for v in (i, j, total)], ["i", "j", "total"])

    total = np.zeros((width + 1, width + 1))
    for i, j, value in (distinct.select("x").mapInArrow(of_task, "i long, j long, total double")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        total[i, j] = value / whitener.rows
    covariance = total[:width, :width] - np.outer(total[:width, width], total[:width, width])
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """For each row that takes part and each component, by falling variance:
    ``vec_id``, ``component`` (from 1), ``n`` distinct vectors, ``deviation`` (of
    the row from their mean, exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (one value for all)."""
    rows = whole_vectors(vectors)
    distinct = checkpointed(rows.select("x").distinct())
    whitener = fit_whitener(distinct, components)
    explained = [] if whitener is None else (whitener.variances / whitener.spread).tolist() if whitener.spread else []
    error = identity_error(distinct, whitener) if whitener else 0.0

    @arrow_udf("struct<deviation: decimal(38,0), along: array<double>>")
    def place(x: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.struct([("deviation", pa.decimal128(38, 0)), ("along", pa.list_(pa.float64()))]))
        values = _matrix(x)
        white = whitener.whiten(values)
        edges = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays([whitener.deviations(values),
                                           pa.ListArray.from_arrays(edges, pa.array(white.ravel()))], ["deviation", "along"])

    return (rows.select("vec_id", place("x").alias("placed"))
            .select("vec_id", "placed.deviation", F.posexplode("placed.along").alias("component", "whitened"))
            .select("vec_id", (F.col("component") + 1).alias("component"),
                    F.lit(whitener.rows if whitener else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained or [0.0])), F.col("component")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The whitened embeddings; deviations as whole numbers of 64 bits."""
    return (whitened(read_table(spark, root, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
