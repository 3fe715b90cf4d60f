"""Whitening of embeddings from an exact covariance.

Vectors are taken as whole numbers, 256 to the unit, and each distinct one counts
once. The sums of products of any two dimensions come from bit slices: in each
batch every dimension is shifted to start at 0 and cut into bit planes, a plane's
bits are packed across the rows into 64-bit words, and the product sum of two
dimensions is that of the set bits their planes share, each pair of planes
weighted by its two powers of two. All of this, the shift back and the centring
are done in whole numbers of any size, so the covariance is rounded only once,
before its eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import cut_lineage

# Steps of a whole number in one unit of a vector's entries.
STEPS = 256
COMPONENTS = 4
# Product sums are stored in two parts, as a decimal holds 38 digits.
HALF = 1 << 62


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The bits of unsigned numbers by column, place and row, the rows packed
    into 64-bit words."""
    places = np.arange(max(1, int(values.max(initial=0)).bit_length()), dtype=np.uint64)
    bits = np.zeros((values.shape[1], len(places), -(-len(values) // 64) * 64), dtype=bool)
    for place in places:
        bits[:, place, :len(values)] = (values.T >> place) & np.uint64(1)
    return np.packbits(bits, axis=-1).view(np.uint64)


def product_sums(rows: np.ndarray) -> np.ndarray:
    """The sum over all rows of the product of every two columns, with a column
    of ones added at the end, as Python's whole numbers."""
    least = rows.min(axis=0)
    planes = bit_planes((rows - least).view(np.uint64))
    columns, places, _ = planes.shape
    flat = planes.reshape(columns * places, -1)
    shared = np.stack([np.bitwise_count(plane & flat).sum(axis=1, dtype=np.int64) for plane in flat])
    shared = shared.reshape(columns, places, columns, places)
    kind = object if 2 * places + len(rows).bit_length() > 62 else np.int64
    power = np.array([1 << place for place in range(places)], dtype=kind)
    shifted = np.zeros((columns + 1, columns + 1), dtype=object)
    for a in range(places):
        for b in range(places):
            shifted[:-1, :-1] += shared[:, a, :, b].astype(kind) * (power[a] * power[b])
    set_bits = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(kind)
    sums = np.array([*(set_bits * power).sum(axis=1).tolist(), 0], dtype=object)
    least = np.array([*least.tolist(), 1], dtype=object)
    return shifted + np.outer(least, sums) + np.outer(sums, least) + len(rows) * np.outer(least, least)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The product sums of a task's rows, one row for each two columns."""
    total = 0
    for batch in batches:
        if len(batch):
            total = total + product_sums(as_matrix(batch.column(0)))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        parts = [divmod(x, HALF) for x in total[i, j]]
        yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                               "high": pa.array([p[0] for p in parts], pa.decimal128(38, 0)),
                               "low": pa.array([p[1] for p in parts], pa.decimal128(38, 0))})


@dataclass
class Whitening:
    """``n`` distinct vectors with these ``sums`` by dimension; the directions of
    most variance, one column each, with their ``variances``, and the sum of all."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's squared distance from the mean times ``n`` squared and
        whether that fits 64 bits, and the row whitened."""
        reach = np.abs(rows.astype(float)).max(initial=0) * self.n + max(map(abs, self.sums.tolist()), default=0)
        kind = np.int64 if reach < 2**62 else object
        apart = rows.astype(kind) * self.n - self.sums.astype(kind)
        as_float = apart.astype(float)
        fits = (as_float**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        # Sums that fit come out right even where 64-bit products run over.
        squares = np.where(fits, (apart * apart).sum(axis=1), 0).astype(np.int64)
        return squares, fits, as_float / self.n @ self.directions / np.sqrt(self.variances)


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table of distinct whole-number vectors ``x`` of equal
    length. Directions without variance are left out; None for an empty table.
    The matrix of all pairs of dimensions has to fit the driver."""
    parts = distinct.select("x").mapInArrow(_scatter, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not sums:
        return None
    size = max(row.i for row in sums) + 1
    products = np.zeros((size, size), dtype=object)
    for row in sums:
        products[row.i, row.j] = products[row.j, row.i] = int(row.high) * HALF + int(row.low)
    n, totals = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(totals, totals)
    covariance = (centred / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    chosen = [k for k in range(size - 2, -1, -1) if variances[k] > total * size * np.finfo(float).eps][:components]
    return Whitening(n, totals, directions[:, chosen], variances[chosen], total)


def _whitened(model: Whitening):
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            squares, fits, values = model.apply(as_matrix(batch.column(1)))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield pa.record_batch({"id": batch.column(0), "deviation": pa.array(squares, mask=~fits),
                                   "whitened": pa.ListArray.from_arrays(ends, values.ravel())})
    return whitened


def whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector as whole numbers, of the usable rows."""
    rows = embeddings.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double")).alias("vector"))
    rows = rows.where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c * STEPS)).alias("x")).where(F.size("x") > 0)


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` rows for each vector: its id, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean times ``n`` squared, NULL beyond 64 bits),
    ``whitened`` (its place along the component in standard deviations),
    ``explained`` (the component's share of all variance) and
    ``identity_error``: how far the covariance of the whitened distinct vectors,
    measured on them, is from the identity at most.

    Vectors that are NULL or empty, hold a NULL, NaN or infinite entry, or aren't
    as long as most are left out. Entries too large for a 64-bit number count as
    the largest. Rows that repeat an id are each returned. Components without
    variance are left out, so equal vectors alone give no row. Other columns are
    ignored.
    """
    rows = whole_vectors(embeddings, id_col, vector_col)
    kind = rows.schema["id"].dataType.simpleString()
    result = f"{id_col} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    distinct = cut_lineage(rows.select("x").distinct())
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], result)
    schema = "id {}, deviation long, whitened array<double>"
    own = distinct.select(F.lit(0).alias("id"), "x").mapInArrow(_whitened(model), schema.format("int"))
    pairs = [(i, j) for i in range(len(model.variances)) for j in range(i + 1)]
    measured = own.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return rows.mapInArrow(_whitened(model), schema.format(kind)).select(
        F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of all ``embeddings``, whitened."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
