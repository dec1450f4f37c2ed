"""Whitening embeddings: coordinates along their main directions, each with variance one.

The directions are the leading eigenvectors of the vectors' covariance. They are
found by spectrum slicing: the signs in an LDL' factorization of the covariance
less a shift tell how many eigenvalues exceed the shift. Such counts enclose each
leading eigenvalue alone, Rayleigh quotient iteration then converges to it
cubically, and two more counts certify that it has the number it is given.
Only matrices of dimension x dimension reach the driver."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stored

COMPONENTS = 16
#: How entries of embeddings become whole numbers, which add up exactly: floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Vectors with entries beyond this count as damaged.
LARGEST = 1e9
#: Share of the total variance below which an eigenvalue counts as zero, and two of them as equal.
_EQUAL = 1e-13
#: A single row is the pivot if its diagonal entry has this share of the largest entry.
_PIVOT = (1 + 17 ** 0.5) / 8


class Moments(NamedTuple):
    """Number of vectors, the sum of each dimension and the covariance (divisor n)."""

    n: int
    sums: list
    covariance: np.ndarray


class Whitening(NamedTuple):
    """How to whiten: the mean, and the leading eigenvalues, falling, with their unit eigenvectors as rows."""

    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): each embedding as whole numbers.

    Leaves out null and empty embeddings, and those with null, non-finite or huge entries."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return (vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(usable)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x")))


def moments(rows: DataFrame) -> Moments:
    """Moments of ``rows``: one column, an array of numbers of one length.

    Integers are summed exactly. Products are taken after the mean is subtracted and
    added up in each task first, so a task moves dimension x dimension numbers."""
    kind = rows.schema[0].dataType.elementType.simpleString()
    sums = (rows.mapInArrow(_sums, f"i int, total {kind}, n long").groupBy("i")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect())
    n, totals = sums[0]["n"], [s["total"] for s in sums]
    products = (rows.mapInArrow(_products(np.array(totals) / n), "i int, j int, total double")
                .groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas())
    covariance = np.zeros((len(sums), len(sums)))
    covariance[products["i"], products["j"]] = covariance[products["j"], products["i"]] = products["total"] / n
    return Moments(n, totals, covariance)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0, 0
    for batch in filter(len, batches):
        total, n = total + _matrix(batch.column(0)).sum(axis=0), n + len(batch)
    if n:
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total), pa.array(np.full(len(total), n))], ["i", "total", "n"])


def _products(mean: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in filter(len, batches):
            x = _matrix(batch.column(0)) - mean
            total = total + x.T @ x
        if np.ndim(total):
            i, j = np.triu_indices(len(mean))
            yield pa.record_batch([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"])

    return run


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    These are as many as D has positive ones in a factorization LDL' of the matrix
    less the shift; pivots of one or two rows, the largest left, keep it stable."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while a.any():
        i, j = np.unravel_index(np.argmax(np.abs(a)), a.shape)
        k = np.argmax(np.abs(np.diag(a)))
        if abs(a[k, k]) >= _PIVOT * abs(a[i, j]):
            pivot, above = [k], above + int(a[k, k] > 0)
        else:  # two such rows have one eigenvalue of either sign
            pivot, above = [i, j], above + 1
        rest = np.delete(np.arange(len(a)), pivot)
        beside = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - beside @ np.linalg.solve(a[np.ix_(pivot, pivot)], beside.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above zero, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get vectors at right angles to each other."""
    least = float(np.trace(matrix)) * _EQUAL
    counts = {float(np.abs(matrix).sum(axis=1).max()) + least: 0, least: count_above(matrix, least)}  # above each shift tried
    values, vectors = [], np.zeros((0, len(matrix)))
    while len(values) < min(most, counts[least]):
        k = len(values)
        low, high = max(s for s, c in counts.items() if c > k), min(s for s, c in counts.items() if c <= k)
        equal = high - low <= least
        if equal or (counts[low], counts[high]) == (k + 1, k):
            value, vector = _nearest_eigenpair(matrix, (low + high) / 2, vectors, least)
            certain = low <= value <= high and count_above(matrix, value + least) <= k < count_above(matrix, value - least)
            if equal or certain:
                values.append(value)
                vectors = np.vstack([vectors, vector])
                continue
        counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)
    return np.array(values), vectors


def _nearest_eigenpair(matrix: np.ndarray, shift: float, known: np.ndarray, nudge: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to ``known``.

    The first steps keep the shift, to turn towards the eigenvalue nearest to it."""
    x = np.random.default_rng(len(known)).standard_normal(len(matrix))
    best, pair = np.inf, (shift, x)
    for step in range(50):
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + nudge / 100) * np.eye(len(matrix)), x)
        x = x / np.linalg.norm(x)
        x = x - known.T @ (known @ x)
        x = x / np.linalg.norm(x)
        if step >= 3:
            shift = float(x @ matrix @ x)
            left = float(np.linalg.norm(matrix @ x - shift * x))
            if left < best:
                pair = shift, x
            if left >= best / 2:
                break
            best = left
    return pair


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows``, whose last column is a vector, plus its coordinates as ``whitened``."""
    return rows.mapInArrow(_whitened(model), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", whitened array<double>")


def _whitened(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            y = (_matrix(batch.column(batch.num_columns - 1)) - model.mean) @ model.vectors.T / np.sqrt(model.values)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), pa.array(y.ravel()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return run


def whitened_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable row of ``vectors`` (vec_id, embedding) and component, from 1 on.

    The covariance is that of the distinct vectors, so copies don't pull the
    directions towards them. n is their number, whitened the coordinate, explained
    the component's share of all variance, deviation the vector's squared distance
    from the mean times n squared (null beyond a long), and identity_error the
    largest difference between the covariance of the coordinates and the identity.

    ``whole_vectors`` tells which rows are usable; of several lengths only the most
    frequent among distinct vectors is (of equally frequent ones the longest).
    There are fewer components where the vectors don't vary in so many directions,
    and no rows at all where all are equal."""
    rows = whole_vectors(vectors)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    model = None
    if sizes:
        rows, distinct = (df.filter(F.size("x") == sizes["size"]) for df in (rows, distinct))
        found = moments(distinct)
        model = Whitening(np.array(found.sums) / found.n, *leading_eigenpairs(found.covariance, components))
    if model is None or not len(model.values):
        return rows.limit(0).select("vec_id", *[F.lit(None).cast(kind).alias(c) for c, kind in _COLUMNS.items()])
    error = np.abs(moments(whitened(distinct, model).select("whitened")).covariance - np.eye(len(model.values))).max()
    explained = F.array(*[F.lit(float(e)) for e in model.values / np.trace(found.covariance)])
    distances = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in found.sums]), lambda x, s: x * found.n - s)
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (whitened(rows, model).withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .withColumns({"component": F.col("at") + 1, "n": F.lit(found.n).cast("long"), "explained": F.get(explained, "at"),
                          "identity_error": F.lit(float(error))})
            .select("vec_id", *_COLUMNS))


_COLUMNS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in whitened coordinates, so that cosine and distance
    weigh every main direction alike."""
    return whitened_embeddings(read(spark, folder, "embeddings"))
