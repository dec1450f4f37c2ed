"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (three rounds of sign flips and a fast
Hadamard transform); its hash is the coordinate of largest magnitude, with sign.
Several hashes make a bucket, and there are several tables of buckets. In each, a
vector also visits the buckets of its runner-up coordinates. The larger the table
of vectors, the more hashes make a bucket, so that unlike vectors rarely meet: among
random vectors of length 64, each meets about 150 others in a table of 100,000 and 750
in one of 10 million. More tables make up for the near pairs that this parts (see
``hash_bits``).

Equal vectors are taken as one. Vectors of a bucket are compared exactly, in double
precision; a pair that meets in several buckets counts in the first of them only.
Buckets of more than BLOCK vectors are cut, and every pair of cuts is compared in a
task of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import components
from fleetlens.llm.tables import read, stored, whole_groups
from fleetlens.llm.words import mix

COSINE = 0.9
BLOCK = 1_000


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    n_links counts the other vectors found with a cosine of at least ``cosine``,
    component_id is the smallest vec_id reachable by links, and kept says whether
    that is the row's own. Null and zero vectors, those with null or non-finite
    components and those of different lengths link with nothing. Rows equal in id
    and vector count once; rows with a null vec_id stay without links. An id given to
    several vectors has a row, with its own links, for each."""
    kind = "float" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    # Two hashes of the content stand for a vector, so that only one of equal ones moves on.
    rows = rows.withColumns({"key": F.when(F.col("vec_id").isNotNull(), F.xxhash64("embedding")), "key2": F.xxhash64(F.lit(1), "embedding")})
    unlike = (rows.filter("vec_id is not null and embedding is not null").groupBy("key", "key2")
              .agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies")))
    bits = hash_bits(rows.count())
    coded = stored(unlike.mapInArrow(_coded(bits), f"key long, key2 long, first_id long, copies long, vector array<{kind}>, codes array<int>"),
                   "vector-codes")
    table = F.floor(F.col("pos") / F.size("codes") * table_count(bits))
    placed = (coded.select("first_id", "copies", "vector", "codes", F.posexplode("codes").alias("pos", "code"))
              .withColumn("bucket", F.shiftleft(F.size("vector") * F.lit(table_count(bits)).cast("long") + table, 32) + F.col("code")))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    dealt = (placed.join(sizes.select("bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("cuts")), "bucket")
             .withColumn("cut", F.pmod(F.xxhash64("first_id"), F.col("cuts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .withColumns({"low": F.least("cut", "other"), "high": F.greatest("cut", "other")}))
    found = stored(dealt.select("bucket", "low", "high", "cut", "first_id", "copies", "vector", "codes")
                   .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                   .mapInArrow(_compared(cosine, table_count(bits)), "first_id long, links long, root long"), "vector-links")
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first_id")
    linked = (coded.select("key", "key2", "first_id", "copies").join(counts, "first_id", "left").join(groups, "first_id", "left")
              .select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component")))
    return (rows.select("vec_id", "key", "key2").join(linked, ["key", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def hash_bits(vectors: int) -> int:
    """Bits of a bucket's number for a table of so many vectors: about two buckets for
    each vector, from 14 bits on. Up to 32 bits; beyond, buckets fill up."""
    return min(32, max(14, vectors.bit_length() + 1))


def table_count(bits: int) -> int:
    """Tables of buckets. At a cosine of 0.9, two vectors share a bucket of one table in
    62 % of cases with 14 bits, 43 % with 21 and 28 % with 28. Half as many tables as
    bits miss 0.1 %, 0.4 % and 1 % of such pairs, and fewer of closer ones."""
    return bits // 2


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` after a pseudo-random rotation; their length is a power of two."""
    size = x.shape[1]
    for round_ in range(3):
        bits = mix(np.arange(size, dtype=np.uint64) + np.uint64((seed * 3 + round_) * size + 1)) >> np.uint64(63)
        x = x * (1.0 - 2.0 * bits)
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            step *= 2
        x = x / np.sqrt(size)
    return x


def bucket_codes(x: np.ndarray, bits: int) -> np.ndarray:
    """Per row its buckets (int32): for each table its own, then those with one runner-up.

    A hash of vectors of length 2**n has n + 1 bits. The last one of a bucket looks at
    only so many coordinates as the remaining bits can tell apart."""
    size = 1 << max(1, int(x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), size))
    padded[:, :x.shape[1]] = x
    whole = size.bit_length()
    widths = [min(whole, bits - done) for done in range(0, bits, whole)]
    codes = []
    for table in range(table_count(bits)):
        own, others = np.zeros(len(x), np.int64), []
        for k, width in enumerate(widths):
            y = rotated(padded, table * len(widths) + k)[:, :max(1, 1 << (width - 1))]
            top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            signed = 2 * top + (np.take_along_axis(y, top, axis=1) < 0)
            best, second = signed[:, 0], signed[:, 1] if width > 1 else 1 - signed[:, 0]
            others = [(o << width) + best for o in others] + [(own << width) + second]
            own = (own << width) + best
        codes += [own, *others]
    return np.stack(codes, axis=1).astype(np.uint32).view(np.int32)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` in double precision at length 1; not finite where that can't be."""
    with np.errstate(all="ignore"):
        x = x.astype(np.float64)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _coded(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.diff(lists.offsets.to_numpy())
            for size in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == size)
                raw = lists.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                x = unit(raw)
                ok = np.isfinite(x).all(axis=1)
                if ok.any():
                    kept = batch.select(["key", "key2", "first_id", "copies"]).take(pa.array(at[ok]))
                    yield pa.record_batch([*kept.columns, _lists(raw[ok]), _lists(bucket_codes(x[ok], bits))],
                                          [*kept.schema.names, "vector", "codes"])

    return run


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def _compared(cosine: float, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            yield from _groups(table, bounds, cosine, tables)

    return run


def _groups(table: pa.Table, bounds: np.ndarray, cosine: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Links found among the rows of each range of ``table``."""
    columns = {c: table.column(c).combine_chunks() for c in table.column_names}
    ids, copies, cut, low, high, bucket = (columns[c].to_numpy() for c in ("first_id", "copies", "cut", "low", "high", "bucket"))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a < 2:
            continue
        x = unit(_matrix(columns["vector"].slice(a, b - a)))
        near = x @ x.T >= cosine
        near &= ids[a:b, None] != ids[None, a:b]
        if low[a] != high[a]:  # pairs within one cut are compared elsewhere
            near &= cut[a:b, None] != cut[None, a:b]
        i, j = np.nonzero(near)
        if not len(i):
            continue
        root = ids[a:b].copy()
        while True:  # smallest id reachable within this range
            least = root.copy()
            np.minimum.at(least, i, root[j])
            if (least == root).all():
                break
            root = least
        codes = _matrix(columns["codes"].slice(a, b - a)).reshape(b - a, tables, -1)
        codes = codes + ((x.shape[1] * tables + np.arange(tables)) << 32)[:, None]
        links = np.zeros(b - a, np.int64)
        for s in range(0, len(i), 100_000):
            p, q = i[s:s + 100_000], j[s:s + 100_000]
            np.add.at(links, p, (_first_common(codes[p], codes[q]) == bucket[a]) * copies[a + q])
        at = np.unique(i)
        out.append((ids[a:b][at], links[at], root[at]))
    if out:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["first_id", "links", "root"])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per row the smallest bucket that both have, from their buckets by table."""
    least = np.full(len(a), np.iinfo(np.int64).max)
    for table in range(a.shape[1] - 1, -1, -1):  # those of earlier tables are smaller
        both = a[:, table, :, None] == b[:, table, None, :]
        shared = np.where(both.any(axis=2), a[:, table], np.iinfo(np.int64).max).min(axis=1)
        least = np.minimum(least, shared)
    return least


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of links and its group."""
    return linked_vectors(read(spark, folder, "embeddings"))
