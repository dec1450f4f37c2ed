"""A text-quality classifier built on compression.

Text compresses better with a dictionary of its own kind. Two Zstandard
dictionaries are trained, on labelled good and bad texts; a document's score
comes from its compressed sizes with either, per byte of text: their difference
tells which kind it resembles, their sum how much it repeats itself. A logistic
curve, fitted on labelled documents that the dictionaries have not seen, turns
both into the probability of label 1."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import frugal, read, text_or_empty

#: Labelled documents used: half for the dictionaries, half for the curve.
SAMPLE = 10_000
#: The dictionaries are trained on pieces of whole documents, of so many bytes; and on so many pieces at most.
PIECE_BYTES = 4_000
PIECES = 8_000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
_FEATURES = ["difference", "size"]


class Model(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of difference, size and 1


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1).

    Takes up to ``sample`` labelled documents, chosen by a hash of their id, and of
    half of them up to PIECES pieces, from anywhere in their texts. Rows
    with a null id or label are left out. Where a label has no document, every
    score is the other one's share (0.5 without any)."""
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
    first = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    data = F.encode("text", "utf-8")
    starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(PIECE_BYTES))
    seen = (rows.filter(first).select("doc_id", "quality", F.explode(F.transform(starts, lambda at: F.struct(
                at.alias("at"), F.substring(data, at, F.lit(PIECE_BYTES)).alias("data")))).alias("piece"))
            .orderBy(F.xxhash64("doc_id", "piece.at"), "doc_id", "piece").limit(PIECES).select("quality", "piece.data").collect())
    good, bad = (_dictionary([bytes(r["data"]) for r in seen if r["quality"] == q]) for q in (1, 0))
    rest = rows.filter(~first).select("quality", "text").mapInArrow(_sizes(good, bad, ["quality"]), "quality int, difference double, size double").collect()
    x = np.array([(r["difference"], r["size"], 1.0) for r in rest]).reshape(-1, 3)
    return Model(good, bad, tuple(_logistic(x, np.array([r["quality"] for r in rest], dtype=float))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.5) of every row.

    A null text counts as empty; an empty text gets the score of its sizes too."""
    a, b, c = model.weights
    value: Column = 1 / (1 + F.exp(-(F.col("difference") * a + F.col("size") * b + F.lit(c))))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(_sizes(model.good, model.bad, ["doc_id"]), "doc_id long, difference double, size double")
            .select("doc_id", value.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model predicts 1 for."""
    a, b, c = model.weights

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model.good, model.bad)
        for batch in batches:
            x = np.array([sizes(t) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield batch.filter(pa.array(x @ [a, b] + c >= 0))

    return docs.mapInArrow(run, docs.schema)


class _Sizes:
    """Compressed sizes of a text with both dictionaries, per byte."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False) for d in (good, bad))

    def __call__(self, text: str | None) -> tuple[float, float]:
        data = (text or "").encode()
        good, bad = len(self.good.compress(data)), len(self.bad.compress(data))
        # The constant keeps the frame's own bytes from deciding over short texts.
        return (bad - good) / (len(data) + 50), (bad + good) / (len(data) + 50)


def _sizes(good: bytes, bad: bytes, keep: list[str]):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(good, bad)
        for batch in batches:
            found = [sizes(t) for t in batch.column("text").to_pylist()]
            difference, size = zip(*found) if found else ((), ())
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(difference, pa.float64()), pa.array(size, pa.float64())],
                                  [*keep, *_FEATURES])

    return run


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method on scaled columns."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return np.array([0.0, 0.0, np.log(share / (1 - share))])
    mean, scale = x.mean(0), x.std(0) + 1e-12
    mean[-1], scale[-1] = 0, 1
    z, w = (x - mean) / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z.T * (p * (1 - p))) @ z + ridge * np.eye(len(w)), z.T @ (y - p) - ridge * w)
    w /= scale
    w[-1] -= w[:-1] @ mean[:-1]
    return w


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labels that are not held out."""
    return train(docs, labels.filter(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of training."""
    docs = read(spark, folder, "documents")
    found = score(docs, trained(docs, read(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
