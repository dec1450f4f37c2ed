"""Document fingerprints that tell how much two texts share.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range, so it grows with the text: the fingerprints of a page and of the book it
was taken from still meet on the same hashes. The union of two fingerprints is
that of both texts together. Short texts keep their LEAST smallest hashes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.neighbours import with_neighbours
from fleetlens.llm.tables import read, text_or_empty
from fleetlens.llm.words import shingle_sets

FRACTION = 1 / 16
LEAST = 32
_LIMIT = np.uint64(int(FRACTION * 2**64))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The part of a text's sorted distinct shingle hashes that its fingerprint keeps."""
    return hashes[:max(LEAST, int(np.searchsorted(hashes, _LIMIT)))]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return sketch(np.union1d(*_common_range(a, b)))


def _common_range(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sketches up to the hash below which each is complete."""
    top = min((max(_LIMIT, s[-1]) for s in (a, b) if len(s) >= LEAST), default=None)
    return (a, b) if top is None else (a[:np.searchsorted(a, top, side="right")], b[:np.searchsorted(b, top, side="right")])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two texts without words, 0 if one has none."""
    a, b = _common_range(a, b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    together = len(a) + len(b) - shared
    return shared / together if together else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    a, b = _common_range(a, b)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def encode(s: np.ndarray) -> str:
    return base64.b64encode(s.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row; a null or blank text has an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encode(sketch(s)) for s in shingle_sets(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint string"))


_EDITS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, kept_by_edit double")


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one.

    Each text's second half (the smaller one of an odd text) is replaced by the
    beginning of the next document, in the order of doc_id and the last followed
    by the first. Returns doc_id, n_chars, the edited text's SHA-256, both
    fingerprints, their likeness, the likeness to the next document, and the
    share of the text's shingles found in the edited one. Null texts are empty,
    null ids come first, and rows with equal ids follow by a hash of their text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    rows = rows.withColumns({"place": F.coalesce("doc_id", F.lit(-(1 << 63))), "version": F.xxhash64("text")})
    paired = with_neighbours(rows, ["place", "version"], "text", ring=True)
    return paired.select("doc_id", "text", "next").mapInArrow(_compared, _EDITS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            texts, following = part.column("text").to_pylist(), part.column("next").to_pylist()
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
            a, b, c = ([sketch(s) for s in shingle_sets(pa.array(x, pa.string()))] for x in (texts, edited, following))
            yield pa.record_batch([
                part.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(map(encode, a)), pa.array(map(encode, b)), pa.array(map(likeness, a, b), pa.float64()),
                pa.array(map(likeness, a, c), pa.float64()), pa.array(map(containment, a, b), pa.float64()),
            ], [c.split()[0] for c in _EDITS.split(", ")])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and what half an edit does to them."""
    return edit_sensitivity(read(spark, folder, "documents"))
