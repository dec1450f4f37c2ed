"""Removing passages that repeat across a corpus, by runs of sentences.

A text is cut into sentences: at a full stop, exclamation or question mark, or a
line break; a sentence of over LONG_SENTENCE words is cut further into clauses,
at words chosen by their hash, so a passage pasted into the middle of some
other sentence is cut alike everywhere. For every sentence, the shortest runs of
at least two sentences and SPAN_WORDS words that begin and that end with it are
hashed; together those inside a repeated passage cover all of it. Of the runs that
occur several times, the first occurrence (smallest doc_id, then earliest in the text)
stays; sentences that any other occurrence covers are removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import free_name, frugal, read, text_or_empty
from fleetlens.llm.words import Words, powers, mix, slices, split_words

SPAN_WORDS = 20
LONG_SENTENCE = 16
#: Runs (36 bytes each) that a task compares before they are dealt out.
HELD_RUNS = 2_000_000
#: Of this many consecutive words in a long sentence, at least one begins a clause.
CLAUSE_WORDS = 8

_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?")] = True


def remove_repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, plus the long column
    ``removed_words`` (with underscores appended where ``docs`` has that name).

    Every row stays: null texts stay null, texts shorter than a run stay as they
    are, and a text whose sentences all repeat earlier ones becomes empty. Word
    order, spacing and line breaks of what stays are untouched. Rows equal in
    doc_id and text count as one document and keep the same text; a null doc_id
    comes after all others."""
    name = free_name(docs, "removed_words")
    key, version, repeats = (free_name(docs, c) for c in ("doc_key", "text_version", "repeats"))
    docs = docs.withColumns({key: F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                             version: F.xxhash64("text")})
    source = docs.select(F.col(key).alias("doc"), F.col(version).alias("version"), text_or_empty().alias("text"))
    place, in_span = F.struct("doc", "version", "sentence"), Window.partitionBy("span")
    covered = (source.mapInArrow(_spans(span_words), "span long, doc long, version long, sentence int, sentences int, later boolean")
               .withColumn("first", F.min(place).over(in_span))
               .filter(F.col("later") | (place != F.col("first")))
               .groupBy("doc", "version").agg(F.collect_set(F.struct("sentence", "sentences")).alias(repeats))
               .withColumnsRenamed({"doc": key, "version": version}))
    out = docs.drop(key, version).withColumn(name, F.lit(0).cast("long")).schema
    changed = docs.join(covered, [key, version], "left")
    return changed.mapInArrow(_without(repeats, name, out.names), out)


def sentence_starts(words: Words) -> np.ndarray:
    """Indexes of the words that begin a sentence or clause."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    begins = np.zeros(n, dtype=bool)
    begins[1:] = _STOPS[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
    begins[0] = True
    begins[1:] |= words.text[1:] != words.text[:-1]
    starts = np.flatnonzero(begins)
    length = np.diff(np.append(starts, n))
    return np.flatnonzero(begins | (np.repeat(length > LONG_SENTENCE, length) & _clauses(words)))


def _clauses(words: Words) -> np.ndarray:
    """Words whose hash is the least of some CLAUSE_WORDS consecutive ones of their text."""
    n, w = len(words.hash), CLAUSE_WORDS
    if n < w:
        return np.zeros(n, dtype=bool)
    whole = words.text[w - 1:] == words.text[:n - w + 1]
    least = np.where(whole, np.lib.stride_tricks.sliding_window_view(words.hash, w).min(axis=1), np.uint64(0))
    around = np.concatenate([np.zeros(w - 1, np.uint64), least, np.zeros(w - 1, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(around, w).max(axis=1) == words.hash


def _spans(span_words: int):
    """The runs of all texts. Of those that a task meets several times only the
    first can be the first of all; the others, marked ``later``, are dealt out by
    their place instead, so no run's rows gather in one task."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for i, j in slices(batch.column("text")):
                found = _runs(batch.slice(i, j - i), span_words)
                held.append(found)
                rows += len(found[0])
                if rows > HELD_RUNS:
                    yield _first_marked(held)
                    held, rows = [], 0
        if held:
            yield _first_marked(held)

    return run


def _runs(texts: pa.RecordBatch, span_words: int) -> tuple[np.ndarray, ...]:
    """Hash, document, version, first sentence and number of sentences of every run."""
    words = split_words(texts.column("text"))
    starts = sentence_starts(words)
    bounds, k = np.append(starts, len(words.hash)), np.arange(len(starts))
    text = words.text[starts]
    last = np.maximum(np.searchsorted(bounds, starts + span_words), k + 2)
    ok = (last <= len(starts)) & (bounds[np.minimum(last, len(starts))] <= words.first[1:][text])
    # The run that ends with sentence k, unless it is also the shortest from where it begins.
    begin = np.minimum(np.searchsorted(bounds, bounds[1:] - span_words, side="right") - 1, k - 1)
    ends = (begin >= 0) & (bounds[begin] >= words.first[text]) & (last[begin] != k + 1)
    k, last = np.concatenate([k[ok], begin[ends]]), np.concatenate([last[ok], k[ends] + 1])
    a, b = bounds[k], bounds[last]
    up, down = powers(1 << max(20, int(len(words.data)).bit_length()))
    total = np.zeros(len(words.hash) + 1, dtype=np.uint64)
    np.cumsum(words.hash * up[:len(words.hash)], out=total[1:])
    span = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)).view(np.int64)
    text = words.text[a]
    sentence = k - np.searchsorted(starts, words.first[text])
    return span, texts.column("doc").to_numpy()[text], texts.column("version").to_numpy()[text], sentence, last - k


def _first_marked(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    span, doc, version, sentence, sentences = (np.concatenate(c) for c in zip(*held))
    order = np.lexsort((sentence, version, doc, span))
    same = np.zeros(len(span), dtype=bool)  # as the one before it, but at another place
    a, b = order[:-1], order[1:]
    same[b] = (span[a] == span[b]) & ((doc[a] != doc[b]) | (version[a] != version[b]) | (sentence[a] != sentence[b]))
    # What follows a marked run at the same place (a repeated row) is marked too.
    repeat = np.flatnonzero((span[a] == span[b]) & ~same[b])
    for i in repeat:
        same[b[i]] = same[a[i]]
    span = np.where(same, mix(span.view(np.uint64) ^ mix(doc.astype(np.uint64)) + sentence.astype(np.uint64)).view(np.int64), span)
    return pa.record_batch([pa.array(span), pa.array(doc), pa.array(version), pa.array(sentence.astype(np.int32)),
                            pa.array(sentences.astype(np.int32)), pa.array(same)], ["span", "doc", "version", "sentence", "sentences", "later"])


def _without(repeats: str, name: str, columns: list[str]):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
            for i, spans in enumerate(batch.column(repeats)):
                if spans.is_valid:
                    texts[i], removed[i] = _cut(texts[i], [(s["sentence"], s["sentences"]) for s in spans.as_py()])
            held = {"text": pa.array(texts, batch.column("text").type), name: pa.array(removed)}
            yield pa.record_batch([held[c] if c in held else batch.column(c) for c in columns], columns)

    return run


def _cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the covered sentences, and how many words went."""
    words = split_words(pa.array([text]))
    starts = sentence_starts(words)
    edge = np.zeros(len(starts) + 1, np.int64)
    for first, count in spans:
        edge[first] += 1
        edge[first + count] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    sizes = np.diff(np.append(starts, len(words.hash)))
    # A sentence reaches to the next one's first word; what stands before the first word belongs to the first.
    cuts = np.append(words.start[starts], len(words.data))
    cuts[0] = 0
    data = words.data.tobytes()
    kept = b"".join(data[a:b] for a, b, out in zip(cuts[:-1], cuts[1:], gone) if not out)
    return kept.decode(), int(sizes[gone].sum())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return remove_repeated_spans(read(spark, folder, "documents"))
