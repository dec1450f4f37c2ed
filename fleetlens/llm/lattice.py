"""Likelihood of texts under a subword model that sums over all segmentations.

A word can be cut into pieces of a vocabulary in many ways; its probability is
the sum over all of them, found by a forward recursion in log space. The pieces
are those of an existing tokenizer. Their probabilities start from its own order
of scores and are re-estimated from the words of the training documents, each
weighted by its count (expectation maximisation over the lattice).

A word seen in training is one more piece by itself, with its discounted count;
the discounts' mass goes to the lattice. Counts are kept by group of documents
(languages, say), and a text's probability is the sum over the groups of the
group's share times the text's probability in it. The score needs no knowledge
of the text's own group."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import gathered, read, stored, text_or_empty
from fleetlens.llm.words import lower, mix, slices, split_words

VOCABULARY = "piece_bpe_32k.model"
#: Rounds of re-estimation.
ROUNDS = 2
#: Longer words are taken as several, cut after each so many bytes.
WORD_BYTES = 64
DISCOUNT = 0.75
#: Words whose lattices are computed together.
WORDS = 100_000
#: Groups that the training documents are counted by; all others, and those without a language, form one more.
LANGUAGES = ("en", "de", "fr", "es")
#: Most frequent words whose counts and scores every task holds (64 bytes each); the others are joined.
HELD = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class Pieces(NamedTuple):
    """Sorted hashes of the pieces and their natural-log probabilities."""

    hash: np.ndarray
    logp: np.ndarray
    longest: int
    maybe: np.ndarray  # slots that some piece's hash falls into

    def with_logp(self, logp: np.ndarray) -> Pieces:
        return self._replace(logp=logp)


def load_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece model that lower-case words can hold, and
    every single byte. Better-ranked pieces start with more probability."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found: dict[bytes, int] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        inner = piece[1:] if piece[:1] == b" " else piece
        plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        if plain and piece and piece == piece.lower() and b" " not in inner:
            found.setdefault(piece, len(found))
    for b in range(256):
        found.setdefault(bytes([b]), len(found))
    hashes = np.array([_hash(np.frombuffer(p, np.uint8)) for p in found], np.uint64)
    weight = 1.0 / (np.arange(len(found)) + 100.0)
    order = np.argsort(hashes)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return Pieces(hashes[order], np.log(weight / weight.sum())[order], max(map(len, found)), maybe)


def _hash(data: np.ndarray) -> np.uint64:
    out = np.zeros(1, np.uint64)
    for b in data:
        out = out * _BASE + _BYTE[b]
    return mix(out)[0]


def word_lattices(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Natural-log probability of each word (at most WORD_BYTES long), and with
    ``counts`` the expected number of times each piece is used."""
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    score, used = np.zeros(len(words)), np.zeros(len(pieces.hash))
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        data = np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), n)
        prefix = np.zeros((n + 1, len(at)), np.uint64)
        for j in range(n):
            prefix[j + 1] = prefix[j] * _BASE + _BYTE[data[:, j]]
        forward = np.full((n + 1, len(at)), -np.inf)
        forward[0] = 0
        edges = []
        for j in range(1, n + 1):
            power = np.uint64(1)
            for i in range(j - 1, max(-1, j - 1 - pieces.longest), -1):
                with np.errstate(over="ignore"):
                    power = power * _BASE
                h = mix(prefix[j] - prefix[i] * power)
                rows = np.flatnonzero(pieces.maybe[(h >> np.uint64(44)).astype(np.int64)])
                piece = np.minimum(np.searchsorted(pieces.hash, h[rows]), len(pieces.hash) - 1)
                hit = pieces.hash[piece] == h[rows]
                rows, piece = rows[hit], piece[hit]
                forward[j, rows] = np.logaddexp(forward[j, rows], forward[i, rows] + pieces.logp[piece])
                if counts is not None:
                    edges.append((i, j, rows, piece))
        score[at] = forward[n]
        if counts is not None:
            backward = np.full((n + 1, len(at)), -np.inf)
            backward[n] = 0
            for i, j, rows, piece in reversed(edges):  # by falling j, so backward[j] is complete
                step = pieces.logp[piece] + backward[j, rows]
                backward[i, rows] = np.logaddexp(backward[i, rows], step)
                used += np.bincount(piece, np.exp(forward[i, rows] + step - forward[n, rows]) * counts[at[rows]], len(used))
    return score, used


def score_texts(docs: DataFrame, trains: Column, vocabulary: str, groups: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, trains, n_tokens, n_known,
    train_tokens, base_score and score.

    The model learns from the rows for which ``trains`` holds, whose lang names
    their group; those with a null lang or one outside ``groups`` are a group too. Tokens are lower-cased words and one end per text, so a null or
    empty text has one token. score is the model's log10 probability of the text;
    base_score that of single words counted with one added. Rows may repeat: each
    counts."""
    groups, k = list(groups), range(len(groups) + 1)  # group 0 holds the rows of no other
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"),
                       F.coalesce(F.array_position(F.lit(groups), F.col("lang")), F.lit(0)).cast("int").alias("group"))
    ends = {(r["trains"], r["group"]): r["count"] for r in rows.groupBy("trains", "group").count().collect()}
    trained = F.col("group") >= 0
    words = stored(rows.mapInArrow(_word_counts, "word binary, group int, seen long").groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum(F.when(trained, F.col("seen")).otherwise(0)).alias("known"),
        *[F.sum(F.when(F.col("group") == i, F.col("seen")).otherwise(0)).alias(f"c_{i}") for i in k]), "words")
    count = words.agg(F.sum("known").alias("known"), F.count_if(F.col("known") > 0).alias("kinds"),
                      *[F.sum(f"c_{i}").alias(f"n_{i}") for i in k], *[F.count_if(F.col(f"c_{i}") > 0).alias(f"v_{i}") for i in k]).first()
    train_docs = sum(n for (t, _), n in ends.items() if t)
    total, kinds = (count["known"] or 0) + train_docs, count["kinds"] + (train_docs > 0)
    size = [(count[f"n_{i}"] or 0, count[f"v_{i}"]) for i in k]

    pieces = load_pieces(vocabulary)
    for _ in range(ROUNDS):
        used = np.full(len(pieces.hash), 0.01)
        for r in (words.filter("known > 0").select("word", "known").mapInArrow(_piece_counts(pieces), "piece int, used double")
                  .groupBy("piece").agg(F.sum("used").alias("used")).collect()):
            used[r["piece"]] += r["used"]
        pieces = pieces.with_logp(np.log(used / used.sum()))

    s = [f"s_{i}" for i in k]
    scored = stored(words.mapInArrow(_word_scores(pieces, size), "word long, seen long, known long, " + ", ".join(f"{c} double" for c in s)), "word-scores")
    held = scored.orderBy(F.desc("seen"), "word").limit(HELD).toArrow().sort_by("word")
    texts = stored(rows.drop("group").mapInArrow(_text_scores(held, s), _TEXT + ", ".join(f"{c} double" for c in s)), "text-scores")
    rare = (texts.filter("word is not null").select("row", "word", "times").join(scored, "word").groupBy("row").agg(
        F.sum(F.when(F.col("known") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.col("known") + 1)).alias("more_base"), *[F.sum(F.col("times") * F.col(c)).alias(f"more_{c}") for c in s]))
    whole = texts.filter("word is null").drop("word", "times").join(rare, "row", "left")

    def both(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    end = (train_docs + 1) / (total + 2)
    share = [(ends.get((True, i), 0) + 1) / (train_docs + len(k)) for i in k]
    by_group = [both(c) + float(np.log(p)) for c, p in zip(s, share)]
    top = F.greatest(*by_group) if len(by_group) > 1 else by_group[0]
    marginal = top + F.log(sum((F.exp(g - top) for g in by_group), F.lit(0.0)))
    tokens = F.col("n_words") + 1
    return whole.select(
        "doc_id", "trains", tokens.alias("n_tokens"), (both("known") + int(train_docs > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("base") + float(np.log10(train_docs + 1)) - tokens * float(np.log10(total + kinds + 1))).alias("base_score"),
        ((marginal + F.col("n_words") * float(np.log1p(-end)) + float(np.log(end))) / float(np.log(10))).alias("score"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with how often they occur, by group; -1 is the group of what is not trained on."""
    for batch in batches:
        texts = batch.column("text")
        of_text = np.where(batch.column("trains").to_numpy(zero_copy_only=False), batch.column("group").to_numpy(), -1)
        for i, j in slices(texts, 4 << 20):
            words = split_words(texts.slice(i, j - i))
            group = of_text[i:j][words.text]
            _, at, seen = np.unique(words.hash + mix(group + 2), return_index=True, return_counts=True)
            data = lower(words.data).tobytes()
            yield pa.record_batch([pa.array([data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())], pa.binary()),
                                   pa.array(group[at].astype(np.int32)), pa.array(seen.astype(np.int64))], ["word", "group", "seen"])


def _short(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words cut after every WORD_BYTES bytes, and which word each part is of."""
    parts = [(w[i:i + WORD_BYTES], k) for k, w in enumerate(words) for i in range(0, len(w), WORD_BYTES)]
    return [p for p, _ in parts], np.array([k for _, k in parts], np.int64)


def _piece_counts(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(pieces.hash))
        for batch in gathered(batches, WORDS):
            words, of = _short(batch.column("word").to_pylist())
            used += word_lattices(words, pieces, batch.column("known").to_numpy()[of])[1]
        at = np.flatnonzero(used)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(used[at])], ["piece", "used"])

    return run


def _word_scores(pieces: Pieces, size: list[tuple[int, int]]):
    """Per word its natural-log probability in each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, WORDS):
            words = batch.column("word").to_pylist()
            parts, of = _short(words)
            spelled = np.bincount(of, word_lattices(parts, pieces)[0], len(words))
            columns = []
            for i, (n, kinds) in enumerate(size):
                seen = np.maximum(batch.column(f"c_{i}").to_numpy() - DISCOUNT, 0) / max(n, 1)
                rest = np.log(DISCOUNT * kinds / n) if n else 0.0
                with np.errstate(divide="ignore"):
                    columns.append(np.logaddexp(np.log(seen), rest + spelled))
            hashed = split_words(pa.array([w.decode() for w in words], pa.string())).hash.view(np.int64)
            yield pa.record_batch([pa.array(hashed), batch.column("seen"), batch.column("known"), *map(pa.array, columns)],
                                  ["word", "seen", "known", *(f"s_{i}" for i in range(len(size)))])

    return run


_TEXT = "row long, doc_id long, trains boolean, n_words long, word long, times long, known long, base double, "


def _text_scores(held: pa.Table, s: list[str]):
    """Per text the sums over its frequent words; and a row for each other word it has."""
    hashes, known = held.column("word").to_numpy(), held.column("known").to_numpy()
    columns = np.stack([known > 0, np.log10(known + 1.0), *(held.column(c).to_numpy() for c in s)])
    names = ["row", "doc_id", "trains", "n_words", "word", "times", "known", "base", *s]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), *[pa.float64()] * len(s)]

    def rows(n: int, **given: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([given.get(c, pa.nulls(n, t)) for c, t in zip(names, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            for i, j in slices(batch.column("text"), 4 << 20):
                part = batch.slice(i, j - i)
                words = split_words(part.column("text"))
                row, n = first + np.arange(j - i), j - i
                first += n
                unique, inverse = np.unique(words.hash.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, unique), max(len(hashes) - 1, 0))
                hit = hashes[at] == unique if len(hashes) else np.zeros(len(unique), bool)
                own = hit[inverse]
                text, word = words.text[own], at[inverse[own]]
                sums = [np.bincount(text, c[word], n) for c in columns]
                yield rows(n, row=pa.array(row), doc_id=part.column("doc_id"), trains=part.column("trains"), n_words=pa.array(np.diff(words.first)),
                           known=pa.array(sums[0].astype(np.int64)), base=pa.array(sums[1]), **dict(zip(s, map(pa.array, sums[2:]))))
                text, word = words.text[~own], words.hash[~own]
                _, at, times = np.unique(word + mix(text), return_index=True, return_counts=True)
                yield rows(len(at), row=pa.array(row[text[at]]), word=pa.array(word[at].view(np.int64)), times=pa.array(times.astype(np.int64)))

    return run


def document_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's probability under a model that a seventh of them is held out of.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return (score_texts(read(spark, folder, "documents"), ~held_out, vocabulary)
            .select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
