"""Packing tokenized documents into training sequences with a steady source mix.

Every source has a queue. A task cuts the token stream of each queue into slots
of equal size; what is too short for a slot at the end of a task is handed on to
fewer tasks, until one is left that joins the remains of all sources. Slots are
dealt to sequences by deficit round-robin: each round is worth one sequence, a
queue earns its share of it, serves the whole slots it has credit for and keeps
the rest of its credit. As credit only depends on the round's number, any task
computes any slot's place directly, so deficits carry over sequences and
partitions without a sequential pass, and token ids are never shuffled."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fleetlens.llm.tables import frugal, read, stored, text_or_empty
from fleetlens.llm.words import slices, split_words

SEQUENCE_TOKENS = 2048
SLOT_TOKENS = 256
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Tasks whose remains one later task joins.
GATHERED = 64
#: Most (task, source) pairs that are broadcast (about 40 bytes each).
BROADCAST_ROWS = 500_000
#: Words whose ids a task remembers.
REMEMBERED = 400_000
#: Bytes of text tokenized at a time (a longer text is still taken whole).
TOKENIZED_BYTES = 1 << 18

_PIECES = ("doc_id long, source string, start long, ids array<int>, doc_tokens long, "
           "queue string, task long, slot long, slot_offset int, full boolean")
_COLUMNS = ["doc_id", "source", "start", "ids", "doc_tokens", "queue", "task", "slot", "slot_offset", "full"]


def pack(docs: DataFrame, vocabulary: str, shares: Mapping[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, slot_tokens: int = SLOT_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: doc_id, source, start (tokens of the
    document before it), ids, doc_tokens, sequence_id and offset (its place there).

    A document's tokens are its text's ids by the tokenizer file ``vocabulary``
    (which must not join words over white space) and ``end_id``; a null text is
    empty, so it has the end id alone. Every token of every row, repeated or not,
    lies in exactly one piece. Sequences are full but for the last one.

    ``shares`` are the token proportions wanted in every sequence, by source; by
    default those of ``docs``, so that all sources last to the end. A source
    whose tokens run out leaves its share to the others; sources without a share
    come once those with one have run out. Rows with a null source form a queue
    of their own. The number of different sources must fit the driver's memory."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       text_or_empty().alias("text"))
    cut = stored(docs.mapInArrow(_tokenized(vocabulary, end_id, slot_tokens), _PIECES), "pieces")
    pieces = cut.filter("slot is not null")
    tasks, level = cut.select("task").distinct().count(), 1
    while True:
        tasks = max(1, -(-tasks // GATHERED))
        loose = cut.filter("slot is null").repartition(tasks) if tasks > 1 else cut.filter("slot is null").coalesce(1)
        cut = stored(loose.mapInArrow(_gathered(slot_tokens, level, tasks == 1), _PIECES), "pieces")
        pieces = pieces.union(cut.filter("slot is not null"))
        if tasks == 1:
            break
        level += 1
    return _dealt(pieces, shares, sequence_tokens // slot_tokens, slot_tokens)


def _dealt(pieces: DataFrame, shares: Mapping[str, float] | None, per_sequence: int, slot_tokens: int) -> DataFrame:
    """Sequence and offset of every piece, by deficit round-robin over the queues."""
    slots = stored(pieces.filter("full").groupBy("queue", "task").agg((F.max("slot") + 1).alias("slots")), "slots")
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = slots.select(F.col("queue").alias("of_queue"), F.col("task").alias("of_task"), F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("earlier"))
    length = {r["queue"]: r["n"] for r in slots.groupBy("queue").agg(F.sum("slots").alias("n")).collect()}
    wanted = [q for q in length if q in (shares or {}) and shares[q] > 0]
    place, begin = F.lit(None).cast("long"), 0
    for group, weight in ((wanted, shares or {}), ([q for q in length if q not in wanted], length)):
        if group:
            order = sorted(group, key=lambda q: (q is None, q or ""))
            total = sum(weight[q] for q in order)
            parts = [max(1, round(1e6 * weight[q] / total)) for q in order]
            for i, q in enumerate(order):
                own = F.col("queue").isNull() if q is None else F.col("queue") == q
                place = F.when(own, F.lit(begin) + _place(i, [length[x] for x in order], parts, per_sequence)).otherwise(place)
            begin += sum(length[q] for q in order)
    if slots.count() <= BROADCAST_ROWS:
        tasks = F.broadcast(tasks)
    placed = (pieces.join(tasks, F.col("queue").eqNullSafe(F.col("of_queue")) & (F.col("task") == F.col("of_task")), "left")
              .select(*_COLUMNS, (F.coalesce("earlier", F.lit(0)) + F.col("slot")).alias("nth"))
              .withColumn("place", F.when(F.col("full"), place).otherwise(F.lit(begin))))
    return placed.select("doc_id", "source", "start", "ids", "doc_tokens",
                         F.expr(f"place div {per_sequence}").alias("sequence_id"),
                         (F.col("place") % per_sequence * slot_tokens + F.col("slot_offset")).alias("offset"))


def _place(own: int, lengths: list[int], parts: list[int], per_sequence: int) -> Column:
    """Place of the ``nth`` slot of queue ``own`` among those of all queues.

    After r rounds a queue has earned r * per_sequence * part / total slots, and
    served the whole ones. A slot goes out in the first round that covers it,
    after what all queues served in earlier rounds and smaller queues in this one."""
    total = sum(parts)
    step = per_sequence * parts[own]
    round_ = f"((nth + 1) * {total} + {step - 1}) div {step}"
    served = [f"least({n}L, (r * {per_sequence * p}) div {total})" for n, p in zip(lengths, parts)]
    now, before = (lambda i: served[i]), (lambda i: served[i].replace("(r *", "((r - 1) *"))
    terms = [now(i) if i < own else before(i) for i in range(len(parts)) if i != own]
    return F.expr(f"transform(array({round_}), r -> {' + '.join(['nth', *terms])})[0]")


class _Slots:
    """Cuts queues of pieces into slots; one per task."""

    def __init__(self, size: int, task: int):
        self.size, self.task = size, task
        self.open: dict = defaultdict(list)  # by queue, the pieces of the slot that is not full yet
        self.held: dict = defaultdict(int)
        self.next: dict = defaultdict(int)
        self.rows: list[tuple] = []

    def add(self, queue: str | None, doc_id: int | None, source: str | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        at = 0
        while at < len(ids):
            held = self.held[queue]
            take = ids[at:at + self.size - held]
            self.open[queue].append((doc_id, source, start + at, take, doc_tokens, held))
            at += len(take)
            self.held[queue] = held + len(take)
            if self.held[queue] == self.size:
                self.close(queue, True)

    def close(self, queue: str | None, full: bool) -> None:
        slot = self.next[queue]
        self.rows += [(*p[:5], queue, self.task, slot, p[5], full) for p in self.open.pop(queue, [])]
        self.next[queue], self.held[queue] = slot + 1, 0

    def loose(self) -> Iterator[tuple]:
        for pieces in self.open.values():
            yield from ((*p[:5], None, self.task, None, None, None) for p in pieces)

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        doc, source, start, ids, tokens, queue, task, slot, offset, full = zip(*rows)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
        long = pa.int64()
        return pa.record_batch([pa.array(doc, long), pa.array(source, pa.string()), pa.array(start, long), ids, pa.array(tokens, long),
                                pa.array(queue, pa.string()), pa.array(task, long), pa.array(slot, long), pa.array(offset, pa.int32()), pa.array(full, pa.bool_())], _COLUMNS)

    def flush(self, least: int = 4_000) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            yield self.batch(self.rows)
            self.rows = []


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Marks that the tokenizer never joins with a letter beside them. Not among
#: them: the apostrophe, and what control tokens are written with.
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


#: Words of Latin letters alone.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _between_letters_and_marks(data: np.ndarray) -> np.ndarray:
    letter, mark = _LETTER[data], _MARK[data]
    accented = np.zeros(len(data) + 1, dtype=bool)  # U+00C0 to U+00FF, but for the two that are signs
    accented[:-2] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = ((letter | np.append(False, accented[:-2]))[:-1] & mark[1:]) | (mark[:-1] & (letter | accented[:-1])[1:])
    return begins


class WordIds:
    """Token ids of whole texts, looked up by word: the tokenizer only sees words
    that it has not met of late. Words end at white space, and between a
    letter and a punctuation mark."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        # Plain words need no normalizing and no splitting but at spaces, and their last id is one that ends a word.
        self.plain = Tokenizer.from_file(vocabulary)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.clear()

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each has."""
        plain = np.fromiter((_PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        simple = [w.lower() for w, p in zip(words, plain) if p]
        joined = self.plain.encode_batch_fast([" ".join(simple[i:i + 1000]) for i in range(0, len(simple), 1000)], add_special_tokens=False)
        own = np.concatenate([np.array(e.ids, np.int32) for e in joined] or [np.zeros(0, np.int32)])
        others = [e.ids for e in self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
        size = np.zeros(len(words), np.int64)
        size[plain] = np.diff(np.flatnonzero(self.ends_word[own]), prepend=-1)
        size[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        ids, of_plain = np.empty(size.sum(), np.int32), np.repeat(plain, size)
        ids[of_plain] = own
        ids[~of_plain] = np.fromiter(chain.from_iterable(others), np.int32)
        return ids, size

    def clear(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes, and where each word's ids are
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin."""
        words = split_words(texts, fold=False, cut=_between_letters_and_marks)
        unique, at, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.clear()
        near = np.searchsorted(self.known, unique)
        index = np.full(len(unique), -1)
        found = np.flatnonzero(near < len(self.known))
        found = found[self.known[near[found]] == unique[found]]
        index[found] = self.place[near[found]]
        new = np.flatnonzero(index < 0)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
            ids, size = self.encode([data[a:b].decode() for a, b in spans])
            index[new] = np.arange(len(new)) + len(self.known)
            self.known = np.insert(self.known, near[new], unique[new])
            self.place = np.insert(self.place, near[new], index[new])
            self.first = np.concatenate([self.first, np.cumsum(size) + self.first[-1]])
            self.ids = np.concatenate([self.ids, ids])
        word = index[inverse]
        size = self.first[word + 1] - self.first[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[word] - ends[:-1], size)]
        return ids, ends[words.first]


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """This worker's tokenizer. Tasks let go of it when they end, as the worker stays."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    return WordIds(vocabulary)


def _tokenized(vocabulary: str, end_id: int, slot_tokens: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, slots = word_ids(vocabulary), _Slots(slot_tokens, TaskContext.get().partitionId())
        for batch in batches:
            docs, sources, texts = batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), batch.column("text")
            for i, j in slices(texts, TOKENIZED_BYTES):
                ids, first = encode(texts.slice(i, j - i))
                for k in range(i, j):
                    own = np.append(ids[first[k - i]:first[k - i + 1]], np.int32(end_id))
                    slots.add(sources[k], docs[k], sources[k], 0, own, len(own))
                yield from slots.flush()
        yield from slots.flush(1)
        slots.rows = list(slots.loose())
        yield from slots.flush(1)
        word_ids.cache_clear()

    return run


#: The queue of what single sources could not fill a slot with.
_MIXED = "\0mixed"


def _gathered(slot_tokens: int, level: int, last: bool):
    """Fills slots from the remains of several tasks; the last task then joins
    what all sources have left."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots(slot_tokens, (level << 40) + TaskContext.get().partitionId())
        for batch in batches:
            for p in batch.select(_COLUMNS[:5]).to_pylist():
                slots.add(p["source"], p["doc_id"], p["source"], p["start"], np.array(p["ids"], np.int32), p["doc_tokens"])
            yield from slots.flush()
        if last:
            rest = list(slots.loose())
            slots.open.clear()
            for doc_id, source, start, ids, doc_tokens, *_ in rest:
                slots.add(_MIXED, doc_id, source, start, ids, doc_tokens)
            slots.close(_MIXED, False)
        yield from slots.flush(1)
        slots.rows = list(slots.loose())
        yield from slots.flush(1)

    return run


def crc32_of_ids(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list's ids as little-endian unsigned 32-bit numbers."""
    flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
    ends = ids.offsets.to_numpy() * 4
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of ``documents`` goes, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return digest(pack(read(spark, folder, "documents"), vocabulary))


def digest(pieces: DataFrame) -> DataFrame:
    """``pack``'s pieces with their length and checksum in place of their ids."""
    checksum = F.arrow_udf(crc32_of_ids, "long")
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), checksum("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")
