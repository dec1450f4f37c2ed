"""Words, shingles and their 64-bit hashes, computed for whole Arrow columns.

A word is a maximal run of bytes other than the ASCII white space characters
(space and 0x09-0x0D); the letters A-Z count as a-z. Everything works on the
column's UTF-8 buffer with NumPy, so no Python object is made per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time (a longer text is still taken whole).
CHUNK_BYTES = 1 << 17

#: Powers of the hash base that a worker keeps; texts need as many as they have bytes.
_KEPT_POWERS = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: What each byte counts in a word's hash, with letter case ignored and kept.
_FOLDED = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


class Words(NamedTuple):
    """The words of some consecutive texts, in order."""

    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    text: np.ndarray  # which text each word is in
    first: np.ndarray  # text i has the words first[i]:first[i + 1]
    hash: np.ndarray  # of each word, uint64


def slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``limit`` bytes each."""
    offsets = byte_offsets(texts)
    i, n = 0, len(texts)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def byte_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def split_words(texts: pa.Array, fold: bool = True, cut: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """The words of ``texts`` (no nulls) with their hashes, A-Z as a-z if ``fold``.

    ``cut`` may tell, of all bytes, where within a word another one begins."""
    n = len(texts)
    offsets = byte_offsets(texts) if n else np.zeros(1, np.int64)
    buffer = texts.buffers()[2] if n else None
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(buffer, dtype=np.uint8, count=size, offset=int(offsets[0])) if size else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    gap = _SPACE[data]
    edge = np.zeros(size + 1, dtype=bool)  # a text begins here
    edge[bounds] = True
    before = np.empty(size, dtype=bool)
    if size:
        before[0] = True
        before[1:] = gap[:-1]
        before |= edge[:-1]
    if cut is not None and size:
        begins = cut(data)
        before |= begins
        edge[:-1] |= begins
    start = np.flatnonzero(~gap & before)
    after = np.empty(size, dtype=bool)
    if size:
        after[-1] = True
        after[:-1] = gap[1:]
        after |= edge[1:]
    end = np.flatnonzero(~gap & after) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(n), np.diff(first))
    up, down = powers(_KEPT_POWERS) if size < _KEPT_POWERS else powers.__wrapped__(size + 1)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * up[:size], out=total[1:])
    hashed = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(data, bounds, start, end, text, first, hashed)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as one; a text without
    words has none."""
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.zeros(len(count) + 1, dtype=np.int64)
    np.cumsum(runs, out=first[1:])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        held = length > k
        step = out * np.uint64(_BASE) + words.hash[np.minimum(at + k, max(len(words.hash) - 1, 0))] if len(out) else out
        out = np.where(held, step, out)
    return mix(out), first


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for i, j in slices(texts):
        part = texts.slice(i, j - i)
        if len(part) == 1:
            yield _shingle_set(part, size)
            continue
        hashed, first = shingles(split_words(part), size)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashed[a:b])


def _shingle_set(text: pa.Array, size: int) -> np.ndarray:
    """The shingle hashes of one text, which may be very long: it is read in pieces, each
    of which begins with the last words of the one before."""
    held, found = np.zeros(0, np.uint64), []

    def runs(hashes: np.ndarray) -> np.ndarray:
        return np.unique(shingles(nothing._replace(first=np.array([0, len(hashes)]), hash=hashes), size)[0])

    nothing = split_words(text.slice(0, 0))
    for piece in pieces(text):
        held = np.concatenate([held, split_words(piece).hash])
        if len(held) >= size:
            found.append(runs(held))
            held = held[len(held) - size + 1:]
    return np.unique(np.concatenate(found)) if found else runs(held)


def pieces(text: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """One text in pieces of about ``limit`` bytes that end before white space (a longer
    word is taken whole). They share the text's memory."""
    begin, end = (int(x) for x in byte_offsets(text))
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8) if end > begin else None
    while begin < end:
        stop = min(begin + limit, end)
        while stop < end:
            gap = _SPACE[data[stop:min(stop + limit, end)]]
            if gap.any():
                stop += int(gap.argmax())
                break
            stop += len(gap)
        yield pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([begin, stop])), text.buffers()[2]])
        begin = stop
