"""Texts that are hashed in pieces have the shingles of the whole text."""

import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import packing, words


def whole(text, size):
    return np.unique(words.shingles(words.split_words(pa.array([text])), size)[0])


@pytest.mark.parametrize("size", [1, 5])
def test_pieces_make_up_the_whole(monkeypatch, size):
    monkeypatch.setattr(words.pieces, "__defaults__", (20,))
    rng = random.Random(2)
    texts = ["", " ", "a", "two words", "x" * 100, "x" * 100 + " y", " \n" * 50 + "a b c d e f" + " " * 70, "é" * 30 + " ß ü " * 9]
    texts += [" ".join("".join(rng.choices("aBé", k=rng.randint(1, 30))) for _ in range(rng.randint(1, 60))) for _ in range(50)]
    for text in texts:
        found = list(words.shingle_sets(pa.array(["before", text, "after"]).slice(1, 1), size))
        assert len(found) == 1 and np.array_equal(found[0], whole(text, size))


def test_memory_of_a_long_text_stays_bounded():
    text = pa.array(["the same few words again and again \n" * 1_000_000])  # 36 MB
    tracemalloc.start()
    (found,) = words.shingle_sets(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 7 and peak < 40_000_000


def test_memory_of_tokenizing_many_texts_stays_bounded(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    packing.word_ids(vocabulary)
    docs = pa.record_batch({"doc_id": range(4000), "source": ["web"] * 4000, "text": [f"the same few words again {i} " * 60 for i in range(4000)]})  # 7 MB
    tracemalloc.start()
    tokens = sum(len(b.column("ids").values) for b in packing._tokenized(vocabulary, 1, 256)(iter([docs])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens > 4000 * 60 * 6 and peak < 60_000_000
