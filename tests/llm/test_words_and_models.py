"""The parts that run inside tasks, against plain Python. All texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import chat_windows, embedding_links, fingerprints, lattice, packing, page_text, words

TEXT = st.text(alphabet="aAbB éÉ.,!'\n\t\x0b\x1c <|>\\", max_size=60)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate({i: i + 32 for i in range(65, 91)}))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, max_size=5))
def test_words_and_shingles_match_plain_python(texts):
    found = words.split_words(pa.array(texts, pa.string()))
    expected = [plain_words(t) for t in texts]
    assert np.diff(found.first).tolist() == [len(w) for w in expected]
    by_word = dict(zip((w for ws in expected for w in ws), found.hash.tolist()))
    assert [by_word[w] for ws in expected for w in ws] == found.hash.tolist()
    assert len(set(by_word.values())) == len(by_word)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in expected]
    assert [len(s) for s in words.shingle_sets(pa.array(texts, pa.string()))] == [len(s) for s in sets]


def test_token_ids_match_the_tokenizer(tokenizers):
    path = os.path.join(tokenizers, packing.VOCABULARY)
    encode, tokenizer, rng = packing.word_ids(path), Tokenizer.from_file(path), random.Random(1)
    bits = ["it's", "''s", "<|endoftext|>", "É", "é", "×", "“", "”", ",", ".", "!!", "%%%", "The", "ß", "İ", "ΑΣ", " ", "\n", " ",
            "12", "'", "-", "|", "<", "日本", "́", "x", "😀", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 9)))
        assert encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_escaped_text_holds_no_control_string_and_reads_back(text):
    escaped = chat_windows.escape(text)
    assert "<|" not in escaped and chat_windows.unescape(escaped) == text


def test_lattice_sums_over_all_segmentations(tokenizers):
    pieces = lattice.load_pieces(os.path.join(tokenizers, lattice.VOCABULARY))
    logp = dict(zip(pieces.hash.tolist(), pieces.logp))

    def total(word):
        if not word:
            return 1.0
        found = ((logp.get(int(lattice._hash(np.frombuffer(word[:i], np.uint8)))), word[i:]) for i in range(1, len(word) + 1))
        return sum(np.exp(p) * total(rest) for p, rest in found if p is not None)

    samples = [b"the", b"hello", "été".encode(), b"a", b"xqzzt", b"\xff"]
    counts = np.arange(1.0, len(samples) + 1)
    score, used = lattice.word_lattices(samples, pieces, counts)
    assert score == pytest.approx([np.log(total(b" " + w)) for w in samples])
    assert counts.sum() <= used.sum() <= (counts * [len(w) + 1 for w in samples]).sum()


def test_common_subsequence_is_longest():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in "xy")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 2**64, 40_000, dtype=np.uint64))
    rng.shuffle(pool)
    a, b = np.sort(pool[:20_000]), np.sort(pool[10_000:12_000])
    x, y = fingerprints.sketch(a), fingerprints.sketch(b)
    assert (fingerprints.merge(x, y) == fingerprints.sketch(np.union1d(a, b))).all()
    assert fingerprints.containment(y, x) == 1 and abs(fingerprints.containment(x, y) - 0.1) < 0.03
    assert (fingerprints.decode(fingerprints.encode(x)) == x).all()
    empty = fingerprints.sketch(np.zeros(0, np.uint64))
    assert fingerprints.likeness(empty, empty) == 1 and fingerprints.likeness(x, empty) == 0


def test_rotation_keeps_lengths_and_angles():
    x = np.random.default_rng(4).normal(size=(20, 64))
    y = embedding_links.rotated(x, 5)
    assert np.allclose(x @ x.T, y @ y.T) and not np.allclose(x, y)
