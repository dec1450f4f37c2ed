"""Words of every training document are learnt, whatever its language (made-up texts)."""

import os

import pytest

from fleetlens.llm import lattice


@pytest.mark.parametrize("lang", ["en", "xx", None])
def test_words_of_any_language_are_learnt(spark, tokenizers, lang):
    words = [f"{a}{b}qzvk{b}{a}w" for a in "bcdfg" for b in "hjkmn"]
    rows = [(i, " ".join(words[i % 5:] + words[:i % 5]), lang) for i in range(30)] + [(100 + i, "the other texts of this table", "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (1000, " ".join(words), lang)], "doc_id long, text string, lang string")
    found = lattice.score_texts(docs, docs["doc_id"] < 1000, os.path.join(tokenizers, lattice.VOCABULARY))
    held_out = found.filter("doc_id = 1000").first()
    # Each of the 25 words is one in 25 of its group's.
    assert held_out["score"] / held_out["n_tokens"] > -1.5
