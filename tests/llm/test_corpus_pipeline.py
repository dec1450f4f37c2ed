"""The whole way from documents to packed sequences, on a small made-up corpus."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import packing

SYLLABLES = {"en": "the and ing ion er to st re", "de": "sch ung ein keit ü ge zu ß", "fr": "eau oux é que ais le tion ç", "es": "ción ñ el os ar ando la qu"}


def sentences(rng, lang, count):
    word = lambda: "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4)))
    return " ".join(" ".join(word() for _ in range(rng.randint(8, 15))).capitalize() + "." for _ in range(count))


@pytest.fixture(scope="module")
def corpus():
    """(doc_id, text, lang, label): good texts, made-up adverts, copies and a shared passage."""
    rng = random.Random(5)
    good = [(i, sentences(rng, "en de fr es".split()[i % 4], rng.randint(12, 25)), "en de fr es".split()[i % 4], 1) for i in range(80)]
    adverts = "BUY NOW!!! $$$ click >>> FREE 100% winner casino >>> www best-price ### call 0800".split()
    bad = [(100 + i, " ".join(rng.choices(adverts, k=rng.randint(100, 250))), "en", 0) for i in range(40)]
    passage = sentences(rng, "en", 6)
    shared = [(200 + i, f"{sentences(rng, 'en', 8)} {passage} {sentences(rng, 'en', 8)}", "en", None) for i in range(3)]
    copies = [(300, good[3][1], "es", None), (301, good[4][1].replace(".", ". Und", 1), "en", None)]
    return good + bad + shared + copies, passage


def test_documents_arrive_clean_whole_and_once(spark, corpus, tmp_path, tokenizers):
    rows, passage = corpus
    (spark.createDataFrame([(i, t, lang, "ab"[i % 2], len(t)) for i, t, lang, _ in rows], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    (spark.createDataFrame([(i, label, 0) for i, _, _, label in rows if label is not None], "doc_id long, quality int, toxic int")
     .write.parquet(f"{tmp_path}/labels.parquet"))
    at = defaultdict(dict)  # scarce languages are repeated, and each copy is cut elsewhere
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        for k, token in enumerate(p["ids"] if p["doc_id"] is not None else ()):
            assert at[p["doc_id"]].setdefault(p["start"] + k, token) == token
    ids = {i: [token for _, token in sorted(tokens.items())] for i, tokens in at.items()}
    assert set(ids) == {i for i, _, _, label in rows if label == 1} | {200, 201, 202}
    vocabulary = Tokenizer.from_file(os.path.join(tokenizers, packing.VOCABULARY))
    for i, text, _, _ in rows:
        if i in ids:
            left = text.replace(passage, "") if i in (201, 202) else text
            assert ids[i] == [*vocabulary.encode(left, add_special_tokens=False).ids, packing.END_ID]
