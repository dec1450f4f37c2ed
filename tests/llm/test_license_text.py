import re

import pytest

from fleetlens.llm import license_text as lt

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = next(text for label, text in lt.LICENSES if label == "mit")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def found(spark, texts, templates):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in lt.license_places(docs, templates).collect()}


def plain(template, owner="the authors or copyright holders"):
    """The template's text with all optional parts and names filled in."""
    return re.sub(r"<<words .*?>>", owner, re.sub(r"<</?optional>>", "", template))


def test_phrases_match_a_plain_search(spark):
    texts = ["The MIT-License and mit\nlicense; MIT licenses", None, "", "É mit license é Mit License", "mit", "license mit", "x" * 50 + " MIT license",
             "ＭＩＴ license", "apache. LICENSE apache license general public license"]
    rows = found(spark, texts, lt.PHRASES)
    for i, text in enumerate(texts):
        ws = words(text or "")
        assert rows[i].n_words == len(ws)
        expected = {}
        for k, (label, phrase) in enumerate(lt.PHRASES):
            p = phrase.split()
            at = [j for j in range(len(ws)) if ws[j:j + len(p)] == p]
            if at:
                expected[k] = (label, len(at), at[0], at[-1])
        assert {p.template: (p.label, p.places, p.first, p.last) for p in rows[i].found} == expected


def test_optional_and_replaceable_parts(spark):
    template = [("t", "made by <<words 1-2>> for all <<optional>>(and <<optional>>truly<</optional>> free)<</optional>> use")]
    yes = ["Made by Ann, for all use", "made by A. B. for all (and free) use!", "MADE BY x for all and truly free use"]
    no = ["made by for all use", "made by a b c for all use", "made by x for all and use", "made by x for all free use", "made by x for all"]
    rows = found(spark, yes + no, template)
    assert [bool(rows[i].found) for i in range(len(yes + no))] == [True] * len(yes) + [False] * len(no)
    assert rows[1].covered == 9


def test_license_texts_need_their_whole_wording(spark):
    for label, template in lt.LICENSES:
        text = plain(template, "1 2") if "2-2" in template else plain(template, "Ann Example")
        ws = words(text)
        changed = " ".join([*ws[:1], "not", *ws[1:]])
        rows = found(spark, [f"intro\n* {text} *\nend", changed], [(label, template)])
        assert [p.first for p in rows[0].found] == [1] and rows[0].covered == len(ws), label
        assert not rows[1].found, label


def test_long_texts_and_places_across_pieces(spark, monkeypatch):
    text = "mit license, " * 200_000
    row = found(spark, [text, MIT], lt.PHRASES)[0]
    assert (row.n_words, row.found[0].places, row.found[0].last, row.covered) == (400_000, 200_000, 399_998, 400_000)
    numbers = {b"mit": 1, b"license": 2}
    monkeypatch.setattr(lt, "PIECE", 3)
    assert lt.word_numbers(memoryview(b"a mit license amit licensed MIT"), numbers).tolist() == [0, 1, 2, 0, 0, 1]


def test_bad_templates_are_refused():
    for bad in ("<<optional>>a<</optional>> b", "a <<optional>> b", "a <<thing>>", ""):
        with pytest.raises(ValueError):
            lt.Automaton(bad, {})


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "mit license", "x")], "doc_id long, text string, found string")
    assert lt.license_places(docs, lt.PHRASES).first().found[0].label == "mit"
    assert lt.license_places(docs.limit(0), lt.PHRASES).count() == 0
