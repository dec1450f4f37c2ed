"""Operators on small made-up tables, with nulls, empty texts, repeated rows,
ties and extra columns, against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import (chat_windows, embedding_links, fingerprints, lattice, mixing, ngram_join, packing, page_text, quality,
                           repeated_spans)
from fleetlens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, removed_words long, version string"


def sentence(rng, n, kind="en"):
    syllables = {"en": "the and ing ion er to st re".split(), "de": "sch ung ein keit ü ge zu ß".split()}[kind]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [" ".join(sentence(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    passage = " ".join(sentence(rng, 15) for _ in range(4))
    for i in range(0, 30, 3):  # near copies: one word differs
        texts.append(re.sub(r"^\S+", f"Other{i}", texts[i]))
    for i in range(1, 30, 7):  # a passage pasted between words
        cut = texts[i].find(" ", len(texts[i]) // 2)
        texts[i] = f"{texts[i][:cut]} {passage}{texts[i][cut:]}"
    texts += [texts[5], texts[5], None, "", " \n", "two words", "two words", "word " * 3000]
    out = [(i, t, "en", ("a", "b", None)[i % 3], 1, "x") for i, t in enumerate(texts)]
    return out + [out[4], (None, texts[2], None, "a", None, None), (4, "another text under a used id", "en", "a", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (205, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 205: 200}


def test_near_duplicates_match_brute_force(docs, rows, empty):
    sets = defaultdict(list)
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc].append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = {d: d for d in sets if d is not None}
    for _ in group:
        for a in group:
            for b in group:
                if any(x & y and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = ngram_join.near_duplicates(docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == {**group, None: None}
    assert all(r["n_shingles"] in map(len, sets[r["doc_id"]]) for r in found)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_copies_of_several_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)  # so that lists take several blocks
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(70)], []
    for i in range(70):
        words = list(base)
        for k in rng.sample(range(70), rng.randint(0, 4)):
            words[k] = f"x{i}y{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(66)} for t in texts]
    group = list(range(70))
    while True:
        least = [min(group[b] for b in range(70) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) for a in range(70)]
        if least == group:
            break
        group = least
    assert len(set(group)) > 5
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_repeated_passages_stay_once(docs, rows, empty):
    found = repeated_spans.remove_repeated_spans(docs)
    assert found.columns == [*docs.columns, "removed_words_"]
    found = found.collect()
    assert len(found) == len(rows)
    windows = Counter()
    for text in {(r["doc_id"], r["text"]) for r in found if r["text"] and "word word" not in r["text"]}:
        w = text[1].split()
        windows.update({tuple(w[i:i + 45]) for i in range(len(w) - 44)})
    assert max(windows.values()) == 1
    before = Counter((r[0], len((r[1] or "").split())) for r in rows)
    assert Counter((r["doc_id"], len((r["text"] or "").split()) + r["removed_words_"]) for r in found) == before
    assert [r["text"] for r in found if r["doc_id"] == 0] == [rows[0][1]]
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


@pytest.mark.parametrize("shares", [None, {"a": 0.75, "b": 0.25}])
def test_every_token_is_packed_once(docs, rows, empty, tokenizers, shares):
    path = os.path.join(tokenizers, packing.VOCABULARY)
    pieces = packing.pack(docs, path, shares, sequence_tokens=64, slot_tokens=16).collect()
    tokenizer, packed = Tokenizer.from_file(path), Counter()
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        packed.update((doc, len(ids), i, t) for i, t in enumerate(ids))
    assert Counter((p["doc_id"], p["doc_tokens"], p["start"] + i, t) for p in pieces for i, t in enumerate(p["ids"])) == packed
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
    for held in sequences.values():
        ends = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == ends
            ends += len(p["ids"])
    sizes = [sum(len(p["ids"]) for p in sequences[i]) for i in range(len(sequences))]
    assert set(sizes[:-1]) == {64} and 0 < sizes[-1] <= 64
    if shares:  # while both last, every sequence is within a slot of the shares
        early = [sum(len(p["ids"]) for p in sequences[i] if p["source"] == "a") for i in range(5)]
        assert all(32 <= n <= 64 for n in early) and abs(sum(early) - 0.75 * 64 * 5) <= 16
    assert packing.pack(empty, path).count() == 0


def test_quality_learns_from_labels(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60) if i % 2 else " ".join(f"{sentence(rng, 1)}!!$$$" for _ in range(60)), i % 2) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = {r["doc_id"]: r for r in quality.score(docs, model).filter("doc_id >= 600").collect()}
    assert np.mean([found[r[0]]["predicted"] == r[2] for r in rows[600:]]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in quality.score(docs, model).collect())
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.filter("doc_id >= 600").count() == sum(r["predicted"] for r in found.values())
    unlabelled = quality.train(docs, labels.limit(0))
    assert {r["score"] for r in quality.score(docs, unlabelled).collect()} == {0.5}


def test_mixing_tells_domains_by_their_rare_words(spark):
    # Made-up texts: 3,000 frequent words say nothing, and each domain has 500 rare ones.
    rng = random.Random(8)
    common = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(common, k=200) + rng.choices([f"{'xy'[i % 2]}{j}" for j in range(500)], k=10)), "xy"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.document_rates(docs, docs.select("doc_id", "domain").filter("doc_id < 400"), {"x": 1.0, "y": 1.0}).filter("doc_id >= 400").collect()
    assert sum(r[f"p_{r['doc_id'] % 2}"] > 0.5 for r in found) >= 190


def test_mixing_reaches_its_targets(spark, empty):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 50, ("en", "en", "en", "de")[i % 4]), ("en", "en", "en", "de")[i % 4], 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[3], (None, None, None, 1), (900, "", "de", 1)], "doc_id long, text string, domain string, copies int")
    labelled = docs.select("doc_id", "domain").filter("doc_id < 200")
    shares = {"en": 0.5, "de": 0.5}
    found = mixing.document_rates(docs, labelled, shares).collect()
    assert len(found) == docs.count()
    tokens = Counter()
    for r in found:
        if r["tokens"]:
            tokens[("en", "en", "en", "de")[r["doc_id"] % 4]] += r["tokens"] * r["rate"]
    assert tokens["en"] == pytest.approx(tokens["de"], rel=0.01) and sum(tokens.values()) == pytest.approx(401 * 50, rel=0.01)
    assert {r["distance"] <= mixing.TOLERANCE for r in found} == {True}
    grown = mixing.mixed(docs, labelled, shares, least=1.0)
    assert grown.columns == docs.columns
    assert Counter(r["doc_id"] for r in docs.collect()) <= Counter(r["doc_id"] for r in grown.collect())
    assert mixing.document_rates(empty, labelled, shares).count() == 0


def test_likelihood_counts_and_prefers_known_text(docs, rows, empty, tokenizers):
    path = os.path.join(tokenizers, lattice.VOCABULARY)
    found = lattice.score_texts(docs, docs["doc_id"] % 5 != 0, path).collect()
    tokens, seen = defaultdict(list), Counter()
    for doc, text, *_ in rows:
        w = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "\n"]
        tokens[doc].append(w)
        seen.update(w if doc is not None and doc % 5 else [])
    total, kinds = sum(seen.values()), len(seen)
    expected = Counter((doc, len(w), sum(seen[t] > 0 for t in w), total, round(sum(np.log10((seen[t] + 1) / (total + kinds + 1)) for t in w), 4))
                       for doc, ws in tokens.items() for w in ws)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)
    assert lattice.score_texts(empty, empty["doc_id"] > 0, path).count() == 0


def test_template_lines_go_and_articles_stay(spark, empty):
    page = "<html><head><title>t</title></head><body><nav>Menu</nav><div>Site name</div><div>{}</div><div>All rights</div></body></html>"
    article = "<body><article><h1>Same&amp;title</h1><p>One  two<br>three<p>four</article><div class='comments'>Nice!</div></body>"
    rows = [(1, "http://a.org/x/1", page.format("First text")), (2, "http://a.org/x/2", page.format("Second <b>te</b>xt")),
            (3, "http://b.org/1", article), (4, "http://b.org/2", article + " "), (5, None, None), (6, "http://[bad", ""), (6, "http://[bad", "")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "First text"), (2, "Second text"), (3, "Same&title One two three four"), (4, "Same&title One two three four"), (5, ""), (6, ""), (6, "")]
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_edited_texts_follow_document_order(docs, rows, empty, monkeypatch):
    monkeypatch.setattr("fleetlens.llm.neighbours.BLOCK_ROWS", 10)  # several blocks
    found = fingerprints.edit_sensitivity(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        if r["doc_id"] is not None and 5 < r["doc_id"] < max(k for k in texts if k is not None):
            text, following = texts[r["doc_id"]], texts[r["doc_id"] + 1]
            half = len(text) // 2
            assert r["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert fingerprints.edit_sensitivity(empty).count() == 0


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)  # buckets are cut
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 24))
    x = np.concatenate([centres[i % 6] + 0.15 * rng.normal(size=24) for i in range(120)] + [rng.normal(size=24 * 40)]).reshape(-1, 24)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(500, None), (501, [0.0] * 24), (502, [None] + [1.0] * 23), (503, [float("nan")] * 24), (504, [1.0, 2.0]), (None, x[0].tolist()), rows[3]]
    found = embedding_links.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    unit = x.astype("f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    links = {r["vec_id"]: r["n_links"] for r in found}
    assert len(found) == len(rows) + len(odd) and all(links[i] <= near[i] for i in range(len(x)))
    assert sum(links[i] for i in range(len(x))) >= 0.95 * near.sum() > 0
    assert all(links[i] == 0 for i in (500, 501, 502, 503, 504, None))
    assert {r["component_id"] for r in found if r["kept"]} == {r["component_id"] for r in found}


def test_equal_vectors_count_as_links_of_each_other(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    near = x + 0.01 * rng.normal(size=40)
    rows = [(i, x.tolist()) for i in range(50, 90)] + [(i, near.tolist()) for i in range(10)] + [(i, [0.0] * 40) for i in range(100, 103)]
    rows += [(i, [1.0, 0.1 * (i % 2)]) for i in range(200, 206)]  # other lengths in the same table
    found = {r["vec_id"]: r for r in embedding_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all((found[i]["n_links"], found[i]["component_id"]) == (49, 0) for i in (*range(10), *range(50, 90)))
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(100, 103))
    assert all((found[i]["n_links"], found[i]["component_id"]) == (5, 200) for i in range(200, 206))


def test_buckets_stay_small_and_keep_near_vectors_together():
    rng = np.random.default_rng(4)
    x = embedding_links.unit(rng.normal(size=(1500, 64)))
    away = rng.normal(size=x.shape)
    away = embedding_links.unit(away - (away * x).sum(1)[:, None] * x)
    pairs = x, 0.9 * x + np.sqrt(1 - 0.81) * away  # a cosine of exactly 0.9
    for vectors in (1_000, 100_000, 10_000_000, 1_000_000_000):
        bits = embedding_links.hash_bits(vectors)
        a, b = (embedding_links.bucket_codes(v, bits).reshape(len(x), embedding_links.table_count(bits), -1) for v in pairs)
        met = (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3))
        assert met.mean() > 0.97
        _, sizes = np.unique(a.reshape(len(x), -1) + (np.repeat(np.arange(a.shape[1]), a.shape[2]) << 32), return_counts=True)
        if vectors <= 10_000_000:  # above, 1,500 vectors hardly ever meet
            meetings = (sizes * (sizes - 1)).sum() / len(x) ** 2 * vectors  # of each vector with unlike ones
            assert meetings < vectors ** 0.5


def test_conversations_read_back_from_their_windows(spark, tokenizers):
    rng = random.Random(9)
    turns = []
    for conv in range(12):
        turns.append((conv, 0, "system", f"Rules {conv} <|end|>"))
        turns += [(conv, t, ("user", "assistant")[t % 2 == 0], sentence(rng, rng.randint(1, 40))) for t in range(1, rng.randint(2, 40))]
    turns += [(None, 0, "user", "x"), (None, None, None, None), (3, 1, "user", "x"), (3, 1, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(frame, os.path.join(tokenizers, packing.VOCABULARY), window=200, history=50).cache()
    assert windows.filter("window > 0 and repeated > 1").count() > 0
    for w in windows.filter("conv_id is not null").collect():
        assert w["text"].startswith("<|role|>system<|text|>Rules")
    encode = packing.word_ids(os.path.join(tokenizers, packing.VOCABULARY))
    sizes = []
    for w in windows.collect():
        held = [t + "<|end|>" for t in w["text"].split("<|end|>")[:-1]]
        sizes.append(int(encode(pa.array(held))[1][-1]))
        assert sizes[-1] <= 200 or len(held) - held[0].startswith("<|role|>system") == 1
    assert sum(sizes) > 100 * len(sizes)
    by = defaultdict(list)
    for conv, turn, role, text in turns:
        by[conv].append((turn is not None, turn, role or "", text or ""))
    for r in chat_windows.digest(windows).collect():
        held = sorted(by[r["conv_id"]])
        loss = "".join(t for _, _, role, t in held if role == "assistant")
        assert r["n_turns"] == len(held)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{t}\n" for _, _, role, t in held).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_windows.chat_windows(frame.limit(0), os.path.join(tokenizers, packing.VOCABULARY)).count() == 0


def test_quality_learns_from_the_end_of_long_texts(spark):
    """Made-up texts that only differ after their first 12,000 characters."""
    rng = random.Random(11)
    start = " ".join(sentence(rng, 12) for _ in range(400))[:12_000]
    texts = [(i, start + " ".join(sentence(rng, 12, ("de", "en")[i % 2]) for _ in range(150))) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    out = quality.score(docs, quality.train(docs, labels)).filter("doc_id >= 60").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in out) >= 18
