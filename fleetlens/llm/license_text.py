"""Finding licence wording in documents, by templates with optional and replaceable parts.

A template is a licence's text with marks: what stands between ``<<optional>>``
and ``<</optional>>`` may be missing, and ``<<words 0-30>>`` stands for that many
words of any kind, such as names and years. It is compiled to an automaton over
words, which accepts exactly the texts whose remaining wording is the template's.
Case, punctuation and line breaks don't count. A template without marks is a phrase."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, text_or_empty
from fleetlens.llm.words import slices

#: Names of licences that count wherever their words stand: label, wording.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

_AS_IS = """THIS SOFTWARE IS PROVIDED BY <<words 1-20>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<words 1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<optional>>1.<</optional>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <<optional>>2.<</optional>> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution. """

#: Licence texts and notices: label, template.
LICENSES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
     this permission notice <<optional>>(including the next paragraph)<</optional>> shall be included in all copies or
     substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
     INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
     EVENT SHALL <<words 1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
     OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("bsd-2-clause", _BSD + _AS_IS),
    ("bsd-3-clause", _BSD + """<<optional>>3.<</optional>> Neither the name of <<words 1-20>> nor the names of its contributors may be
     used to endorse or promote products derived from this software without specific prior written permission. """ + _AS_IS),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose with or
     without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0<<optional>> (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at <<words 1-10>> Unless required by applicable law or
     agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
     CONDITIONS OF ANY KIND, either express or implied.<</optional>>"""),
    ("gpl-notice", """is free software; you can redistribute it and/or modify it under the terms of the
     GNU <<optional>>Lesser<</optional>> <<optional>>Affero<</optional>> General Public License as published by the Free Software
     Foundation, <<optional>>either<</optional>> version <<words 1-2>> of the License<<optional>>, or (at your option) any later version<</optional>>."""),
    ("gpl-2.0", "GNU General Public License<<optional>>,<</optional>> version 2"),
    ("gpl-3.0", "GNU General Public License<<optional>>,<</optional>> version 3"),
    ("cc-by-nc", "CC BY-NC <<words 2-2>>"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial <<words 2-2>> <<optional>>International<</optional>> License"),
]

#: Bytes of a text whose words are looked up at a time.
PIECE = 1 << 20
_ANY, _BETWEEN = 0, -1  # numbers of a word no template has, and of the place between two texts
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


class Automaton:
    """A template as an automaton; the sets of places it can be in are found as texts need them."""

    def __init__(self, template: str, numbers: dict[bytes, int]):
        self.words: list[int] = []  # what leads from place i to i + 1; _ANY for every word
        jumps: list[tuple[int, int]] = []  # between places, without a word
        open_ = []
        for k, part in enumerate(re.split(r"<<(.*?)>>", template)):
            if k % 2 == 0:
                self.words += [numbers.setdefault(w, len(numbers) + 1) for w in split(part.encode())]
            elif part == "optional":
                open_.append(len(self.words))
            elif part == "/optional":
                jumps.append((open_.pop(), len(self.words)))
            elif span := re.fullmatch(r"words (\d+)-(\d+)", part):
                least, most = map(int, span.groups())
                jumps += [(len(self.words) + i, len(self.words) + most) for i in range(least, most)]
                self.words += [_ANY] * most
            else:
                raise ValueError(f"unknown mark <<{part}>> in a template")
        first = min([a for a, _ in jumps] + [len(self.words)])
        self.head = list(takewhile(lambda word: word != _ANY, self.words[:first]))
        if open_ or not self.head:
            raise ValueError("a template begins with a word that it needs, and every optional part has an end")
        self.jumps: dict[int, list[int]] = {}
        for a, b in jumps:
            self.jumps.setdefault(a, []).append(b)
        self.start = self._reached({0})
        self.moves: dict[tuple[frozenset, int], frozenset] = {}

    def _reached(self, places: set[int]) -> frozenset:
        todo = list(places)
        while todo:
            for b in self.jumps.get(todo.pop(), ()):
                if b not in places:
                    places.add(b)
                    todo.append(b)
        return frozenset(places)

    def end(self, words: np.ndarray, at: int) -> int:
        """Where the longest accepted text that begins at word ``at`` ends, or -1."""
        places, found = self.start, -1
        while places:
            if len(self.words) in places:
                found = at
            word = int(words[at]) if at < len(words) else _BETWEEN
            if word == _BETWEEN:
                break
            if (places, word) not in self.moves:
                self.moves[places, word] = self._reached(
                    {p + 1 for p in places if p < len(self.words) and self.words[p] in (_ANY, word)})
            places, at = self.moves[places, word], at + 1
        return found

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest accepted text from each word that begins one."""
        at = np.flatnonzero(words == self.head[0])
        for k, word in enumerate(self.head[1:], 1):
            at = at[at + k < len(words)]
            at = at[words[at + k] == word]
        if len(self.head) == len(self.words):
            return at, at + len(self.words)
        ends = np.array([self.end(words, int(a)) for a in at], dtype=np.int64)
        return at[ends >= 0], ends[ends >= 0]


def split(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters (A-Z as a-z), digits and all other characters beyond ASCII."""
    return text.translate(_FOLD).split()


class Place(NamedTuple):
    """Where a document holds one template: how often, and its first and last start in words."""

    label: str
    template: int
    places: int
    first: int
    last: int


def license_places(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, found and covered.

    found lists the templates (label, template) that occur in the text: their label
    and number in the list, in how many places they begin, and the first and last of
    these in words from 0. covered counts the words inside any of them. A null or
    empty text has no words; repeated rows stay, each with its own result."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = "array<struct<label:string,template:int,places:long,first:long,last:long>>"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        _searched(templates), f"doc_id {kind}, n_words long, found {found}, covered long")


def _searched(templates: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        automata = [(label, Automaton(text, numbers)) for label, text in templates]
        kind = pa.list_(pa.struct({"label": pa.string(), "template": pa.int32(), "places": pa.int64(), "first": pa.int64(), "last": pa.int64()}))
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for i, j in slices(texts):
                counts, found, covered = _places(texts.slice(i, j - i).cast(pa.binary()), automata, numbers)
                places = pa.array([[p._asdict() for p in ps] for ps in found], kind)
                yield pa.record_batch([ids.slice(i, j - i), pa.array(counts), places, pa.array(covered)], ["doc_id", "n_words", "found", "covered"])

    return run


def _places(texts: pa.Array, automata: list[tuple[str, Automaton]], numbers: dict[bytes, int]) -> tuple[np.ndarray, list[list[Place]], np.ndarray]:
    """Number of words, templates and covered words of each text; all are searched in one array."""
    numbered = [word_numbers(memoryview(t.as_buffer()), numbers) for t in texts]
    counts = np.array([len(w) for w in numbered], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(counts + 1)])
    between = np.array([_BETWEEN], dtype=np.int16)
    words = np.concatenate([x for w in numbered for x in (w, between)])
    found: list[list[Place]] = [[] for _ in numbered]
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    for k, (label, automaton) in enumerate(automata):
        at, ends = automaton.matches(words)
        np.add.at(edges, at, 1)
        np.add.at(edges, ends, -1)
        text = np.searchsorted(starts, at, side="right") - 1
        for t, a, n in zip(*np.unique(text, return_index=True, return_counts=True)):
            found[t].append(Place(label, k, int(n), int(at[a] - starts[t]), int(at[a + n - 1] - starts[t])))
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return counts, found, inside[starts[1:]] - inside[starts[:-1]]


def word_numbers(text: memoryview, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word of ``text``, taken in pieces that end with a word."""
    at, out = 0, [np.zeros(0, np.int16)]
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        stop = gap.start() if gap else len(text)
        words = split(bytes(text[at:stop]))
        out.append(np.fromiter(map(numbers.get, words, repeat(_ANY)), np.int16, len(words)))
        at = stop
    return np.concatenate(out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or holds, to keep unwanted ones out of a corpus.

    n_base, first_word, last_word and base_labels only count the names in PHRASES;
    labels adds whole licence texts and notices, and score is the share of the
    document's words inside any of these."""
    docs = license_places(read(spark, folder, "documents"), PHRASES + LICENSES)
    names = F.filter("found", lambda p: p["template"] < len(PHRASES))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return docs.select(
        "doc_id", "n_words", F.aggregate(names, F.lit(0).cast("long"), lambda n, p: n + p["places"]).alias("n_base"),
        F.array_min(F.transform(names, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(names, lambda p: p["last"])).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))
