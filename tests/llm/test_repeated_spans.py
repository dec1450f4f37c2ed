"""Repeated passages go to their last sentence, on made-up texts."""

import pytest

from fleetlens.llm import repeated_spans


def text(name, *lengths):
    return " ".join(" ".join(f"{name}{i}x{j}" for j in range(n)) + "." for i, n in enumerate(lengths))


@pytest.mark.parametrize("lengths", [(12, 12, 12, 12, 5), (15, 12, 6), (3, 16, 4), (12, 5, 12), (1, 1, 16, 2, 1)])
def test_a_repeated_passage_goes_whole(spark, lengths):
    passage, words = text("p", *lengths), sum(lengths)
    rows = [(0, f"{text('a', 9)} {passage} {text('b', 14, 15)}"), (1, f"{passage} {text('c', 14, 15)}"),
            (2, f"{text('d', 14, 15)} {passage}"), (3, passage)]
    for parts in (1, 4):
        found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert {r["doc_id"]: (r["text"].strip(), r["removed_words"]) for r in found} == {
            0: (rows[0][1], 0), 1: (text("c", 14, 15), words), 2: (text("d", 14, 15), words), 3: ("", words)}


def test_texts_shorter_than_a_run_stay(spark):
    rows = [(i, text("s", 5, 6)) for i in range(6)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == rows
