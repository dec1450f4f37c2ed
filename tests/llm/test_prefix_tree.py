import hashlib
import random

from fleetlens.llm import prefix_tree as pt

SCHEMA = "conv_id long, turn long, role string, text string, place string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """The tree's rows from {conv_id: [(role, text), ...]}, node by node."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(o[:-1] == m for o in members if o)]
        ended = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(1 for m in members if m and m[:-1] == node), len(leaves),
                     sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                     hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return sorted(rows, key=str)


def report(spark, conversations):
    rows = [(c, i, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r[c] for c in COLUMNS) for r in pt.tree_report(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)


def test_random_conversations_match_a_search_node_by_node(spark):
    # Made-up turns of few kinds, so that beginnings are often shared.
    draw = random.Random(2)
    kinds = [("user", "é"), ("user", "hello"), ("assistant", "hello"), ("", "")]
    conversations = {}
    for c in range(150):
        start = draw.choice(list(conversations.values()))[:draw.randrange(12)] if conversations and draw.random() < 0.8 else []
        conversations[c * 7 % 151] = start + [draw.choice(kinds) for _ in range(draw.randrange(5))]
    assert report(spark, conversations) == brute_force(conversations)


def test_copies_and_conversations_without_turns(spark):
    turns = [("user", "a"), ("assistant", "bb")] * 5
    conversations = {i: turns for i in range(30)} | {100: [], 101: turns[:4], 102: turns[:5]}
    assert report(spark, conversations) == brute_force(conversations)
    assert report(spark, {5: [], 3: []}) == brute_force({5: [], 3: []})


def test_nulls_and_no_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "a", "x"), (2, 5, "", "", "x"), (None, 0, "user", "a", "x")]
    out = pt.tree_report(spark.createDataFrame(rows, SCHEMA)).select(COLUMNS).collect()
    assert sorted((tuple(r) for r in out), key=str) == brute_force({1: [("", ""), ("user", "a")], 2: [("", "")]})
    assert pt.tree_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_of_many_ids(spark):
    rows = [("hot", i) for i in range(25_000)] + [("one", -3), ("two", 10), ("two", 9)]
    out = {r.key: r.sha256 for r in pt.digests_of_ids(spark.createDataFrame(rows, "key string, id long").repartition(7), "key", "id").collect()}
    expected = {"hot": ",".join(map(str, range(25_000))), "one": "-3", "two": "9,10"}
    assert out == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in expected.items()}
