"""The tree of beginnings that conversations share.

Every distinct sequence of first turns is a node. Serving or training on
conversations in the tree's order computes a shared beginning only once.

Conversations are first grouped by blocks of BLOCK turns: a digest of all turns up
to the end of each block names the place reached there. Only where different blocks
follow the same place are these taken apart into turns, one row for each distinct
block rather than each conversation; a block without siblings has the same
conversations at all its turns. Texts are read once and never shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored, text_or_empty

BLOCK = 4
#: Names the place before the first turn.
ROOT = ""
#: Conversation ids joined to one piece of text before they are hashed.
_IDS = 10_000


def turn_blocks(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` (conv_id, turn, role, text) as blocks of turns:
    conv_id, depth and chars before the block, before and after (names of the places
    at its ends) and turns (digest and code points of each).

    Null roles and texts are empty, null turn numbers come first, and equal ones
    follow each other by digest. Turns without conv_id belong to no conversation."""
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                                                      F.char_length(text).cast("long").alias("chars"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").drop("turn")
            .mapInArrow(_blocks, "conv_id long, depth int, chars long, before string, after string, turns array<struct<digest:string,chars:long>>"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"conv_id": pa.int64(), "depth": pa.int32(), "chars": pa.int64(), "before": pa.string(), "after": pa.string(),
                        "turns": pa.list_(pa.struct({"digest": pa.string(), "chars": pa.int64()}))})
    block: dict | None = None
    for batch in batches:
        done = []
        for conv_id, digest, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if block is None or block["conv_id"] != conv_id:
                done += [block] if block else []
                block = {"conv_id": conv_id, "depth": 0, "chars": 0, "before": ROOT, "turns": []}
            elif len(block["turns"]) == BLOCK:
                done.append(block)
                block = {"conv_id": conv_id, "depth": block["depth"] + BLOCK, "chars": block["chars"] + sum(t["chars"] for t in block["turns"]),
                         "before": _after(block), "turns": []}
            block["turns"].append({"digest": digest, "chars": chars})
        if done:
            yield pa.RecordBatch.from_pylist([b | {"after": _after(b)} for b in done], schema)
    if block:
        yield pa.RecordBatch.from_pylist([block | {"after": _after(block)}], schema)


def _after(block: dict) -> str:
    return hashlib.md5("".join([block["before"], *(t["digest"] for t in block["turns"])]).encode()).hexdigest()


def _members(weight: Column, first: Column, shared: Column, leaves: Column) -> list[Column]:
    return [F.sum(weight).alias("n_convs"), F.min(first).alias("first"), F.sum(shared).alias("shared"), F.sum(leaves).alias("leaves")]


def places(blocks: DataFrame) -> DataFrame:
    """The nodes below the root: place, parent, depth, chars before their last turn and
    in it (last), n_convs, and of their conversations the first (with what it shares)
    and the sums of ``shared`` and ``leaves``, two columns of ``blocks``."""
    one = F.lit(1).cast("long")
    content = [F.first(c).alias(c) for c in ("before", "depth", "chars", "turns")]  # the same wherever "after" is
    whole = blocks.groupBy("after").agg(*_members(one, F.struct("conv_id", "shared"), F.col("shared"), F.col("leaves")), *content)
    only = whole.groupBy("before").agg(F.count("*").alias("siblings"), F.min("after").alias("after")).filter("siblings = 1")
    marked = whole.join(only.select("after", F.lit(True).alias("alone")), "after", "left")

    def place(k: Column) -> Column:
        return F.when(k == 0, F.col("before")).otherwise(F.md5(F.concat(F.col("before"), F.array_join(F.slice(F.col("turns.digest"), 1, k), ""))))

    at = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda k: F.struct(
        place(k).alias("place"), place(k - 1).alias("parent"), (F.col("depth") + k).alias("depth"),
        (F.col("chars") + F.aggregate(F.slice("turns.chars", 1, k - 1), F.lit(0).cast("long"), lambda a, b: a + b)).alias("chars"),
        F.element_at("turns.chars", k).alias("last")))
    cut = marked.select(F.inline(at), "n_convs", "first", "shared", "leaves", "alone")
    keys = ["place", "parent", "depth", "chars", "last"]
    values = ["n_convs", "first", "shared", "leaves"]
    parted = cut.filter("alone is null").groupBy(*keys).agg(*_members(*map(F.col, values)))
    return cut.filter("alone").select(*keys, *values).union(parted)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends: (conv_id, place).

    A node: place (its name), conv_id (the smallest that begins so), depth in turns,
    parent_conv_id (that of its parent), n_convs, n_children, n_leaves (nodes without
    children at or below it) and saved_tokens: the code points that conversations at
    or below it need not repeat. ``conversations`` (conv_id) adds conversations
    without turns, which end at the root. Without any conversation there is no node.

    A conversation adds new nodes from some depth on and shares the turns before it
    with smaller ids, so what a node saves is the sum of what its conversations share
    below it; each is followed once, however deep the tree is."""
    blocks = stored(turn_blocks(turns), "turn-blocks")
    first = stored(places(blocks.withColumns({"shared": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")})), "places")
    children = first.groupBy(F.col("parent").alias("place")).agg(F.count("*").alias("n_children"))
    added = (first.join(children, "place", "left").groupBy(F.col("first.conv_id").alias("conv_id"))
             .agg(F.sum("last").alias("added"), F.count(F.when(F.col("n_children").isNull(), 1)).alias("leaves")))
    size = F.aggregate("turns.chars", F.lit(0).cast("long"), lambda a, b: a + b)
    ends = blocks.groupBy("conv_id").agg(F.max_by("after", "depth").alias("place"), F.sum(size).alias("size"))
    if conversations is not None:
        ends = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct().join(ends, "conv_id", "full")
    ends = stored(ends.join(added, "conv_id", "left").select(
        "conv_id", F.coalesce("place", F.lit(ROOT)).alias("place"), F.coalesce("leaves", F.lit(0)).alias("leaves"),
        (F.coalesce("size", F.lit(0)) - F.coalesce("added", F.lit(0))).alias("shared")), "conversation-ends")
    below = places(blocks.join(ends.drop("place"), "conv_id"))
    root = ends.agg(*_members(F.lit(1).cast("long"), F.struct("conv_id", "shared"), F.col("shared"), F.col("leaves"))).filter("n_convs > 0").select(
        F.lit(ROOT).alias("place"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("chars"),
        F.lit(0).cast("long").alias("last"), "n_convs", "first", "shared", "leaves")
    nodes = stored(below.union(root), "places")
    parents = nodes.select(F.col("place").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("chars")
    tree = nodes.join(children, "place", "left").join(parents, "parent", "left").select(
        "place", F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.greatest("leaves", F.lit(1)).alias("n_leaves"), saved.alias("saved_tokens"))
    return tree, ends.select("conv_id", "place")


def digests_of_ids(rows: DataFrame, key: str, id_: str) -> DataFrame:
    """(key, sha256): of each key's distinct ids (integers), ascending in decimal and joined by commas.

    Sorted ranges of ids are joined to pieces in parallel, whatever share of the
    rows a key has; one task then only hashes the pieces of a key in turn."""
    pieces = (rows.select(F.col(key).alias("key"), F.col(id_).cast("long").alias("id")).repartitionByRange("key", "id")
              .sortWithinPartitions("key", "id").mapInArrow(_joined, "key string, id long, ids string"))
    return (pieces.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_hashed, "key string, sha256 string")
            .withColumnRenamed("key", key))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys, ids = batch.column("key").to_pylist(), batch.column("id").to_pylist()
        starts = [i for i, k in enumerate(keys) if i % _IDS == 0 or k != keys[i - 1]]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.record_batch([pa.array([keys[i] for i in starts]), pa.array([ids[i] for i in starts]), pa.array(texts)], ["key", "id", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, sha = None, None
    for batch in batches:
        done = []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k != key:
                done += [(key, sha.hexdigest())] if sha else []
                key, sha = k, hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["key", "sha256"])
    if sha:
        yield pa.record_batch([pa.array([key]), pa.array([sha.hexdigest()])], ["key", "sha256"])


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree with a digest of the ids of the conversations that end there."""
    tree, ends = prefix_tree(turns, conversations)
    ended = digests_of_ids(ends, "place", "conv_id")
    return (tree.join(ended, "place", "left").drop("place")
            .withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256"))
