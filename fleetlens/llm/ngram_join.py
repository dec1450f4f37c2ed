"""Joining texts whose word n-grams overlap, by rare-first prefix filtering.

Each text is the set of its distinct word n-grams. Sets that reach the Jaccard
threshold must share one of their few rarest n-grams, so only those prefixes
are joined. First every text is paired with one other: of the smallest ids of
its prefix lists, the one it shares most lists with. Lists whose texts have all
fallen into one component are then done. Of those that still hold several, the
texts outside the largest component are compared with all others, in blocks, by
short bitmaps; a pair only becomes a row if it may reach the threshold. Groups of
thousands of near copies thus cost a linear number of pairs and no link between
different components is lost.

Pairs pass a length filter, a positional filter and a suffix filter (a lower
bound of how many n-grams differ, from parity bitmaps), and are then verified
exactly, once per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.components import components
from fleetlens.llm.tables import frugal, read, stored, text_or_empty, whole_groups
from fleetlens.llm.words import SHINGLE_WORDS, mix, shingle_sets

#: Similarity from which two texts are linked, in hundredths.
PERCENT = 75
#: The n-grams whose frequency decides the order; all others count as equally rare.
FREQUENT = 100_000
#: N-grams (8 bytes each) a task holds to count repeated ones.
COUNTED = 1_000_000
#: Rows of one prefix list that one task handles; longer lists are cut.
LIST_ROWS = 20_000
#: Texts on either side of a block of comparisons.
BLOCK = 500
#: Slots of the bitmaps compared in blocks.
SLOTS = 1024
#: Most pairs whose members Spark is asked to broadcast (16 bytes each).
BROADCAST_PAIRS = 2_000_000


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` hundredths; component_id is the smallest
    doc_id reachable by links. A text with fewer words is one shingle; a null,
    empty or blank text has none and links with nothing. Rows that repeat a
    doc_id count as one document holding each of their texts. A row with a null
    doc_id stays, without links and with a null component_id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    profile = stored(docs.mapInArrow(_profiles(size), "doc_id long, n int, sign binary, parity binary, brief binary, gram long, seen long"),
                     "ngram-profile")
    sets = profile.filter("seen is null").drop("gram", "seen")
    named = sets.filter("doc_id is not null and n > 0")
    copies = (named.join(named.groupBy("sign").agg(F.min("doc_id").alias("b")), "sign")
              .select(F.col("doc_id").alias("a"), "b").filter("a != b"))

    frequent = (profile.filter("seen is not null").groupBy("gram").agg(F.sum("seen").alias("seen"))
                .orderBy(F.desc("seen"), "gram").limit(FREQUENT).toPandas().sort_values("gram"))
    order = frequent["gram"].to_numpy(np.int64), frequent["seen"].to_numpy(np.int64)
    entries = docs.filter("doc_id is not null").mapInArrow(
        _prefixes(size, percent, *order), "gram long, part int, doc_id long, n int, place int")
    in_list = Window.partitionBy("gram", "part")
    entries = stored(entries
                     .withColumn("members", F.count("*").over(in_list))
                     .withColumn("hub", F.min(F.struct("doc_id", "n", "place")).over(in_list))
                     .filter("members > 1 or part > 0").drop("members"), "ngram-lists")

    pairs = _possible(entries.select(
        F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("p_a"),
        F.col("hub.doc_id").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.place").alias("p_b")), percent)
    star = (pairs.groupBy("a", "b").agg(F.count("*").alias("lists"))
            .groupBy("a").agg(F.max_by("b", F.struct("lists", -F.col("b"))).alias("b")))
    links = stored(copies.union(_verified(docs, sets, star, percent, size)), "ngram-links")
    found = stored(components(links), "ngram-components")

    # What is left: lists that still hold several components. The smallest id of equal sets stands for all.
    labelled = (entries.join(copies.distinct().toDF("doc_id", "first"), "doc_id", "left")
                .select("gram", F.coalesce("first", "doc_id").alias("doc_id"), "n", "place").distinct()
                .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    cross = _across(labelled, sets.select("doc_id", "brief").distinct(), percent)
    more = stored(_verified(docs, sets, cross, percent, size), "ngram-links")
    if not more.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    return (sets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def _profiles(size: int):
    """Per text its set's size, signature and parity bitmap; and, per task, how
    many different sets hold each n-gram that several hold."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs, held, size_held = set(), [], 0
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text"), size):
                sign = _sign(s)
                rows.append((len(s), sign, *_parities(s)))
                if sign not in signs:
                    signs.add(sign)
                    held.append(s)
                    size_held += len(s)
            n, sign, parity, brief = zip(*rows) if rows else ((), (), (), ())
            yield _profile(len(rows), doc_id=batch.column("doc_id"), n=pa.array(n, pa.int32()),
                           sign=pa.array(sign, pa.binary()), parity=pa.array(parity, pa.binary()), brief=pa.array(brief, pa.binary()))
            if size_held > COUNTED:
                yield _repeated(held)
                held, size_held = [], 0
        if held:
            yield _repeated(held)

    return run


_PROFILE = {"doc_id": pa.int64(), "n": pa.int32(), "sign": pa.binary(), "parity": pa.binary(), "brief": pa.binary(),
            "gram": pa.int64(), "seen": pa.int64()}


def _profile(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([columns.get(c, pa.nulls(rows, t)) for c, t in _PROFILE.items()], list(_PROFILE))


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The n-grams that several of ``sets`` hold, with how many do."""
    gram, seen = np.unique(np.concatenate(sets), return_counts=True)
    gram, seen = gram[seen > 1].view(np.int64), seen[seen > 1].astype(np.int64)
    return _profile(len(gram), gram=pa.array(gram), seen=pa.array(seen))


def _sign(s: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    if not len(s):
        return b""
    return np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


def _parities(s: np.ndarray) -> tuple[bytes, bytes]:
    """For each of some slots, whether an odd number of the set's hashes fall into
    it. Slots: the power of two from the set's size up, SLOTS at least; and SLOTS."""
    slots = max(SLOTS, 1 << int(len(s)).bit_length())
    counts = np.bincount((s & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return _bits(counts), _bits(counts.reshape(-1, SLOTS).sum(axis=0))


def _bits(counts: np.ndarray) -> bytes:
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _prefixes(size: int, percent: int, frequent: np.ndarray, seen: np.ndarray):
    """Per text the rarest n-grams of its set, as many as a partner must meet.

    Within a task, equal sets are listed once. A frequent n-gram's list is dealt
    over parts of about LIST_ROWS rows."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs, out, rows = set(), [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for doc, s in zip(ids, shingle_sets(batch.column("text"), size)):
                n, sign = len(s), _sign(s)
                if not n or sign in signs:
                    continue
                signs.add(sign)
                keep = n - -(-percent * n // 100) + 1
                s = s.view(np.int64)
                count = np.zeros(n, np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    count = np.where(frequent[at] == s, seen[at], 0)
                first = np.argsort(count, kind="stable")[:keep]
                parts = count[first] // LIST_ROWS + 1
                out.append((s[first], np.where(parts > 1, doc % parts + 1, 0), np.full(keep, doc), np.full(keep, n), np.arange(keep)))
                rows += keep
                if rows > 200_000:
                    yield _entries(out)
                    out, rows = [], 0
        if out:
            yield _entries(out)

    return run


def _entries(out: list[tuple]) -> pa.RecordBatch:
    kinds = (np.int64, np.int32, np.int64, np.int32, np.int32)
    return pa.record_batch([pa.array(np.concatenate(x).astype(k)) for x, k in zip(zip(*out), kinds)],
                           ["gram", "part", "doc_id", "n", "place"])


def _may_reach(n_a: Column, p_a: Column, n_b: Column, p_b: Column, percent: int) -> Column:
    """Length and positional filter: n-grams before the shared one, it, and
    those after it in the text that has fewer, must be enough."""
    most = F.least(p_a, p_b) + F.least(n_a - p_a, n_b - p_b)
    return ((F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
            & (most * (100 + percent) >= (n_a + n_b) * percent))


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the length and positional filters."""
    ok = _may_reach(F.col("n_a"), F.col("p_a"), F.col("n_b"), F.col("p_b"), percent)
    return pairs.filter((F.col("a") != F.col("b")) & ok).select("a", "b")


def _across(entries: DataFrame, briefs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) from different components that share a list of ``entries``
    (gram, doc_id, n, place, component) and may reach the threshold.

    Of two such texts, one at least is outside the list's largest component: a
    visitor. All of a list's texts are dealt over some rows of blocks and its
    visitors over some columns, so each text meets each visitor in one block."""
    by_component = entries.groupBy("gram", "component").agg(F.count("*").alias("held"))
    lists = (by_component.groupBy("gram").agg(F.sum("held").alias("members"), F.max(F.struct("held", "component")).alias("main"))
             .filter("members > main.held")
             .select("gram", F.col("main.component").alias("main"), F.ceil(F.col("members") / BLOCK).cast("int").alias("rows"),
                     F.ceil((F.col("members") - F.col("main.held")) / BLOCK).cast("int").alias("columns")))
    own_row, own_column = (F.pmod(F.xxhash64("doc_id"), F.col(c)).cast("int") for c in ("rows", "columns"))
    dealt = entries.join(lists, "gram").withColumns({
        "row": own_row, "column": F.when(F.col("component") != F.col("main"), own_column)})
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda k: F.struct(F.col("row").alias("x"), k.alias("y")))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda k: F.struct(k.alias("x"), F.col("column").alias("y")))
    blocks = F.when(F.col("column").isNull(), across).otherwise(F.array_union(across, down))
    return (dealt.join(briefs, "doc_id").withColumn("block", F.explode(blocks))
            .select("gram", "block.x", "block.y", "row", "column", "doc_id", "n", "place", "component", "brief")
            .repartition("gram", "x", "y").sortWithinPartitions("gram", "x", "y")
            .mapInArrow(_near(percent), "a long, b long").distinct())


def _near(percent: int):
    """The pairs of each block that pass the length, positional and suffix filters."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["gram", "x", "y"]):
            x, y, row, doc, n, place, component = (
                table.column(c).to_numpy().astype(np.int64) for c in ("x", "y", "row", "doc_id", "n", "place", "component"))
            column = table.column("column").fill_null(-1).to_numpy()
            bits = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint64).reshape(len(doc), -1)
            needed = -(-2 * percent * n // (100 + percent))
            early = place <= n - needed  # a smaller set's shared n-gram is among its first ones
            found = []
            for i, j in _met(bounds, np.flatnonzero(row == x), np.flatnonzero(column == y)):
                differ = component[i] != component[j]
                i, j = i[differ], j[differ]
                swap = (n[i] < n[j]) | ((n[i] == n[j]) & (doc[i] < doc[j]))
                i, j = np.where(swap, j, i), np.where(swap, i, j)  # i has the larger set
                most = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j])
                ok = early[j] & (n[j] * 100 >= n[i] * percent) & (most * (100 + percent) >= (n[i] + n[j]) * percent)
                i, j = i[ok], j[ok]
                apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
                ok = apart <= _most_apart(n[i] + n[j], percent)
                found.append(np.stack([doc[i[ok]], doc[j[ok]]]))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _met(bounds: np.ndarray, rows: np.ndarray, visitors: np.ndarray, pairs: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each of ``rows`` with each of ``visitors`` of the same group, some ``pairs`` at a time."""
    first = np.searchsorted(visitors, bounds)
    group = np.searchsorted(bounds, rows, side="right") - 1
    size = np.diff(first)[group]
    ends = np.cumsum(size)
    at = 0
    while at < len(rows) or not at:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + pairs)))
        held = size[at:to]
        within = np.arange(held.sum()) - np.repeat(ends[at:to] - held - done, held)
        yield np.repeat(rows[at:to], held), visitors[np.repeat(first[group[at:to]], held) + within]
        at = to


def _most_apart(n: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams two sets of ``n`` together may not share at the threshold."""
    return n - 2 * -(-percent * n // (100 + percent))


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    side = sets.filter("doc_id is not null").select("doc_id", "n", "parity")
    likely = stored(pairs.join(side.toDF("a", "n_a", "parity_a"), "a").join(side.toDF("b", "n_b", "parity_b"), "b")
                    .mapInArrow(_suffix_filter(percent), "a long, b long").distinct(), "ngram-pairs")
    small = likely.count() <= BROADCAST_PAIRS
    hint = F.broadcast if small else (lambda df: df)
    left = (docs.join(hint(likely.withColumnRenamed("a", "doc_id")), "doc_id")
            .select(F.col("doc_id").alias("a"), "b", "text").mapInArrow(_sets(size, "a", "b"), "a long, b long, grams array<long>"))
    right = (docs.join(hint(likely.select(F.col("b").alias("doc_id")).distinct()), "doc_id")
             .select(F.col("doc_id").alias("b"), "text").mapInArrow(_sets(size, "b"), "b long, grams array<long>"))
    shared = F.size(F.array_intersect("grams", "others"))
    together = F.size("grams") + F.size("others") - shared
    return (left.join(right.withColumnRenamed("grams", "others"), "b")
            .filter(shared * 100 >= together * percent).select("a", "b"))


def _suffix_filter(percent: int):
    """Keeps pairs whose parity bitmaps differ in no more slots than sets at the
    threshold can differ in n-grams."""

    def fold(bits: np.ndarray, length: int) -> np.ndarray:
        while len(bits) > length:
            half = len(bits) // 2
            bits = bits[:half] ^ bits[half:]
        return bits

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {c: batch.column(c) for c in ("parity_a", "parity_b")}
            n = batch.column("n_a").to_numpy().astype(np.int64) + batch.column("n_b").to_numpy()
            most = _most_apart(n, percent)
            keep = []
            for x, y, limit in zip(cols["parity_a"].to_pylist(), cols["parity_b"].to_pylist(), most):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                length = min(len(x), len(y))
                keep.append(int(np.bitwise_count(fold(x, length) ^ fold(y, length)).sum()) <= limit)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sets(size: int, *keys: str):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                found = list(shingle_sets(part.column("text"), size))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
                yield pa.record_batch([*(part.column(k) for k in keys), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                      [*keys, "grams"])

    return run


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and near-duplicate group."""
    return near_duplicates(read(spark, folder, "documents"))
