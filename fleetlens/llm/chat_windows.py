"""Formatting conversations as training windows of a limited number of tokens.

A conversation is cut between turns, at places that running sums of turn tokens
give. Every window begins with the conversation's system turn, if it has one,
then repeats up to HISTORY tokens of the turns before its own ones, as far as there
is room. A window is longer than WINDOW tokens only where the system turn and a
single other one are. Training
targets are the assistant's turns; repeated ones are masked, so each is learnt
once. Turns stand between control strings; where a text holds such a string, a
backslash is put into it, which reading takes out again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.packing import word_ids
from fleetlens.llm.tables import stored
from fleetlens.llm.words import slices

#: Most tokens of a window, with control strings and repeated turns, each turn
#: measured by itself.
WINDOW = 2048
HISTORY = 384
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
_TURNS = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _head(role: str) -> str:
    return ROLE + escape(role) + TEXT


def _turn(role: str, text: str) -> str:
    return _head(role) + escape(text) + END


def chat_windows(turns: DataFrame, vocabulary: str, window: int = WINDOW, history: int = HISTORY) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text): conv_id, window (from 0),
    text, targets (start and end of each target, in code points of text) and
    repeated (how many of the first turns are repeated from earlier windows).

    ``vocabulary`` is the tokenizer file that turns are measured with. Null roles
    and texts are empty; rows with equal turn numbers follow by role and text, null
    turns come first, and rows with a null conv_id form one conversation."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    counted = rows.mapInArrow(_counted(vocabulary), f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, tokens long")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = counted.withColumn("nth", F.row_number().over(order))
    # The system turn is in every window, so running sums leave it out.
    first = (F.col("nth") == 1) & (F.col("role") == "system")
    numbered = numbered.withColumns({"system": first, "size": F.when(first, 0).otherwise(F.col("tokens"))})
    numbered = numbered.withColumns({"fixed": F.sum(F.col("tokens") - F.col("size")).over(order),
                                     "after": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    # Turns go to the stretch of tokens they end in. One that begins before it fits
    # there too if it has at most a quarter of the room, else it has a window of its own.
    room = F.greatest(F.lit(window - history) - F.col("fixed"), F.lit(1))
    spare = F.floor(room / 4)
    stretch, begun = (F.floor((F.col("after") - at) / (room - spare)) for at in (F.lit(1), F.col("size")))
    place = F.struct(stretch.alias("stretch"), ((F.col("size") <= spare) | (begun == stretch)).alias("joined"))
    placed = numbered.withColumn("place", place).withColumn("place", F.when(F.col("system"), F.lead("place").over(order)).otherwise(F.col("place")))
    conversation = Window.partitionBy("conv_id")
    placed = placed.withColumn("window", F.dense_rank().over(conversation.orderBy(F.col("place").asc_nulls_first())) - 1)
    own_ = Window.partitionBy("conv_id", "window")
    numbered = stored(placed.withColumns({"stop": F.max("after").over(own_), "own": F.sum("size").over(own_)}).drop("place"), "turns")

    def turn(window: Column, repeated: bool) -> list[Column]:
        return ["conv_id", window.cast("int").alias("window"), F.struct("nth", "role", "text", F.lit(repeated).alias("repeated")).alias("turn")]

    own = numbered.select(*turn(F.col("window"), False))
    left = F.least(F.lit(history), F.lit(window) - F.col("fixed") - F.col("own")).alias("left")
    following = numbered.filter("window > 0").select(F.col("conv_id").alias("conv"), (F.col("window") - 1).alias("before"), left).distinct()
    history_ = (numbered.filter(~F.col("system"))
                .join(following, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("window") == F.col("before")))
                .filter(F.col("stop") - F.col("after") + F.col("size") <= F.col("left")).select(*turn(F.col("window") + 1, True)))
    later = own.filter("window > 0").select(F.col("conv_id").alias("conv"), F.col("window").alias("later")).distinct()
    system = (numbered.filter("system").drop("window").join(later, F.col("conv_id").eqNullSafe(F.col("conv")))
              .select(*turn(F.col("later"), True)))
    return (own.union(history_).union(system).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .mapInArrow(_formatted, f"conv_id {kinds['conv_id']}, window int, text string, "
                                    "targets array<struct<start:int,end:int>>, repeated int"))


def _counted(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(vocabulary)
        for batch in batches:
            roles, tokens = batch.column("role").to_pylist(), []
            texts = pa.array(map(_turn, roles, batch.column("text").to_pylist()), pa.string())
            for i, j in slices(texts):
                tokens.append(np.diff(encode(texts.slice(i, j - i))[1]))
            counts = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.record_batch([*batch.columns, pa.array(counts.astype(np.int64))], [*batch.schema.names, "tokens"])

    return run


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, window, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "window", "turns"))):
            text, size, targets = [], 0, []
            for t in turns:
                head, body = _head(t["role"]), escape(t["text"])
                start = size + len(head)
                size = start + len(body) + len(END)
                text += [head, body, END]
                if t["role"] == "assistant" and not t["repeated"]:
                    targets.append({"start": start, "end": start + len(body)})
            rows.append((conv_id, window, "".join(text), targets, sum(t["repeated"] for t in turns)))
        columns = list(zip(*rows)) or [()] * 5
        spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        kinds = (batch.schema.field("conv_id").type, pa.int32(), pa.string(), spans, pa.int32())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "window", "text", "targets", "repeated"])


def digest(windows: DataFrame) -> DataFrame:
    """What windows say when read back, per conversation: the number and SHA-256 of
    its turns (role, line feed, text, line feed), the length and SHA-256 of all
    target text, and the length of the windows."""
    kind = windows.schema["conv_id"].dataType.simpleString()
    read = windows.mapInArrow(_read_back, f"conv_id {kind}, window int, turns string, n_turns long, loss string, formatted_chars long")
    parts = F.sort_array(F.collect_list(F.struct("window", "turns", "loss")))
    whole = read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("n_turns").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"))
    turns, loss = F.concat_ws("", "parts.turns"), F.concat_ws("", "parts.loss")
    return whole.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.char_length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", F.size("parts").cast("long").alias("n_windows"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, counts, losses, texts = [], [], [], batch.column("text").to_pylist()
        for text, targets, repeated in zip(texts, batch.column("targets").to_pylist(), batch.column("repeated").to_pylist()):
            found = _TURNS.findall(text)[repeated:]
            turns.append("".join(f"{unescape(role)}\n{unescape(body)}\n" for role, body in found))
            counts.append(len(found))
            losses.append("".join(unescape(text[t["start"]:t["end"]]) for t in targets))
        yield pa.record_batch([batch.column("conv_id"), batch.column("window"), pa.array(turns, pa.string()), pa.array(counts, pa.int64()),
                               pa.array(losses, pa.string()), pa.array(map(len, texts), pa.int64())],
                              ["conv_id", "window", "turns", "n_turns", "loss", "formatted_chars"])
