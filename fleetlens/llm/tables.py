"""Small helpers the corpus operators share: stored intermediate tables and
reading input columns by name."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.archive import new_workspace, table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Cuts the lineage: later steps survive lost executors without recomputing
    what led here, and see one fixed result however often they read it."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores where ``df`` already has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def frugal(run: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``run``, giving free memory back to the system when a task ends.

    Python workers live on after a task and share the executor's memory with
    whatever runs next, so what they keep for later is lost to it."""

    @wraps(run)
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return tidy


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches joined to at least ``rows`` rows each, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where in each the groups begin and end, from
    rows sorted by ``keys`` (integers). A group must fit the task's memory."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        values = np.stack([table.column(k).to_numpy() for k in keys])
        ends = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if len(ends):
            yield table.slice(0, ends[-1]), np.concatenate([[0], ends])
            held = table.slice(ends[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.array([0, len(table)])
