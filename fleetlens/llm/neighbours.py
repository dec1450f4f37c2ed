"""The rows before and after each row in a global order, with one shuffle.

Rows are dealt to blocks by key ranges taken from a sample, and each block also
gets the last row of the block before it and the first of the one after it. The
blocks' sizes only follow the number of rows, whatever a host or source holds."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 2_000
#: Most blocks; beyond, blocks grow (and sort on disk).
BLOCKS = 5_000
_SAMPLED = 20  # rows for each boundary


def with_neighbours(df: DataFrame, keys: list[str], column: str, ring: bool = False) -> DataFrame:
    """``df`` plus ``previous`` and ``next``: the value of ``column`` in the rows
    next to it by ``keys`` (no nulls in them; ties in any order).

    Null at either end of the order, unless ``ring`` joins the ends."""
    rows = df.count()
    if not rows:
        return df.withColumns({"previous": F.lit(None).cast(df.schema[column].dataType), "next": F.lit(None).cast(df.schema[column].dataType)})
    blocks = min(BLOCKS, -(-rows // BLOCK_ROWS))
    sample = df.select(*keys).sample(min(1.0, _SAMPLED * blocks / rows), seed=7).collect() if blocks > 1 else []
    bounds = sorted(tuple(r) for r in sample)[_SAMPLED::_SAMPLED]
    dealt = df.withColumn("block", F.arrow_udf(_block(bounds), "int")(*keys))

    key = F.struct(*keys)
    ends = sorted(dealt.select("block", *keys).groupBy("block").agg(F.min(key).alias("low"), F.max(key).alias("high")).collect())
    guests = []  # (key, the block it visits, whether it comes before all others there)
    for (_, _, high), (block, _, _) in zip(ends if ring else ends[:-1], ends[1:] + ends[:1]):
        guests.append((*high, block, -1))
    for (_, low, _), (block, _, _) in zip(ends[1:] + ends[:1] if ring else ends[1:], ends):
        guests.append((*low, block, 1))
    own = dealt.withColumn("side", F.lit(0))
    if guests:
        schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
        visits = df.sparkSession.createDataFrame(guests, f"{schema}, block int, side int")
        visiting = df.join(F.broadcast(visits), keys).dropDuplicates([*keys, "block", "side"])
        own = own.unionByName(visiting)
    order = Window.partitionBy("block").orderBy("side", *keys)
    return (own.withColumns({"previous": F.lag(column).over(order), "next": F.lead(column).over(order)})
            .filter("side = 0").drop("block", "side"))


def _block(bounds: list[tuple]):
    def of(*keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, k) for k in zip(*(c.to_pylist() for c in keys))], pa.int32())

    return of
