"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in ``links`` (columns ``a``, ``b``), the
    smallest id reachable from it.

    Alternates two regroupings until nothing changes: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Each is a
    grouped minimum joined back, so an id with very many links is aggregated
    before the shuffle and split by the skew join. The number of links never
    grows, and chains shorten by about half each time."""
    a, b = F.col("a"), F.col("b")
    edges = stored(links.filter(a.isNotNull() & b.isNotNull() & (a != b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
        large_star = stored(large.distinct(), "links")
        least = large_star.groupBy("a").agg(F.min("b").alias("m"))
        small = large_star.join(least, "a").filter(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.select(a.alias("id"), b.alias("component")).union(
        edges.select(b.alias("id"), b.alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """What tells two versions of the links apart."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b"))).first())
