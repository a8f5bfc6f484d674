"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import BROADCAST_BYTES
from churnlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (a, b): columns id and component, its least id.

    Star contraction: in turns, every node hands its larger and its smaller
    neighbours to the least one it knows, until all edges point at the least node
    of their component.  Minima are taken before the shuffle and joined back, so a
    node with very many neighbours is no burden to one task.  Each round is written
    to the shared folder.  Edges with a null end and from a node to itself are left out.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = edges.count(), None
    while True:
        small = state[0] * 32 <= BROADCAST_BYTES  # there is one minimum for each node at most
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join((F.broadcast(least) if small else least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        pairs = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(large.join((F.broadcast(least) if small else least), "a").select(F.explode(pairs).alias("e")).select("e.*").where("a <> b").distinct())
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
