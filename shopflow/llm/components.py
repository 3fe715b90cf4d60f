"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def _centred(edges: DataFrame, smaller: bool) -> DataFrame:
    """Moves the ends of each node's edges to the least node among itself and
    its neighbours: its smaller neighbours (and itself), or its larger ones.
    Edges are ``(node, to)`` with ``to < node``, each stored once."""
    if smaller:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = near.groupBy("node").agg(F.min("to").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = near.join(least, "node")
    if smaller:
        moved = joined.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            least.select("node", F.col("least").alias("to")))
    else:
        moved = joined.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.where("node != to").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that edges lead to, for every
    node with an edge to another one.

    ``edges`` has two columns of whole numbers; direction, repeats and loops
    don't matter and edges with a NULL end are ignored. Neighbours are moved to
    their least common node in turn over larger and smaller ones until only
    stars remain, which takes a number of rounds that grows with the logarithm
    of the longest path. Nodes with very many edges are aggregated before the
    shuffle, and each round is stored in the shared checkpoint folder.
    """
    a, b = edges.columns
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = cut_lineage(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("to", "component")
        before = state
        edges = cut_lineage(_centred(_centred(edges, smaller=False), smaller=True))
