"""Connected components of a graph too large for one machine.

Alternates two rewrites of the edge list until it stops changing.  The first
links every larger neighbour of a node to the smallest node around it; the
second does the same for the smaller neighbours and the node itself.  Both keep
components as they are and pull every node towards the smallest one of its
component, so a chain shortens by a factor per round instead of a step, and the
list ends as one edge from each node to its smallest reachable node.

A node with a huge number of neighbours is reduced by a partial aggregate, and
the join that follows is one that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.store import ensure_checkpoint_dir


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").filter("b <> low").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``a`` and ``b`` name the two ends of each edge, of one orderable type.
    Self-loops, repeated edges, edges in both directions and edges with a null
    end are allowed; a null end links nothing.  The component is its smallest
    node, which has no row of its own; neither has a node without edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    before, now = None, _digest(links)
    while now != before:
        links = _link_smaller(_link_larger(links)).checkpoint()
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
