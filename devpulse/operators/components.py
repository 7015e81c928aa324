"""Connected components of a graph of any size and shape.

Alternates two steps on the edge list until it stops changing: *large-star*
links every larger neighbour of a node to the least node of its
neighbourhood, *small-star* does the same with the smaller neighbours.  The
number of rounds is at most of the order of the squared logarithm of the node
count, for chains as well as for stars, and the edge list never grows.
Minima are taken map-side first; the joins look up one row for each node, so
adaptive execution can split the rows of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (first two columns: the ends of each edge).

    Returns ``node`` and ``component``, the least node reachable from it.
    Edges with a null end are left out; a node whose only edge is a loop is
    its own component.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    given = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    links, before = given.filter("u != v"), None
    while (now := _fingerprint(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = given.filter("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return (found.unionByName(roots).unionByName(alone)
            .groupBy("node").agg(F.min("component").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes: equal for equal sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
