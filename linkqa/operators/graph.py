"""Connected components of large undirected graphs.

Alternating large-star / small-star rounds (Kiveris, Lattanzi, Mirrokni, Rastogi,
Vassilvitskii: "Connected Components in MapReduce and Beyond", SoCC 2014).  Each
round is a few grouped aggregates and joins over the edge list; the number of
rounds grows with log^2 of the component size, not with its diameter.

Every round's edges are written to the shared folder, which cuts the lineage and lets a
lost executor recompute only the current round.  So are the minima that the edges are
joined with: adaptive execution splits the join of a hub, a node with very many edges,
only if both sides come straight from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkqa.session import stored


def _sym(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood.

    Emits (v, m(u)) with v > u >= m(u): canonical edges, larger node first."""
    s = _sym(e)
    m = stored(s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = s.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(o: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them.

    Takes and emits canonical edges (larger node first, no repeats)."""
    m = stored(o.groupBy("u").agg(F.min("v").alias("m")))
    spokes = o.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return spokes.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _canonical(e: DataFrame) -> DataFrame:
    return e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """node and component (the least node of its component) for every node on an edge."""
    # the edge list feeds both the node list and the rounds: compute it once
    edges = stored(edges.select(F.col(src).alias(src), F.col(dst).alias(dst)))
    nodes = (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .distinct()
    )
    e = stored(
        _canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v")))
    )
    for _ in range(max_rounds):
        e = stored(_small_star(stored(_large_star(e))))
        # converged when the edges form disjoint stars: every leaf has exactly one
        # centre and no centre is itself a leaf
        centres = e.select(F.col("v").alias("c")).distinct()
        leaf_is_centre = e.join(centres, e["u"] == centres["c"], "left_semi").select("u")
        two_centres = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
        if leaf_is_centre.unionByName(two_centres).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    star = _sym(e).groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(star, nodes["node"] == star["u"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("component")
    )
