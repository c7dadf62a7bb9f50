"""Connected components of any edge list by alternating star contractions.

A large-star step connects every neighbour above a node to the smallest node
the node knows; a small-star step does the same for the neighbours below it.
Alternating the two shortens chains exponentially, so the number of rounds
grows with the logarithm of the longest chain, not with its length. Every
step is a map-side-combined ``min`` and a join; each round is cut with a
reliable checkpoint, so a lost executor repeats one round at most.

The smallest node of a component ends up with a link to every member. Where
there are enough links for one node to hold too many, the join is salted, so a
component that spans most of the graph is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.operators.joins import JoinPolicy, lookup_join
from txweave.runtime import ensure_checkpoint_dir


def _with_least(rows: DataFrame, least: DataFrame, key: str, links: int, policy: JoinPolicy) -> DataFrame:
    """``rows`` with ``m``, the smallest node that ``rows[key]`` knows; no node occurs in more than ``links`` rows."""
    if links <= policy.hot_rows:
        return rows.join(least, key)
    return lookup_join(rows, least, key, key, "inner", policy=policy)


def _large_star(edges: DataFrame, links: int, policy: JoinPolicy) -> DataFrame:
    both = edges.select(
        F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")
    ).select("e.u", "e.v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _with_least(both.filter(F.col("v") > F.col("u")), least, "u", links, policy).select(
        F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, links: int, policy: JoinPolicy) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller node ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = _with_least(edges, least, "a", links, policy).filter(F.col("b") > F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.hash("b", "a").cast("bigint"))
    ).first())


def star_components(links: DataFrame, a: str, b: str, policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """``node, component`` for every node of ``links``; component is its smallest node.

    Links are undirected; repeated links and links of a node to itself are
    allowed, links with a null end are ignored. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().distinct().checkpoint()
    edges, before = links.filter("a <> b"), None
    while (now := _state(edges)) != before:
        # A large star never has more links than it started with.
        before, edges = now, _small_star(_large_star(edges, now[0], policy), now[0], policy).checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
