"""Whole-graph summaries: the one-row shape report and the per-wallet profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.operators import communities, components, ranking, triangles
from txweave.operators.graph import TransactionGraph


def graph_stats(graph: TransactionGraph, labelled: DataFrame | None = None,
                found_triangles: DataFrame | None = None) -> DataFrame:
    """One row: sizes, self-loops, parallel edges, isolated vertices, triangles,
    components and the listed/unlisted split.

    Every figure is a one-row aggregate; the rows are combined by cross joins
    of single rows, which Spark plans as broadcast nested loops over one row.
    """
    labelled = components.with_components(graph) if labelled is None else labelled
    found_triangles = triangles.triangles(graph) if found_triangles is None else found_triangles
    v = graph.vertices.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("listed"), True)).alias("listed_wallets"),
        F.count(F.when(~F.col("listed"), True)).alias("unlisted_endpoints"),
    )
    e = graph.edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), True)).alias("self_loops"),
    )
    pairs = graph.edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("pairs"))
    touched = graph.endpoint_counts().agg(F.count(F.lit(1)).alias("touched"))
    tri = found_triangles.agg(F.count(F.lit(1)).alias("triangles"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    comp = sizes.agg(
        F.count(F.lit(1)).alias("components"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest_component"),
    )
    row = v.crossJoin(e).crossJoin(pairs).crossJoin(touched).crossJoin(tri).crossJoin(comp)
    return row.select(
        "vertices",
        "edges",
        "self_loops",
        (F.col("edges") - F.col("pairs")).alias("extra_parallel_edges"),
        (F.col("vertices") - F.col("touched")).alias("isolated"),
        "triangles",
        "components",
        "largest_component",
        "listed_wallets",
        "unlisted_endpoints",
    )


def wallet_profile(graph: TransactionGraph, pagerank_iterations: int = 15, label_iterations: int = 7) -> DataFrame:
    """One row per vertex with its flows, degrees, rank, component, label and triangles.

    Each input is one row per vertex (or per wallet with an edge), so the
    joins are key-to-key without skew.
    """
    sent = graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("value").alias("spent"), F.sum("fee").alias("fee_paid")
    )
    received = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.sum("value").alias("received"))
    counts = graph.endpoint_counts()
    ranks = ranking.pagerank_static(graph, pagerank_iterations)
    comps = components.connected_components(graph)
    labels = communities.label_propagation(graph, label_iterations)
    tri = triangles.triangle_counts(graph).select("id", "triangles")
    rows = (
        graph.vertices.select("id", "address")
        .join(counts, "id", "left")
        .join(sent, "id", "left")
        .join(received, "id", "left")
        .join(ranks, "id", "left")
        .join(comps, "id", "left")
        .join(labels, "id", "left")
        .join(tri, "id", "left")
    )
    return rows.select(
        "id",
        "address",
        F.coalesce("in_edges", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_degree"),
        "spent",
        "received",
        "fee_paid",
        "rank",
        "component",
        "label",
        "triangles",
    )
