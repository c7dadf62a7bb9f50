"""Ready-to-run jobs over a folder of the Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``wallets``, ``transfers``, ``wallet_lines``,
``transfer_lines``, ``route_requests``) and returns a DataFrame; nothing is
collected except the small counts an iterative algorithm needs to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.operators import (
    circles, communities, components, flows, owners, paths, profile, ranking, triangles, validation,
)
from txweave.operators import diameter as farthest
from txweave.operators.graph import (
    TransactionGraph,
    build_graph,
    find_wallet_ids,
    id_range_subgraph as _id_range_subgraph,
    resolve_transfer_addresses,
)
from txweave.plans import load, report
from txweave.runtime import scratch_path
from txweave.sinks import text_files
from txweave.sources import export_lines as lines_mod
from txweave.sources.tables import (
    read_route_requests,
    read_transfer_lines,
    read_transfer_table,
    read_wallet_lines,
    read_wallet_table,
)


def load_graph(spark: SparkSession, tables_dir: str) -> TransactionGraph:
    return build_graph(read_wallet_table(spark, tables_dir), read_transfer_table(spark, tables_dir))


# --- sources -----------------------------------------------------------------

def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_mod.normalize_export_tables(
        read_wallet_lines(spark, tables_dir), read_transfer_lines(spark, tables_dir)
    )


def normalize_whitespace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean both line tables, write the cleaned text files and return the cleaned rows."""
    cleaned = cleaned_lines(spark, tables_dir)
    load.write_cleaned_text(cleaned, out_dir or scratch_path(spark, "cleaned-lines"))
    return cleaned


def read_wallets(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Well-formed wallet lines; the others are written to ``rejects_path`` with their reasons."""
    lines = read_wallet_lines(spark, tables_dir)
    lines_mod.malformed_wallet_lines(lines).write.parquet(rejects_path or scratch_path(spark, "rejected-wallet-lines"))
    return lines_mod.parse_wallet_lines(lines)


def malformed_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_mod.malformed_wallet_lines(read_wallet_lines(spark, tables_dir))


def read_transactions(spark: SparkSession, tables_dir: str, rejects_path: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Well-formed transfer lines; the others are written to ``rejects_path``, or fail the run if ``strict``."""
    lines = read_transfer_lines(spark, tables_dir)
    edges = lines_mod.parse_transfer_lines(lines, strict)
    lines_mod.malformed_transfer_lines(lines).write.parquet(rejects_path or scratch_path(spark, "rejected-transfer-lines"))
    return edges


def malformed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_mod.malformed_transfer_lines(read_transfer_lines(spark, tables_dir))


# --- validation ----------------------------------------------------------------

def duplicate_wallet_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_wallet_ids(read_wallet_table(spark, tables_dir))


def duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_addresses(read_wallet_table(spark, tables_dir))


def missing_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    wallets = read_wallet_table(spark, tables_dir)
    graph = build_graph(wallets, read_transfer_table(spark, tables_dir))
    return validation.missing_wallets(graph, wallets)


def duplicate_tx_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_tx_hashes(read_transfer_table(spark, tables_dir))


def parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.parallel_edges(read_transfer_table(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.repeated_lines(cleaned_lines(spark, tables_dir))


# --- graph construction and lookups ----------------------------------------------

def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_graph(spark, tables_dir).vertices


def transfer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_transfer_addresses(load_graph(spark, tables_dir))


def find_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_wallet_ids(load_graph(spark, tables_dir), read_route_requests(spark, tables_dir))


def id_range_subgraph(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100000) -> DataFrame:
    return _id_range_subgraph(load_graph(spark, tables_dir), lo, hi)


# --- flows and degrees ----------------------------------------------------------

def sent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.sent_totals(load_graph(spark, tables_dir))


def received_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.received_totals(load_graph(spark, tables_dir))


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.degrees(load_graph(spark, tables_dir))


def most_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.most_spent(load_graph(spark, tables_dir))


def most_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.most_received(load_graph(spark, tables_dir))


def most_fee_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.most_fee_paid(load_graph(spark, tables_dir))


def least_fee_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.least_fee_paid(load_graph(spark, tables_dir))


def max_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.max_degree(load_graph(spark, tables_dir))


def max_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.max_in_degree(load_graph(spark, tables_dir))


def max_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.max_out_degree(load_graph(spark, tables_dir))


def wallet_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.wallet_extremes(load_graph(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return flows.top_senders(load_graph(spark, tables_dir), k)


def top_receivers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return flows.top_receivers(load_graph(spark, tables_dir), k)


def top_fee_payers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return flows.top_fee_payers(load_graph(spark, tables_dir), k)


def top_degree_wallets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return flows.top_degree_wallets(load_graph(spark, tables_dir), k)


# --- iterative graph analyses ------------------------------------------------------

def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.with_components(load_graph(spark, tables_dir))


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.component_summary(components.with_components(load_graph(spark, tables_dir)))


def component_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.component_count(components.with_components(load_graph(spark, tables_dir)))


def largest_component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.largest_component_members(components.with_components(load_graph(spark, tables_dir)))


def component_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return components.component_flow_totals(graph, components.with_components(graph))


def component_subgraph(spark: SparkSession, tables_dir: str, wallet: int = 0) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return components.component_edges(graph, components.with_components(graph), wallet)


def pagerank_static(spark: SparkSession, tables_dir: str, iterations: int = 15) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return graph.with_address(ranking.pagerank_static(graph, iterations)).select("id", "address", "rank")


def pagerank_dynamic(spark: SparkSession, tables_dir: str, tolerance: float = 0.001) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return graph.with_address(ranking.pagerank_dynamic(graph, tolerance)).select("id", "address", "rank")


def pagerank_fixed_point(spark: SparkSession, tables_dir: str, relative_error: float = 1e-6) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    ranks = ranking.pagerank_fixed_point(graph, relative_error)
    return graph.with_address(ranks).select("id", "address", "rank")


def top_ranked_static(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.ranked(graph, ranking.pagerank_static(graph), k, highest=True)


def top_ranked_dynamic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.ranked(graph, ranking.pagerank_dynamic(graph), k, highest=True)


def bottom_ranked_static(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.ranked(graph, ranking.pagerank_static(graph), k, highest=False)


def bottom_ranked_dynamic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.ranked(graph, ranking.pagerank_dynamic(graph), k, highest=False)


def rank_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.rank_comparison(graph, ranking.pagerank_static(graph), ranking.pagerank_dynamic(graph))


def component_rank_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return ranking.component_rank_leaders(
        graph, components.with_components(graph), ranking.pagerank_static(graph)
    )


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangles.triangle_counts(load_graph(spark, tables_dir))


def triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangles.triangle_total(triangles.triangles(load_graph(spark, tables_dir)))


def banded_triangle_counts(spark: SparkSession, tables_dir: str, bands: int = 5) -> DataFrame:
    return triangles.banded_triangle_counts(load_graph(spark, tables_dir), bands)


def top_triangle_wallets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return triangles.top_triangle_wallets(graph, triangles.triangle_counts(graph), k)


def label_propagation(spark: SparkSession, tables_dir: str, iterations: int = 7) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return communities.labelled_with_addresses(graph, communities.label_propagation(graph, iterations))


def label_communities(spark: SparkSession, tables_dir: str, iterations: int = 7) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return communities.label_communities(graph, communities.label_propagation(graph, iterations))


def community_flows(spark: SparkSession, tables_dir: str, iterations: int = 7) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return communities.community_flows(graph, communities.label_propagation(graph, iterations))


def circular_flow_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return circles.circular_flow_groups(load_graph(spark, tables_dir))


def deposit_owner_clusters(spark: SparkSession, tables_dir: str, hubs: int = 16) -> DataFrame:
    return owners.deposit_owner_clusters(load_graph(spark, tables_dir), hubs)


def shortest_paths_from(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    return paths.shortest_paths_from(load_graph(spark, tables_dir), source)


def shortest_path(spark: SparkSession, tables_dir: str, src_address: str | None = None,
                  dst_address: str | None = None) -> DataFrame:
    """Cheapest route between two addresses.

    Without addresses, routes from the smallest listed id that sends to the
    largest listed id, the pair a first look at a listing usually asks about.
    """
    graph = load_graph(spark, tables_dir)
    if src_address is None or dst_address is None:
        src_default, dst_default = report.default_route_ends(graph)
        src_address = src_default if src_address is None else src_address
        dst_address = dst_default if dst_address is None else dst_address
    return paths.shortest_path(graph, src_address, dst_address)


def route_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.route_batch(load_graph(spark, tables_dir), read_route_requests(spark, tables_dir))


def route_batch_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = load_graph(spark, tables_dir)
    return paths.route_batch_hops(graph, paths.route_batch(graph, read_route_requests(spark, tables_dir)))


def all_pairs_route_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.all_pairs_route_costs(load_graph(spark, tables_dir))


def eccentricity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.eccentricity(load_graph(spark, tables_dir))


def diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farthest.diameter(load_graph(spark, tables_dir))


# --- whole-graph summaries -----------------------------------------------------------

def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.graph_stats(load_graph(spark, tables_dir))


def wallet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.wallet_profile(load_graph(spark, tables_dir))


# --- load step, report and sinks ---------------------------------------------------

def load_graph_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "graph-load")
    return load.load_graph_from_lines(
        spark, read_wallet_lines(spark, tables_dir), read_transfer_lines(spark, tables_dir), out_dir
    )


def graph_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 settings: report.ReportSettings = report.ReportSettings()) -> DataFrame:
    """The seven-section report from the raw export lines; files land under ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "graph-report")
    return report.graph_report_from_lines(
        spark, read_wallet_lines(spark, tables_dir), read_transfer_lines(spark, tables_dir), out_dir, settings
    )


def write_report(spark: SparkSession, tables_dir: str, path: str | None = None,
                 settings: report.ReportSettings = report.ReportSettings()) -> DataFrame:
    """Write the report once to ``path`` (which must not exist) and read it back in order."""
    target = path or scratch_path(spark, "report")
    report.graph_report_from_lines(
        spark, read_wallet_lines(spark, tables_dir), read_transfer_lines(spark, tables_dir),
        scratch_path(spark, "report-run"), settings, report_path=target,
    )
    return text_files.read_lines_in_order(spark, target).orderBy("position")


def write_labels(spark: SparkSession, tables_dir: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the label propagation result as headerless TSV and read it back."""
    graph = load_graph(spark, tables_dir)
    labels = communities.labelled_with_addresses(graph, communities.label_propagation(graph))
    target = path or scratch_path(spark, "labels")
    text_files.write_labels(labels, target, overwrite)
    return text_files.read_tsv(
        spark, target, [("id", "bigint"), ("address", "string"), ("label", "bigint"), ("label_address", "string")]
    )


def write_components(spark: SparkSession, tables_dir: str, path: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Write every component's first and last addresses and read them back in order."""
    graph = load_graph(spark, tables_dir)
    summary = components.component_summary(components.with_components(graph))
    target = path or scratch_path(spark, "components")
    text_files.write_components(summary, target, overwrite)
    back = text_files.read_lines_in_order(spark, target)
    fields = F.split(F.col("line"), "\t", -1)
    first, last = F.get(fields, 0), F.get(fields, 1)
    return back.select(
        "position",
        F.when(first != F.lit(""), first).alias("first_address"),
        F.when(last != F.lit(""), last).alias("last_address"),
    )


def hub_exposure(spark: SparkSession, tables_dir: str, hubs: int = 16) -> DataFrame:
    """Each wallet's sent and received value split by whether a hub is on the other end."""
    return flows.hub_exposure(load_graph(spark, tables_dir), hubs)
