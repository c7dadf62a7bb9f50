"""The transfer graph: wallets as vertices, transfers as directed edges.

Vertices are the distinct listed wallet ids plus every transfer endpoint that
the listing lacks. A vertex's address is the smallest non-null listed address
of its id in binary string order, NULL when there is none. Every transfer row
is an edge: repeated rows, parallel edges and self-loops all count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.operators.joins import JoinPolicy, lookup_join


@dataclass
class TransactionGraph:
    """A directed property multigraph held as DataFrames.

    ``vertices``: ``id bigint, address string, listed boolean``, one row per id.
    ``edges``: ``src, dst, value, fee, tx_hash, asset``, one row per transfer.
    ``listing``: ``id, address`` as listed, repeated and conflicting rows included.
    """

    vertices: DataFrame
    edges: DataFrame
    listing: DataFrame
    policy: JoinPolicy = field(default_factory=JoinPolicy)
    _listing_rows: int | None = None
    _endpoint_counts: DataFrame | None = None

    @property
    def spark(self):
        return self.edges.sparkSession

    def persist(self) -> "TransactionGraph":
        """Cache the tables for jobs that run several analyses on one graph."""
        self.vertices = self.vertices.persist(StorageLevel.MEMORY_AND_DISK)
        self.edges = self.edges.persist(StorageLevel.MEMORY_AND_DISK)
        self.listing = self.listing.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def addresses(self) -> DataFrame:
        """``id, address``: the smallest non-null listed address per listed id.

        Only the listing is read: a wallet that it lacks has no address.
        """
        return self.listing.groupBy("id").agg(F.min("address").alias("address"))

    def listing_rows(self) -> int:
        """Rows of the wallet listing, which bound the addresses; counted once."""
        if self._listing_rows is None:
            self._listing_rows = self.listing.count()
        return self._listing_rows

    def endpoint_counts(self) -> DataFrame:
        """``id, out_edges, in_edges`` for every vertex with at least one edge.

        Built with a map-side partial aggregate, so a hot wallet is reduced to
        one row per input partition before the shuffle.
        """
        if self._endpoint_counts is None:
            ends = self.edges.select(
                F.explode(
                    F.array(
                        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
                    )
                ).alias("e")
            )
            self._endpoint_counts = ends.groupBy(F.col("e.id").alias("id")).agg(
                F.sum("e.o").cast("bigint").alias("out_edges"),
                F.sum("e.i").cast("bigint").alias("in_edges"),
            )
        return self._endpoint_counts

    def with_address(self, rows: DataFrame, key: str = "id", name: str = "address", repeated: bool = False) -> DataFrame:
        """Add the address of the wallet ``rows[key]`` as column ``name``.

        ``repeated``: many rows may name one wallet, as transfers do. Totals and
        top lists hold a wallet once and need no guard against hot keys.
        """
        addresses = self.addresses().select(F.col("id").alias("_wallet"), F.col("address").alias(name))
        if repeated:
            return lookup_join(rows, addresses, key, "_wallet", small_rows=self.listing_rows(), policy=self.policy)
        return rows.join(addresses, F.col(key) == F.col("_wallet"), "left").drop("_wallet")


def vertex_table(wallets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Listed wallet ids plus unlisted endpoints, one address per id.

    One aggregation over the union, so repeated or conflicting wallet rows
    and hot endpoints are all reduced map-side before the shuffle.
    """
    listed = wallets.select(
        F.col("id").cast("bigint").alias("id"), F.col("address"), F.lit(True).alias("listed")
    )
    ends = transfers.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("id")).select(
        F.col("id").cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("address"),
        F.lit(False).alias("listed"),
    )
    return (
        listed.unionByName(ends)
        .groupBy("id")
        .agg(F.min("address").alias("address"), F.max("listed").alias("listed"))
    )


def build_graph(wallets: DataFrame, transfers: DataFrame, policy: JoinPolicy | None = None) -> TransactionGraph:
    """Make the transfer multigraph from a wallet listing and a transfer table."""
    edges = transfers.select(
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        F.col("value").cast("double").alias("value"),
        F.col("fee").cast("double").alias("fee"),
        F.col("tx_hash").cast("string").alias("tx_hash"),
        F.col("asset").cast("string").alias("asset"),
    )
    listing = wallets.select(F.col("id").cast("bigint").alias("id"), "address")
    return TransactionGraph(vertex_table(wallets, edges), edges, listing, policy or JoinPolicy())


def resolve_transfer_addresses(graph: TransactionGraph) -> DataFrame:
    """Every transfer row with the addresses of both ends."""
    with_src = graph.with_address(graph.edges, "src", "src_address", repeated=True)
    return graph.with_address(with_src, "dst", "dst_address", repeated=True)


def find_wallet_ids(graph: TransactionGraph, requests: DataFrame) -> DataFrame:
    """Resolve both addresses of each request to the smallest id holding it exactly.

    Matching is exact: case, white space and line breaks are significant. Many
    requests name the same popular wallet, so the address lookup is salted on
    addresses that more requests than the hot threshold ask for.
    """
    by_address = (
        graph.addresses().filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.min("id").alias("id"))
    )
    resolved = requests.select("request_id", "src_address", "dst_address")
    for end in ("src", "dst"):
        key = f"{end}_address"
        lookup = by_address.select(F.col("address").alias("_address"), F.col("id").alias(f"{end}_id"))
        resolved = lookup_join(resolved, lookup, key, "_address", small_rows=graph.listing_rows(), policy=graph.policy)
    return resolved.select("request_id", "src_id", "dst_id")


def id_range_subgraph(graph: TransactionGraph, lo: int, hi: int) -> DataFrame:
    """Transfers whose two ends both lie in ``[lo, hi]``; pushed into the scan."""
    return graph.edges.filter(F.col("src").between(lo, hi) & F.col("dst").between(lo, hi))


# DuckDB statement stating what find_wallet_ids returns, used by the tests.
FIND_WALLETS_SQL = """
WITH v AS (
  SELECT id, min(address) AS address FROM (
    SELECT id, address FROM wallets
    UNION ALL SELECT src, NULL FROM transfers
    UNION ALL SELECT dst, NULL FROM transfers) GROUP BY id),
a AS (SELECT address, min(id) AS id FROM v WHERE address IS NOT NULL GROUP BY address)
SELECT r.request_id, s.id AS src_id, d.id AS dst_id
FROM route_requests r
LEFT JOIN a s ON s.address = r.src_address
LEFT JOIN a d ON d.address = r.dst_address
"""
