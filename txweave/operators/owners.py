"""Wallets that probably share an owner.

An exchange gives every customer a deposit wallet, which passes all that it
receives on to the exchange. Wallets that pay into the same deposit wallet
therefore belong to the same customer, more likely than not. Depositors are
linked through their deposit wallets, never in pairs, so a deposit wallet with
many depositors costs one link for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.operators.flows import best_connected
from txweave.operators.graph import TransactionGraph
from txweave.operators.joins import lookup_join
from txweave.operators.stars import star_components
from txweave.runtime import ensure_checkpoint_dir


def deposit_links(graph: TransactionGraph, hubs: int = 16) -> DataFrame:
    """``depositor, deposit``: who pays into which deposit wallet, each pair once.

    Hubs are the ``hubs`` best-connected wallets. A deposit wallet is no hub and
    sends to one other wallet only, which is a hub; its depositors are no hubs.
    """
    hub_list = F.broadcast(best_connected(graph, hubs).select("hub").checkpoint())
    sent = graph.edges.filter("src <> dst").select("src", "dst").join(hub_list, F.col("src") == F.col("hub"), "left_anti")
    # The least and the greatest receiver are the same where there is only one.
    deposits = sent.groupBy("src").agg(F.min("dst").alias("dst"), F.max("dst").alias("last")).filter("dst = last").join(
        hub_list, F.col("dst") == F.col("hub"), "left_semi").select(F.col("src").alias("deposit")).checkpoint()
    marked = deposits.withColumn("_deposit", F.col("deposit"))
    return lookup_join(sent, marked, "dst", "_deposit", "inner", small_rows=deposits.count(), policy=graph.policy).select(
        F.col("src").alias("depositor"), "deposit").distinct()


def deposit_owner_clusters(graph: TransactionGraph, hubs: int = 16) -> DataFrame:
    """``id, address, role, owner`` for every deposit wallet with depositors and for every depositor.

    ``owner`` is the smallest id among all wallets linked by deposit wallets.
    Other wallets are absent.
    """
    ensure_checkpoint_dir(graph.spark)
    links = deposit_links(graph, hubs).checkpoint()
    roles = links.select(F.explode(F.array(
        F.struct(F.col("deposit").alias("id"), F.lit("deposit").alias("role")),
        F.struct(F.col("depositor").alias("id"), F.lit("depositor").alias("role")))).alias("m")).select("m.id", "m.role").distinct()
    owners = star_components(links, "depositor", "deposit", graph.policy)
    return graph.with_address(roles.join(owners, F.col("id") == F.col("node"))).select(
        "id", "address", "role", F.col("component").alias("owner"))
