"""Groups of wallets among which funds can travel in a circle.

Two wallets belong together when each can be reached from the other along
transfers (strongly connected components). A wallet that only sends or only
receives is in no circle, so those are trimmed away first. Then every wallet
learns the smallest name that reaches it and the smallest that it reaches.
Where both are the same, the wallet lies on a circle with that one; transfers
between wallets whose names differ lie on no circle and are dropped. What is left
starts over with the names in another order.

Names don't only travel from neighbour to neighbour: each wallet also points to
one that reaches it, and pointers are followed twice as far every round. A long
circle of transfers is therefore named in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txweave.operators.graph import TransactionGraph
from txweave.operators.joins import JoinPolicy, KeyedRows, lookup_join
from txweave.runtime import ensure_checkpoint_dir, settled

# Trimming goes on while a round removes at least one pair in this many.
TRIM_SHARE = 20


def _shuffled(vertex: Column, turn: int) -> Column:
    """A one-to-one renaming that puts ids in another order every turn."""
    by = 11 * turn % 64
    turned = F.shiftleft(vertex, by).bitwiseOR(F.shiftrightunsigned(vertex, 64 - by)) if by else vertex
    return turned.bitwiseXOR(F.lit(0x5DEECE66D * turn))


def _trimmed(pairs: DataFrame, policy: JoinPolicy) -> DataFrame:
    """``pairs`` without those that lead from a wallet without incoming or to one without outgoing pairs."""
    before, n = None, pairs.count()
    while n and (before is None or before - n > n // TRIM_SHARE):
        inner = pairs.select(F.col("src").alias("id")).distinct().join(
            pairs.select(F.col("dst").alias("id")).distinct(), "id", "left_semi").checkpoint()
        size = inner.count()
        for end in ("src", "dst"):
            pairs = lookup_join(pairs, inner, end, "id", "inner", small_rows=size, policy=policy)
        pairs = pairs.checkpoint()
        before, n = n, pairs.count()
    return pairs


def _named(pairs: DataFrame, turn: int, policy: JoinPolicy) -> DataFrame:
    """``id, above, below``: the smallest names that reach a wallet and that it reaches, itself included."""
    ends = pairs.select("src", "dst").unionByName(pairs.select(F.col("dst").alias("src"), F.lit(None).alias("dst"))).groupBy(
        F.col("src").alias("id")).agg(F.min("dst").alias("next"))
    back = pairs.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("last"))
    name = _shuffled(F.col("id"), turn)
    state = ends.join(back, "id", "left").select("id", name.alias("above"), name.alias("below"), "last", "next")
    state = settled(state.withColumn("changed", F.lit(True)))
    size = state.count()
    ahead, behind = KeyedRows(pairs, "src", size, policy), KeyedRows(pairs, "dst", size, policy)
    changed = True
    while changed:
        above = ahead.join(state.select("id", "above")).groupBy(F.col("dst").alias("id")).agg(F.min("above").alias("a"))
        below = behind.join(state.select("id", "below")).groupBy(F.col("src").alias("id")).agg(F.min("below").alias("b"))
        jumped = lookup_join(state, state.select(F.col("id").alias("l"), F.col("above").alias("la"), F.col("last").alias("ll")),
                             "last", "l", small_rows=size, policy=policy)
        jumped = lookup_join(jumped, state.select(F.col("id").alias("n"), F.col("below").alias("nb"), F.col("next").alias("nn")),
                             "next", "n", small_rows=size, policy=policy)
        state = settled(jumped.join(above, "id", "left").join(below, "id", "left").select(
            "id", F.least("above", "a", "la").alias("above"), F.least("below", "b", "nb").alias("below"),
            F.col("ll").alias("last"), F.col("nn").alias("next"),
            (F.coalesce(F.least("a", "la") < F.col("above"), F.lit(False))
             | F.coalesce(F.least("b", "nb") < F.col("below"), F.lit(False))).alias("changed")), state)
        changed = not state.filter("changed").isEmpty()
    ahead.release()
    behind.release()
    named = state.select("id", "above", "below").checkpoint()
    state.unpersist()
    return named


def circle_groups(pairs: DataFrame, policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """``id, grp, size`` for every wallet that shares a circle of ``pairs`` (``src, dst``) with another one.

    ``grp`` is the smallest id of the group. Repeated pairs and pairs of a
    wallet with itself are allowed; no pairs give no rows.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select("src", "dst").filter("src <> dst").distinct().checkpoint()
    found, turn = pairs.sparkSession.createDataFrame([], "id bigint, grp bigint, size bigint"), 0
    while not (pairs := _trimmed(pairs, policy)).isEmpty():
        named = _named(pairs, turn, policy)
        circle = named.filter("above = below").select("id", F.col("above").alias("name"))
        groups = circle.groupBy("name").agg(F.min("id").alias("grp"), F.count(F.lit(1)).alias("size")).filter("size > 1").checkpoint()
        found = found.unionByName(lookup_join(
            circle, groups.withColumnRenamed("name", "_name"), "name", "_name", "inner", small_rows=groups.count(),
            policy=policy).select("id", "grp", "size")).checkpoint()
        rest = named.filter("above <> below").checkpoint()
        size = rest.count()
        for end in ("src", "dst"):
            pairs = lookup_join(pairs, rest.select(F.col("id").alias(f"_{end}"), F.struct("above", "below").alias(f"{end}_names")),
                                end, f"_{end}", "inner", small_rows=size, policy=policy)
        pairs = pairs.filter("src_names = dst_names").select("src", "dst").checkpoint()
        turn += 1
    return found


def circular_flow_groups(graph: TransactionGraph) -> DataFrame:
    """``id, address, flow_group, size, sent_inside, received_inside`` for every wallet in a circle of transfers.

    The sums count all transfers between members of the group, but not those of
    a wallet with itself. Transfers without value connect like any other.
    """
    flows = graph.edges.filter("src <> dst").groupBy("src", "dst").agg(F.sum("value").alias("value")).checkpoint()
    members = circle_groups(flows, graph.policy)
    size, inside = members.count(), flows
    for end in ("src", "dst"):
        inside = lookup_join(inside, members.select(F.col("id").alias("_id"), F.col("grp").alias(f"{end}_grp")), end, "_id",
                             "inner", small_rows=size, policy=graph.policy)
    none = F.lit(0.0)
    moved = inside.filter("src_grp = dst_grp").select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("value").alias("sent"), none.alias("received")),
        F.struct(F.col("dst").alias("id"), none.alias("sent"), F.col("value").alias("received")))).alias("m")).groupBy(
        F.col("m.id").alias("id")).agg(F.sum("m.sent").alias("sent_inside"), F.sum("m.received").alias("received_inside"))
    return graph.with_address(members.join(moved, "id")).select(
        "id", "address", F.col("grp").alias("flow_group"), "size", "sent_inside", "received_inside")
