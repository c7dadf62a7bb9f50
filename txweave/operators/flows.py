"""Per-wallet flows and degrees, their single-wallet extremes and top-k lists.

All figures come from one map-side-combined aggregation of the edge table, so
a hot wallet costs one partial row per input partition. Wallets without an
edge in the measured direction are absent, never zero. Ties go to the
smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txweave.operators.graph import TransactionGraph


def sent_totals(graph: TransactionGraph) -> DataFrame:
    """``id, address, spent, fee_paid, transfers`` for every sending wallet."""
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("value").alias("spent"),
        F.sum("fee").alias("fee_paid"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return graph.with_address(sums).select("id", "address", "spent", "fee_paid", "transfers")


def received_totals(graph: TransactionGraph) -> DataFrame:
    """``id, address, received, transfers`` for every receiving wallet."""
    sums = graph.edges.groupBy(F.col("dst").alias("id")).agg(
        F.sum("value").alias("received"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return graph.with_address(sums).select("id", "address", "received", "transfers")


def degrees(graph: TransactionGraph) -> DataFrame:
    """``id, address, in_degree, out_degree, degree`` for every vertex with an edge.

    Parallel edges and repeated rows each count; a self-loop adds one in, one
    out and two to the total.
    """
    counts = graph.endpoint_counts().select(
        "id",
        F.col("in_edges").alias("in_degree"),
        F.col("out_edges").alias("out_degree"),
        (F.col("in_edges") + F.col("out_edges")).alias("degree"),
    )
    return graph.with_address(counts).select("id", "address", "in_degree", "out_degree", "degree")


def _extreme(figures: DataFrame, figure: str, largest: bool, candidates: Column | None = None) -> DataFrame:
    """The single row with the largest (or smallest) figure, ties to the smallest id.

    Planned as a top-1 ``TakeOrderedAndProject``: each task keeps its best row,
    so no shuffle of the figures is needed.
    """
    rows = figures if candidates is None else figures.filter(candidates)
    order = F.col(figure).desc() if largest else F.col(figure).asc()
    return rows.orderBy(order, F.col("id").asc()).limit(1)


def most_spent(graph: TransactionGraph) -> DataFrame:
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sum("value").alias("total"))
    return graph.with_address(_extreme(sums, "total", True)).select("id", "address", "total")


def most_received(graph: TransactionGraph) -> DataFrame:
    sums = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.sum("value").alias("total"))
    return graph.with_address(_extreme(sums, "total", True)).select("id", "address", "total")


def most_fee_paid(graph: TransactionGraph) -> DataFrame:
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sum("fee").alias("total"))
    return graph.with_address(_extreme(sums, "total", True)).select("id", "address", "total")


def least_fee_paid(graph: TransactionGraph) -> DataFrame:
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sum("fee").alias("total"))
    return graph.with_address(_extreme(sums, "total", False)).select("id", "address", "total")


def _degree_extreme(graph: TransactionGraph, expr: Column, present: Column) -> DataFrame:
    counts = graph.endpoint_counts().select("id", expr.alias("degree"), present.alias("present"))
    best = _extreme(counts, "degree", True, F.col("present"))
    return graph.with_address(best).select("id", "address", "degree")


def max_degree(graph: TransactionGraph) -> DataFrame:
    total = F.col("in_edges") + F.col("out_edges")
    return _degree_extreme(graph, total, total > 0)


def max_in_degree(graph: TransactionGraph) -> DataFrame:
    return _degree_extreme(graph, F.col("in_edges"), F.col("in_edges") > 0)


def max_out_degree(graph: TransactionGraph) -> DataFrame:
    return _degree_extreme(graph, F.col("out_edges"), F.col("out_edges") > 0)


def wallet_extremes(graph: TransactionGraph) -> DataFrame:
    """The seven single-wallet extremes as ``measure, id, address, total``.

    One aggregation per direction feeds all seven measures; each measure is a
    top-1 over it, and only the seven winners are joined to addresses.
    """
    sent = graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("value").alias("spent"), F.sum("fee").alias("fee_paid")
    )
    received = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.sum("value").alias("received"))
    counts = graph.endpoint_counts()

    def pick(measure: str, rows: DataFrame, figure: Column, largest: bool, present: Column | None = None):
        figures = rows.select("id", figure.cast("double").alias("total"), *( [present.alias("p")] if present is not None else []))
        best = _extreme(figures, "total", largest, F.col("p") if present is not None else None)
        return best.select(F.lit(measure).alias("measure"), "id", "total")

    parts = [
        pick("most_spent", sent, F.col("spent"), True),
        pick("most_received", received, F.col("received"), True),
        pick("most_fee_paid", sent, F.col("fee_paid"), True),
        pick("least_fee_paid", sent, F.col("fee_paid"), False),
        pick("max_degree", counts, F.col("in_edges") + F.col("out_edges"), True),
        pick("max_in_degree", counts, F.col("in_edges"), True, F.col("in_edges") > 0),
        pick("max_out_degree", counts, F.col("out_edges"), True, F.col("out_edges") > 0),
    ]
    winners = parts[0]
    for part in parts[1:]:
        winners = winners.unionByName(part)
    return graph.with_address(winners).select("measure", "id", "address", "total")


def top_k(figures: DataFrame, figure: str, k: int, largest: bool = True) -> DataFrame:
    """The first ``k`` rows by ``figure`` (ties to the smallest id), numbered from 1.

    ``orderBy().limit(k)`` becomes a bounded per-task top-k; the window that
    numbers the rows then runs over at most ``k`` rows.
    """
    order = F.col(figure).desc() if largest else F.col(figure).asc()
    best = figures.orderBy(order, F.col("id").asc()).limit(k)
    w = Window.orderBy(order, F.col("id").asc())
    return best.withColumn("position", F.row_number().over(w))


def top_senders(graph: TransactionGraph, k: int = 10) -> DataFrame:
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sum("value").alias("spent"))
    best = top_k(sums, "spent", k)
    return graph.with_address(best).select("position", "id", "address", "spent").orderBy("position")


def top_receivers(graph: TransactionGraph, k: int = 10) -> DataFrame:
    sums = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.sum("value").alias("received"))
    best = top_k(sums, "received", k)
    return graph.with_address(best).select("position", "id", "address", "received").orderBy("position")


def top_fee_payers(graph: TransactionGraph, k: int = 10) -> DataFrame:
    sums = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sum("fee").alias("fee_paid"))
    best = top_k(sums, "fee_paid", k)
    return graph.with_address(best).select("position", "id", "address", "fee_paid").orderBy("position")


def top_degree_wallets(graph: TransactionGraph, k: int = 10) -> DataFrame:
    counts = graph.endpoint_counts().select(
        "id",
        (F.col("in_edges") + F.col("out_edges")).alias("degree"),
        F.col("in_edges").alias("in_degree"),
        F.col("out_edges").alias("out_degree"),
    )
    best = top_k(counts, "degree", k)
    return graph.with_address(best).select(
        "position", "id", "address", "degree", "in_degree", "out_degree"
    ).orderBy("position")


# DuckDB statements stating the same results, used by the tests as oracles.
GRAPH_VERTICES_SQL = """
WITH ids AS (
  SELECT id, address, TRUE AS listed FROM wallets
  UNION ALL SELECT src, NULL, FALSE FROM transfers
  UNION ALL SELECT dst, NULL, FALSE FROM transfers)
SELECT id, min(address) AS address, bool_or(listed) AS listed FROM ids GROUP BY id
"""

SENT_TOTALS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT t.src AS id, v.address, sum(value) AS spent, sum(fee) AS fee_paid, count(*) AS transfers
FROM transfers t JOIN v ON v.id = t.src GROUP BY t.src, v.address
"""

RECEIVED_TOTALS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT t.dst AS id, v.address, sum(value) AS received, count(*) AS transfers
FROM transfers t JOIN v ON v.id = t.dst GROUP BY t.dst, v.address
"""

DEGREES_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
e AS (SELECT src AS id, 1 AS o, 0 AS i FROM transfers UNION ALL SELECT dst, 0, 1 FROM transfers)
SELECT e.id, v.address, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree,
       (sum(i) + sum(o))::BIGINT AS degree
FROM e JOIN v ON v.id = e.id GROUP BY e.id, v.address
"""

MOST_SPENT_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, sum(value) AS total FROM transfers GROUP BY src)
SELECT s.id, v.address, s.total FROM s JOIN v USING (id) ORDER BY total DESC, id LIMIT 1
"""

MOST_RECEIVED_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT dst AS id, sum(value) AS total FROM transfers GROUP BY dst)
SELECT s.id, v.address, s.total FROM s JOIN v USING (id) ORDER BY total DESC, id LIMIT 1
"""

MOST_FEE_PAID_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, sum(fee) AS total FROM transfers GROUP BY src)
SELECT s.id, v.address, s.total FROM s JOIN v USING (id) ORDER BY total DESC, id LIMIT 1
"""

LEAST_FEE_PAID_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, sum(fee) AS total FROM transfers GROUP BY src)
SELECT s.id, v.address, s.total FROM s JOIN v USING (id) ORDER BY total ASC, id LIMIT 1
"""

MAX_DEGREE_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
e AS (SELECT src AS id FROM transfers UNION ALL SELECT dst FROM transfers),
s AS (SELECT id, count(*) AS degree FROM e GROUP BY id)
SELECT s.id, v.address, s.degree FROM s JOIN v USING (id) ORDER BY degree DESC, id LIMIT 1
"""

MAX_IN_DEGREE_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT dst AS id, count(*) AS degree FROM transfers GROUP BY dst)
SELECT s.id, v.address, s.degree FROM s JOIN v USING (id) ORDER BY degree DESC, id LIMIT 1
"""

MAX_OUT_DEGREE_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, count(*) AS degree FROM transfers GROUP BY src)
SELECT s.id, v.address, s.degree FROM s JOIN v USING (id) ORDER BY degree DESC, id LIMIT 1
"""

TOP_SENDERS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, sum(value) AS spent FROM transfers GROUP BY src),
r AS (SELECT id, spent, row_number() OVER (ORDER BY spent DESC, id) AS position FROM s)
SELECT position::INTEGER AS position, r.id, v.address, r.spent FROM r JOIN v USING (id)
WHERE position <= 10 ORDER BY position
"""

TOP_RECEIVERS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT dst AS id, sum(value) AS received FROM transfers GROUP BY dst),
r AS (SELECT id, received, row_number() OVER (ORDER BY received DESC, id) AS position FROM s)
SELECT position::INTEGER AS position, r.id, v.address, r.received FROM r JOIN v USING (id)
WHERE position <= 10 ORDER BY position
"""

TOP_FEE_PAYERS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
s AS (SELECT src AS id, sum(fee) AS fee_paid FROM transfers GROUP BY src),
r AS (SELECT id, fee_paid, row_number() OVER (ORDER BY fee_paid DESC, id) AS position FROM s)
SELECT position::INTEGER AS position, r.id, v.address, r.fee_paid FROM r JOIN v USING (id)
WHERE position <= 10 ORDER BY position
"""

TOP_DEGREE_WALLETS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
e AS (SELECT src AS id, 1 AS o, 0 AS i FROM transfers UNION ALL SELECT dst, 0, 1 FROM transfers),
s AS (SELECT id, count(*) AS degree, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree
      FROM e GROUP BY id),
r AS (SELECT *, row_number() OVER (ORDER BY degree DESC, id) AS position FROM s)
SELECT position::INTEGER AS position, r.id, v.address, r.degree, r.in_degree, r.out_degree
FROM r JOIN v USING (id) WHERE position <= 10 ORDER BY position
"""


def best_connected(graph: TransactionGraph, hubs: int) -> DataFrame:
    """``hub, is_hub`` for the ``hubs`` wallets with the most edges, ties to the smallest id."""
    counts = graph.endpoint_counts().select("id", (F.col("in_edges") + F.col("out_edges")).alias("degree"))
    return counts.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(hubs).select(
        F.col("id").alias("hub"), F.lit(True).alias("is_hub")
    )


def hub_exposure(graph: TransactionGraph, hubs: int = 16) -> DataFrame:
    """How much of each wallet's flow goes through the best-connected wallets.

    Hubs are the ``hubs`` wallets with the most edges (ties to the smallest
    id), the exchange-like wallets most transfers touch. One row per wallet
    with an edge: value sent and received, the part of each that went to or
    came from a hub (a hub's transfers to itself count), and those parts as
    shares, NULL when nothing was sent or received. The hub list is a bounded
    top-k, so it is broadcast.
    """
    top = best_connected(graph, hubs)
    hub_list = F.broadcast(top)
    sent = (
        graph.edges.join(hub_list, F.col("dst") == F.col("hub"), "left")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.sum("value").alias("sent"),
            F.sum(F.when(F.col("is_hub"), F.col("value")).otherwise(F.lit(0.0))).alias("sent_to_hubs"),
        )
    )
    received = (
        graph.edges.join(hub_list, F.col("src") == F.col("hub"), "left")
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.sum("value").alias("received"),
            F.sum(F.when(F.col("is_hub"), F.col("value")).otherwise(F.lit(0.0))).alias("received_from_hubs"),
        )
    )
    rows = sent.join(received, "id", "full_outer").join(
        top.select(F.col("hub").alias("id"), "is_hub"), "id", "left"
    )
    rows = graph.with_address(rows)
    return rows.select(
        "id",
        "address",
        F.coalesce("is_hub", F.lit(False)).alias("is_hub"),
        F.coalesce("sent", F.lit(0.0)).alias("sent"),
        F.coalesce("sent_to_hubs", F.lit(0.0)).alias("sent_to_hubs"),
        F.coalesce("received", F.lit(0.0)).alias("received"),
        F.coalesce("received_from_hubs", F.lit(0.0)).alias("received_from_hubs"),
        F.when(F.col("sent") > 0, F.col("sent_to_hubs") / F.col("sent")).alias("hub_share_sent"),
        F.when(F.col("received") > 0, F.col("received_from_hubs") / F.col("received")).alias("hub_share_received"),
    )


HUB_EXPOSURE_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
e AS (SELECT src AS id FROM transfers UNION ALL SELECT dst FROM transfers),
d AS (SELECT id, count(*) AS degree FROM e GROUP BY id),
h AS (SELECT id AS hub FROM d ORDER BY degree DESC, id LIMIT 16),
s AS (SELECT src AS id, sum(value) AS sent,
             sum(CASE WHEN dst IN (SELECT hub FROM h) THEN value ELSE 0.0 END) AS sent_to_hubs
      FROM transfers GROUP BY src),
r AS (SELECT dst AS id, sum(value) AS received,
             sum(CASE WHEN src IN (SELECT hub FROM h) THEN value ELSE 0.0 END) AS received_from_hubs
      FROM transfers GROUP BY dst),
j AS (SELECT coalesce(s.id, r.id) AS id, s.sent, s.sent_to_hubs, r.received, r.received_from_hubs
      FROM s FULL OUTER JOIN r ON s.id = r.id)
SELECT j.id, v.address, j.id IN (SELECT hub FROM h) AS is_hub,
       coalesce(j.sent, 0.0) AS sent, coalesce(j.sent_to_hubs, 0.0) AS sent_to_hubs,
       coalesce(j.received, 0.0) AS received, coalesce(j.received_from_hubs, 0.0) AS received_from_hubs,
       CASE WHEN j.sent > 0 THEN j.sent_to_hubs / j.sent END AS hub_share_sent,
       CASE WHEN j.received > 0 THEN j.received_from_hubs / j.received END AS hub_share_received
FROM j JOIN v ON v.id = j.id
"""
