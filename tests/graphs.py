"""Small graphs built inside the tests, and helpers to turn them into DataFrames."""

from __future__ import annotations

from txweave.operators.graph import build_graph

WALLET_SCHEMA = "id bigint, address string"
TRANSFER_SCHEMA = "src bigint, dst bigint, value double, fee double, tx_hash string, asset string"

# The hand-made eight-wallet sample: ids 1 to 8 carry one-letter addresses.
TINY_WALLETS = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F"), (7, "J"), (8, "I")]
TINY_EDGES = [
    ("A", "D", 3.0, 0.01),
    ("A", "C", 12.0, 0.05),
    ("D", "C", 2.0, 0.18),
    ("D", "F", 20.0, 0.007),
    ("C", "E", 6.0, 0.023),
    ("E", "F", 5.0, 0.12),
    ("F", "I", 10.0, 0.19),
    ("B", "J", 10.0, 0.005),
]


def tiny_tables():
    ids = {a: i for i, a in TINY_WALLETS}
    edges = [(ids[s], ids[d], v, f, f"0x{n:064x}", None) for n, (s, d, v, f) in enumerate(TINY_EDGES)]
    return TINY_WALLETS, edges


def make_graph(spark, wallets, edges):
    """Build a graph from Python rows; edges may be (src, dst, value, fee) or full six-tuples."""
    full = []
    for n, e in enumerate(edges):
        if len(e) == 4:
            e = (*e, f"0x{n:064x}", "ETH")
        full.append(e)
    w = spark.createDataFrame(wallets, WALLET_SCHEMA)
    t = spark.createDataFrame(full, TRANSFER_SCHEMA)
    return build_graph(w, t), w, t
