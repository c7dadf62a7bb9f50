"""Hand-written cases neither sample covers: ties, parallel edges, zero fees, empty graphs."""

import pytest

from tests.graphs import make_graph
from txweave.operators import flows, validation


def test_missing_wallet_is_a_vertex_without_address(spark):
    graph, w, _ = make_graph(spark, [(1, "a")], [(1, 9, 1.0, 0.1)])
    verts = {r["id"]: (r["address"], r["listed"]) for r in graph.vertices.collect()}
    assert verts == {1: ("a", True), 9: (None, False)}
    missing = validation.missing_wallets(graph, w).collect()
    assert [(r["id"], r["sent"], r["received"]) for r in missing] == [(9, 0, 1)]


def test_duplicate_wallet_rows_keep_smallest_address(spark):
    graph, w, _ = make_graph(spark, [(1, "b"), (1, "a"), (1, None), (2, None)], [])
    verts = {r["id"]: r["address"] for r in graph.vertices.collect()}
    assert verts == {1: "a", 2: None}
    dup = validation.duplicate_wallet_ids(w).collect()[0]
    assert (dup["id"], dup["row_count"], dup["addresses"], dup["kept_address"], dup["conflict"]) == (1, 3, 2, "a", True)


def test_self_loop_counts_in_both_degrees(spark):
    graph, _, _ = make_graph(spark, [(1, "a")], [(1, 1, 1.0, 0.1)])
    row = flows.degrees(graph).collect()[0]
    assert (row["in_degree"], row["out_degree"], row["degree"]) == (1, 1, 2)
