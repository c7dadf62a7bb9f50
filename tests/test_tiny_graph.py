"""Known answers on the eight-wallet sample graph."""

import pytest
from pyspark.sql import functions as F

from tests.graphs import make_graph, tiny_tables
from txweave.operators import  flows


@pytest.fixture(scope="module")
def tiny(spark):
    wallets, edges = tiny_tables()
    graph, w, _ = make_graph(spark, wallets, edges)
    return graph, w


def names(graph, rows_df, col="id"):
    return graph.with_address(rows_df, col, "name")


def test_wallet_extremes(tiny):
    graph, _ = tiny
    got = {r["measure"]: (r["address"], r["total"]) for r in flows.wallet_extremes(graph).collect()}
    assert got["most_spent"] == ("D", 22.0)
    assert got["most_received"] == ("F", 25.0)
    assert got["most_fee_paid"][0] == "F" and got["most_fee_paid"][1] == pytest.approx(0.19)
    assert got["least_fee_paid"][0] == "B" and got["least_fee_paid"][1] == pytest.approx(0.005)
    assert got["max_degree"] == ("C", 3.0)
    assert got["max_in_degree"] == ("C", 2.0)
    # A and D both send two transfers; the smaller id wins.
    assert got["max_out_degree"] == ("A", 2.0)
