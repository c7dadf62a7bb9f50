"""Hand-worked answers on the sample graph with a repeated edge, a self-loop, an unlisted and an unused wallet."""

import pytest

from tests.graphs import make_graph, tiny_tables
from txweave.operators import  graph as graphs, profile, validation
from txweave.streaming import upserts


def rows(df, digits=9):
    """All rows as tuples in a fixed order, with doubles rounded."""
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark):
    wallets, edges = tiny_tables()
    more = [(1, 3, 1.0, 0.02), (5, 5, 2.0, 0.5), (4, 12, 1.0, 0.3)]
    return make_graph(spark, [*wallets, (9, "K")], [*edges, *more])[0]


@pytest.fixture(scope="module")
def ranks(spark):
    values = {i: 1.0 for i in (1, 2, 3, 4, 5, 7, 8, 9, 12)} | {6: 2.5, 3: 0.5}
    return spark.createDataFrame(list(values.items()), "id bigint, rank double")


def test_wallet_profile(spark):
    graph = make_graph(spark, *tiny_tables())[0]
    assert rows(profile.wallet_profile(graph)) == [
        (1, "A", 0, 2, 15.0, None, 0.06, 0.437427461, 1, 1, 1),
        (2, "B", 0, 1, 10.0, None, 0.005, 0.437427461, 2, 7, 0),
        (3, "C", 2, 1, 6.0, 14.0, 0.023, 0.888251137, 1, 1, 1),
        (4, "D", 1, 2, 22.0, 3.0, 0.187, 0.623334131, 1, 1, 1),
        (5, "E", 1, 1, 5.0, 6.0, 0.12, 1.192440927, 1, 1, 0),
        (6, "F", 2, 1, 10.0, 25.0, 0.19, 1.715919254, 1, 1, 0),
        (7, "J", 1, 0, None, 10.0, None, 0.809240802, 2, 2, 0),
        (8, "I", 1, 0, None, 10.0, None, 1.895958827, 1, 1, 0),
    ]


def test_edges_with_addresses_and_by_id_range(odd):
    found = graphs.resolve_transfer_addresses(odd).select("src_address", "dst_address")
    assert sorted("".join(v or "?" for v in r) for r in found.collect()) == [
        "AC", "AC", "AD", "BJ", "CE", "D?", "DC", "DF", "EE", "EF", "FI"]
    assert rows(graphs.id_range_subgraph(odd, 4, 8).select("src", "dst", "value", "fee")) == [
        (4, 6, 20.0, 0.007), (5, 5, 2.0, 0.5), (5, 6, 5.0, 0.12), (6, 8, 10.0, 0.19)]


def test_repeated_lines(spark):
    lines = [("w", "b", 1, "x"), ("w", "a", 9, "x"), ("w", "a", 2, "x"), ("t", "a", 1, "x"), ("w", "a", 3, ""), ("w", "b", 2, "")]
    cleaned = spark.createDataFrame(lines, "source string, file string, line_no bigint, line string")
    assert rows(validation.repeated_lines(cleaned)) == [("w", "x", 3, 2, "a", 2)]


def test_merging_a_wallet_file(spark):
    schema = "id bigint, address string, lines bigint, first_file string"
    stored = [(1, "b", 2, "f1"), (2, "x", 1, "f1")]
    arrived = [(1, "a", 1, "f0"), (1, "c", 1, "f2"), (3, "z", 1, "f2")]
    assert rows(upserts.merge_wallets(spark.createDataFrame(stored + arrived, schema))) == [
        (1, "a", 4, "f0"), (2, "x", 1, "f1"), (3, "z", 1, "f2")]


def test_readers_skip_a_file_that_was_not_finished(spark, tmp_out):
    whole = spark.createDataFrame([(1, 2, 3.0, 0.5)], "id bigint, transfers bigint, spent double, fee_paid double")
    for batch in (0, 1):
        whole.write.parquet(f"{tmp_out}/rows/batch_id={batch}")
    upserts.mark_applied(spark.createDataFrame([("f1",)], "file string"), tmp_out, 0)
    assert rows(upserts.read_sender_totals(spark, tmp_out)) == [(1, 2, 3.0, 0.5)]
