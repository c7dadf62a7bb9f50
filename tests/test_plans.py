"""Plan shape: pushdown, pruning, no Python UDFs, and the salted join path."""

import pytest
from pyspark.sql import functions as F

from tests.graphs import make_graph
from txweave.operators import  flows
from txweave.operators.graph import build_graph, find_wallet_ids
from txweave.operators.joins import JoinPolicy, count_hot_keys, lookup_join
from txweave.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.id_range_subgraph(spark, f"{data_dir}/sf0.001", 5, 50))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(src,5)" in plan and "LessThanOrEqual(src,50)" in plan


def test_sent_totals_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.most_spent(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "transfers.parquet" in line]
    assert scans and all("tx_hash" not in line and "asset" not in line for line in scans)


@pytest.mark.parametrize("name", ["sent_totals", "degrees", "triangle_counts", "transfer_addresses", "read_transactions"])
def test_no_python_udf(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def own_nodes(df):
    """The plan's nodes as lines, without the plans behind its cached tables."""
    lines, cached = [], None
    for line in plan_text(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached is None or depth <= cached:
            cached = depth if "InMemoryRelation" in line else None
            lines.append(line)
    return lines


def on_a_large_cluster(spark, tables):
    """The graph of some tables under a policy by which no wallet table is small enough to broadcast."""
    graph = jobs.load_graph(spark, tables)
    graph.policy = JoinPolicy(broadcast_rows=0, hot_rows=50)
    return graph


def test_a_winner_costs_one_scan_of_the_transfers(spark, data_dir):
    graph = on_a_large_cluster(spark, f"{data_dir}/sf0.001")
    for best in (flows.most_spent(graph), flows.top_senders(graph), flows.sent_totals(graph)):
        assert sum("transfers.parquet" in line for line in own_nodes(best)) == 1


def _salted_twin(graph):
    return build_graph(graph.vertices.select("id", "address"), graph.edges, JoinPolicy(broadcast_rows=0, hot_rows=2))


def test_addresses_of_two_million_wallets_are_not_broadcast(spark):
    transfers, addresses = spark.range(5).withColumnRenamed("id", "src"), spark.range(5).select("id", F.col("id").alias("address"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = [plan_text(lookup_join(transfers, addresses, "src", "id", small_rows=n)) for n in (1_900_000, 10_000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ["SortMergeJoin" in plan for plan in plans] == [True, False]


def test_salting_splits_the_hot_wallet(spark):
    edges = [(0, i, 1.0, 0.01) for i in range(1, 30)]
    graph, _, _ = make_graph(spark, [(i, f"w{i}") for i in range(30)], edges)
    hot = {r["_hot_key"]: r["_salts"] for r in count_hot_keys(graph.edges, "src", JoinPolicy(hot_rows=2)).collect()}
    assert hot == {0: 15}


def test_salted_address_lookup_matches_broadcast(spark):
    # Made-up requests: most of them ask for the same hub address.
    graph, _, _ = make_graph(spark, [(i, f"w{i}") for i in range(6)], [(0, i, 1.0, 0.1) for i in range(1, 6)])
    requests = spark.createDataFrame(
        [(n, "w0", f"w{n % 6}") for n in range(20)] + [(99, None, "nope")],
        "request_id bigint, src_address string, dst_address string",
    )
    plain = sorted(map(tuple, find_wallet_ids(graph, requests).collect()))
    salted = sorted(map(tuple, find_wallet_ids(_salted_twin(graph), requests).collect()))
    assert plain == salted and len(plain) == 21
