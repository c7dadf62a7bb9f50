"""The Spark jobs against DuckDB statements and plain-Python models on the sample tables."""

import math

import duckdb
import pytest

from tests import models
from txweave.operators import flows, validation
from txweave.operators import graph as graph_mod
from txweave.plans import jobs

SQL_CHECKS = {
    "graph_vertices": (jobs.graph_vertices, flows.GRAPH_VERTICES_SQL, ["id"]),
    "sent_totals": (jobs.sent_totals, flows.SENT_TOTALS_SQL, ["id"]),
    "received_totals": (jobs.received_totals, flows.RECEIVED_TOTALS_SQL, ["id"]),
    "degrees": (jobs.degrees, flows.DEGREES_SQL, ["id"]),
    "most_spent": (jobs.most_spent, flows.MOST_SPENT_SQL, None),
    "most_received": (jobs.most_received, flows.MOST_RECEIVED_SQL, None),
    "most_fee_paid": (jobs.most_fee_paid, flows.MOST_FEE_PAID_SQL, None),
    "least_fee_paid": (jobs.least_fee_paid, flows.LEAST_FEE_PAID_SQL, None),
    "max_degree": (jobs.max_degree, flows.MAX_DEGREE_SQL, None),
    "max_in_degree": (jobs.max_in_degree, flows.MAX_IN_DEGREE_SQL, None),
    "max_out_degree": (jobs.max_out_degree, flows.MAX_OUT_DEGREE_SQL, None),
    "top_senders": (jobs.top_senders, flows.TOP_SENDERS_SQL, ["position"]),
    "top_receivers": (jobs.top_receivers, flows.TOP_RECEIVERS_SQL, ["position"]),
    "top_fee_payers": (jobs.top_fee_payers, flows.TOP_FEE_PAYERS_SQL, ["position"]),
    "top_degree_wallets": (jobs.top_degree_wallets, flows.TOP_DEGREE_WALLETS_SQL, ["position"]),
    "duplicate_wallet_ids": (jobs.duplicate_wallet_ids, validation.DUPLICATE_WALLET_IDS_SQL, ["id"]),
    "duplicate_addresses": (jobs.duplicate_addresses, validation.DUPLICATE_ADDRESSES_SQL, ["address_key"]),
    "missing_wallets": (jobs.missing_wallets, validation.MISSING_WALLETS_SQL, ["id"]),
    "duplicate_tx_hashes": (jobs.duplicate_tx_hashes, validation.DUPLICATE_TX_HASHES_SQL, ["tx_hash"]),
    "parallel_edges": (jobs.parallel_edges, validation.PARALLEL_EDGES_SQL, ["src", "dst"]),
    "find_wallets": (jobs.find_wallets, graph_mod.FIND_WALLETS_SQL, ["request_id"]),
    "hub_exposure": (jobs.hub_exposure, flows.HUB_EXPOSURE_SQL, ["id"]),
}


def duck(folder):
    con = duckdb.connect()
    for t in ("wallets", "transfers", "wallet_lines", "transfer_lines", "route_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_match(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for x, y in zip(g, w):
            assert same(x, y), (g, w)


@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    job, sql, key = SQL_CHECKS[name]
    folder = f"{data_dir}/{scale}"
    df = job(spark, folder)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    rel = duck(folder).execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    if key:
        idx = [cols.index(k) for k in key]
        got.sort(key=lambda r: tuple(r[i] for i in idx))
        rel.sort(key=lambda r: tuple(r[i] for i in idx))
    rows_match(got, rel)


@pytest.fixture(scope="module")
def small_graph(data_dir):
    con = duck(f"{data_dir}/sf0.001")
    wallets = con.execute("SELECT id, address FROM wallets").fetchall()
    edges = con.execute("SELECT src, dst, value, fee FROM transfers").fetchall()
    return wallets, edges, models.vertices_of(wallets, edges)


def test_routes_match_dijkstra(spark, data_dir, small_graph):
    wallets, edges, vertices = small_graph
    pairs = jobs.all_pairs_route_costs(spark, f"{data_dir}/sf0.001").collect()
    got = {(r["src"], r["dst"]): (r["distance"], r["hops"]) for r in pairs}
    want = {}
    for s in vertices:
        for v, (cost, hops, _p) in models.routes_from(edges, s).items():
            if v != s:
                want[(s, v)] = (cost, hops)
    assert got == want


def test_paths_from_zero_match_dijkstra(spark, data_dir, small_graph):
    _, edges, _ = small_graph
    rows = jobs.shortest_paths_from(spark, f"{data_dir}/sf0.001", 0).collect()
    want = models.routes_from(edges, 0)
    for r in rows:
        if r["id"] in want:
            cost, hops, path = want[r["id"]]
            assert (r["distance"], r["hops"], tuple(r["path"])) == (cost, hops, path)
        else:
            assert r["distance"] is None and r["path"] is None


def test_pagerank_matches_model(spark, data_dir, small_graph):
    _, edges, vertices = small_graph
    for job, model in ((jobs.pagerank_static, models.pagerank_static), (jobs.pagerank_dynamic, models.pagerank_dynamic)):
        got = {r["id"]: r["rank"] for r in job(spark, f"{data_dir}/sf0.001").collect()}
        want = model(vertices, edges)
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_components_match_union_find(spark, data_dir, small_graph):
    _, edges, vertices = small_graph
    got = {r["id"]: r["component"] for r in jobs.connected_components(spark, f"{data_dir}/sf0.001").collect()}
    assert got == models.components(vertices, edges)


def test_labels_match_model(spark, data_dir, small_graph):
    _, edges, vertices = small_graph
    got = {r["id"]: r["label"] for r in jobs.label_propagation(spark, f"{data_dir}/sf0.001").collect()}
    assert got == models.label_propagation(vertices, edges)


def test_triangles_match_model(spark, data_dir, small_graph):
    _, edges, vertices = small_graph
    got = {r["id"]: r["triangles"] for r in jobs.triangle_counts(spark, f"{data_dir}/sf0.001").collect()}
    assert got == models.triangles_per_vertex(vertices, edges)
    assert sum(got.values()) % 3 == 0


def test_route_batch_statuses(spark, data_dir, small_graph):
    _, edges, _ = small_graph
    folder = f"{data_dir}/sf0.001"
    answers = jobs.route_batch(spark, folder).collect()
    requests = {r[0]: r for r in duck(folder).execute("SELECT * FROM route_requests").fetchall()}
    assert len(answers) == len(requests)
    for a in answers:
        if a["status"] == "ok":
            cost, hops, path = models.routes_from(edges, a["src_id"])[a["dst_id"]]
            assert (a["distance"], a["hops"], tuple(a["path"])) == (cost, hops, path)
        elif a["status"] == "not_connected":
            assert a["dst_id"] not in models.routes_from(edges, a["src_id"])
        else:
            assert a["src_id"] is None or a["dst_id"] is None
