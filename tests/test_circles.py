"""Circular flow groups and what is built on them, against plain models."""

import random
from collections import Counter, defaultdict

import pytest

from tests import models
from tests.graphs import make_graph
from txweave.operators import circles
from txweave.operators.graph import build_graph
from txweave.operators.joins import JoinPolicy


def random_edges(seed, n=40, m=70, fees=(0.0, 1.0, 2.0)):
    draw = random.Random(seed)
    return [(draw.randrange(n), draw.randrange(n), draw.choice([0.0, 1.5, 2.0]), draw.choice(fees)) for _ in range(m)]


@pytest.mark.parametrize("seed", range(3))
def test_groups_and_flows_of_random_graphs(spark, seed):
    edges = random_edges(seed) + [(50, 51, 1.0, 0.0), (51, 50, 0.0, 0.0)]
    graph, _, _ = make_graph(spark, [(3, "A")], edges)
    want = models.circular_groups(models.vertices_of([(3, "A")], edges), edges)
    sizes, sent, received = Counter(want.values()), defaultdict(float), defaultdict(float)
    for s, d, value, _ in edges:
        if s != d and want.get(s) == want.get(d) is not None:
            sent[s] += value
            received[d] += value
    found = {r["id"]: tuple(r)[1:] for r in circles.circular_flow_groups(graph).collect()}
    assert found == {v: ("A" if v == 3 else None, g, sizes[g], sent[v], received[v]) for v, g in want.items()} != {}


def test_a_long_circle_takes_few_rounds(spark, monkeypatch):
    rounds = []
    join = circles.KeyedRows.join
    monkeypatch.setattr(circles.KeyedRows, "join", lambda self, values: rounds.append(1) or join(self, values))
    draw = random.Random(2)
    ids = draw.sample(range(-10**6, 10**6), 1_500)
    pairs = spark.createDataFrame(list(zip(ids, ids[1:] + ids[:1])), "src long, dst long")
    found = circles.circle_groups(pairs).collect()
    assert len(found) == 1_500 and {(r["grp"], r["size"]) for r in found} == {(min(ids), 1_500)}
    assert len(rounds) <= 2 * 14


def test_no_circles(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "src long, dst long")
    assert circles.circle_groups(pairs).count() == circles.circle_groups(pairs.limit(0)).count() == 0


def test_hot_wallets_are_split_alike(spark):
    edges = random_edges(7) + [(0, i, 1.0, 1.0) for i in range(30)] + [(i, 0, 1.0, 1.0) for i in range(0, 30, 2)]
    graph, wallets, transfers = make_graph(spark, [], edges)
    salted = build_graph(wallets, transfers, JoinPolicy(broadcast_rows=0, hot_rows=5))
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(circles.circular_flow_groups(graph)) == key(circles.circular_flow_groups(salted))
