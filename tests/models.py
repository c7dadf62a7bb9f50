"""Plain-Python models of the graph algorithms, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict


def vertices_of(wallets, edges):
    vs = {w[0] for w in wallets}
    for e in edges:
        vs.add(e[0])
        vs.add(e[1])
    return sorted(vs)


def routes_from(edges, source):
    """Cheapest routes by (cost, hops, path) from source; returns {v: (cost, hops, path)}."""
    best_fee = {}
    for s, d, _v, f, *_ in edges:
        if s != d:
            best_fee[(s, d)] = min(f, best_fee.get((s, d), float("inf")))
    adj = defaultdict(list)
    for (s, d), f in best_fee.items():
        adj[s].append((d, f))
    best = {source: (0.0, 0, (source,))}
    heap = [(0.0, 0, (source,))]
    while heap:
        cost, hops, path = heapq.heappop(heap)
        u = path[-1]
        if best.get(u) != (cost, hops, path):
            continue
        for v, f in adj[u]:
            cand = (cost + f, hops + 1, path + (v,))
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, cand)
    return best


def pagerank_static(vertices, edges, iterations=15):
    out = Counter(e[0] for e in edges)
    r = {v: 1.0 for v in vertices}
    for _ in range(iterations):
        inc = defaultdict(float)
        for e in edges:
            inc[e[1]] += r[e[0]] / out[e[0]]
        r = {v: 0.15 + 0.85 * inc[v] for v in vertices}
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}


def pagerank_dynamic(vertices, edges, tolerance=0.001):
    out = Counter(e[0] for e in edges)
    r = {v: 0.15 for v in vertices}
    delta = {v: 0.15 for v in vertices}
    while any(d > tolerance for d in delta.values()):
        inc = defaultdict(float)
        got = set()
        for e in edges:
            if delta[e[0]] > tolerance:
                inc[e[1]] += delta[e[0]] / out[e[0]]
                got.add(e[1])
        delta = {v: (0.85 * inc[v] if v in got else 0.0) for v in vertices}
        r = {v: r[v] + delta[v] for v in vertices}
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(e[0]), find(e[1])
        if a != b:
            parent[max(a, b)] = min(a, b)
    roots = {v: find(v) for v in vertices}
    smallest = {}
    for v, r in roots.items():
        smallest[r] = min(smallest.get(r, v), v)
    return {v: smallest[roots[v]] for v in vertices}


def label_propagation(vertices, edges, iterations=7):
    labels = {v: v for v in vertices}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for e in edges:
            votes[e[1]][labels[e[0]]] += 1
            votes[e[0]][labels[e[1]]] += 1
        new = {}
        for v in vertices:
            if votes[v]:
                top = max(votes[v].values())
                new[v] = min(lab for lab, c in votes[v].items() if c == top)
            else:
                new[v] = labels[v]
        labels = new
    return labels


def triangles_per_vertex(vertices, edges):
    adj = defaultdict(set)
    for e in edges:
        if e[0] != e[1]:
            adj[e[0]].add(e[1])
            adj[e[1]].add(e[0])
    count = Counter()
    for a in adj:
        for b in adj[a]:
            if b > a:
                for c in adj[a] & adj[b]:
                    if c > b:
                        count[a] += 1
                        count[b] += 1
                        count[c] += 1
    return {v: count[v] for v in vertices}


def reachable(edges, start):
    """Every vertex that a chain of directed edges leads to from start, itself included."""
    out = defaultdict(set)
    for e in edges:
        out[e[0]].add(e[1])
    seen, stack = {start}, [start]
    while stack:
        new = out[stack.pop()] - seen
        seen |= new
        stack.extend(new)
    return seen


def circular_groups(vertices, edges):
    """{vertex: smallest id of its strongly connected group} for groups of two or more."""
    ahead = {v: reachable(edges, v) for v in vertices}
    groups = {v: {u for u in ahead[v] if v in ahead[u]} for v in vertices}
    return {v: min(g) for v, g in groups.items() if len(g) > 1}


def deposit_owners(vertices, edges, hubs):
    """{id: (role, owner)} of deposit wallets and depositors, with the ``hubs`` best-connected vertices as hubs."""
    degree = Counter(end for e in edges for end in e[:2])
    top = set(sorted(degree, key=lambda v: (-degree[v], v))[:hubs])
    sends, gets = defaultdict(set), defaultdict(set)
    for s, d, *_ in edges:
        if s != d:
            sends[s].add(d)
            gets[d].add(s)
    deposits = {v: gets[v] - top for v in vertices - top if len(sends[v]) == 1 and sends[v] <= top and gets[v] - top}
    links = [(d, payer) for d, payers in deposits.items() for payer in payers]
    named = components({v for link in links for v in link}, links)
    return {v: ("deposit" if v in deposits else "depositor", named[v]) for v in named}
