"""The manifest against a plain recomputation of the tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from txweave.llm import manifest

COLUMNS = "doc_id long, source string, text string, tree string, position string"
H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes):
    """The root of a level and every node's siblings on the way to it."""
    proofs, paths = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for proof, at in zip(proofs, paths):
            i = at[-1]
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            proof.append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
            at.append(i // 3)
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain_manifest(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))) for s in sources]
    trees = [grow([leaf(*r[:3]) for r in group]) for group in members]
    root, upper = grow([t[0] for t in trees])
    for group, (subroot, proofs), above in zip(members, trees, upper):
        for r, proof in zip(group, proofs):
            node = leaf(*r[:2], changed(r[2]))
            for before, after in proof + above:
                node = H(*before, node, *after)
            siblings = [n for before, after in proof + above for n in before + after]
            yield r[0], leaf(*r[:3]), subroot, root, H(*siblings), node, node == root


@pytest.mark.parametrize("levels", [1, 2, 5])
@pytest.mark.parametrize("sizes", [[1], [2], [3], [4, 1, 10], [27, 28, 9, 3, 1, 2, 5, 40, 1, 1, 1]])
def test_equals_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows, names = [], [None, "", "é", "z", "Z", "ab", "a", "b", "c", "d", "e"]
    for name, size in zip(names, sizes):
        rows += [(len(rows) * 7919 % 1000 - 3, name, [f"t{i}\n", "", None, "é" * 9][i % 4], "x", "y") for i in range(size)]
    rows += [(None, names[0], "no id", None, None), (rows[0][0], names[0], "again", None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    digest = lambda text: manifest.leaf_digest(F.col("doc_id"), F.col("source"), text)
    leaves = docs.withColumns({"leaf": digest(F.col("text")), "received": digest(F.replace("text", F.lit("\n"), F.lit("")))})
    found = manifest.build_manifest(leaves).collect()
    key = lambda r: (r[1], r[4])
    expected = plain_manifest(rows, lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert any(r["verified"] for r in found) and not all(r["verified"] for r in found)


def test_lost_documents_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, None, H("a"), None), (2, None, H("b"), H("b"))],
                                   "doc_id long, source string, leaf string, received string")
    assert {r["doc_id"]: r["verified"] for r in manifest.build_manifest(leaves).collect()} == {1: False, 2: True}
    assert manifest.build_manifest(leaves.limit(0)).count() == 0
