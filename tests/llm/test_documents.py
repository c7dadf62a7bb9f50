"""Toxicity, copies, near duplicates and mixing on small rows that the tests build."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from txweave.llm import exact_copies, mixing, simhash, toxicity
from txweave.operators.stars import star_components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0, "x") for i, t in texts], COLUMNS)


ODD = [(0, None), (1, ""), (2, "Éa B"), (3, "éa b"), (4, "Éa b"), (5, "x" * 100_000), (6, "X" * 100_000), (7, " "), (5, "x" * 100_000)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_equal_brute_force(spark, keep):
    rows = ODD + [(100 + i, "many Copies") for i in range(200)]
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in rows}
    groups = {}
    for i, _ in rows:
        groups.setdefault(lower[i], []).append(i)
    docs = frame(spark, rows)
    found = exact_copies.mark_copies(docs, keep=keep).collect()
    assert len(found) == len(rows)
    pick = min if keep == "smallest" else max
    for r in found:
        group = groups[lower[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (pick(group), len(group), r["doc_id"] == pick(group))
        assert r["text_sha256"] == hashlib.sha256(lower[r["doc_id"]].encode()).hexdigest()
    left = exact_copies.drop_copies(docs, keep=keep)
    assert left.columns == docs.columns and sorted(r[0] for r in left.collect()) == sorted(pick(g) for g in groups.values())
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 3)  # splits groups
    base = [f"w{i}" for i in range(300)]
    texts = ODD[:-1] + [(20 + i, " ".join(base[:i * 9] + ["edit"] + base[i * 9:])) for i in range(30)]
    prints = {i: plain_fingerprint(t) for i, t in texts}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                component[a] = component[b] = min(component[a], component[b])
    docs = frame(spark, texts)
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {
        i: (p, component[i]) for i, p in prints.items()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r[0] for r in left.collect()} == set(component.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [10, 10**6, 10**9])
def test_close_fingerprints_share_a_block(rows):
    masks = simhash.shared_block_masks(4, rows)
    for bits in ([0, 1, 2, 3], [0, 20, 40, 63], [12, 13, 25, 51]):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_mixing_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i % 7) + ("@ " if i % 5 == 0 else ""), ["en", "de", None][i % 3], f"s{i * i % 4}", 0, "x")
            for i in range(600)] + [(900, None, "en", "s0", 0, "x"), (900, None, "en", "s0", 0, "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = mixing.mix(docs, powers={"source": 0.0, "lang": 0.5, "topic": 1.0}).select("*", "mixing.*").cache()
    assert mixed.count() == len(rows)
    weighed = F.sum(F.col("tokens") * F.col("factor"))
    whole = mixed.agg(weighed).first()[0]
    shares = {r[0]: r[1] / whole for r in mixed.groupBy("source").agg(weighed).collect()}
    assert all(abs(s - 1 / len(shares)) < 0.002 for s in shares.values())
    kept = mixed.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
    assert abs(kept - 0.7) < 1e-6
    assert mixing.sample_mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_toxicity_on_labels_set_aside(spark, data_dir):
    labels = spark.read.parquet(data_dir + "/sf0.1/labels.parquet")
    found = toxicity.document_toxicity(spark, data_dir + "/sf0.1").join(labels, "doc_id").filter("held_out")
    right = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0] and right[1, 1] >= 0.8 * (right[1, 1] + right.get((1, 0), 0))


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, ODD)
    labels = spark.createDataFrame([(0, 1), (1, None), (77, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        machine = toxicity.fit(docs, known)
        scores = [r["score"] for r in toxicity.score(docs, machine).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert toxicity.drop_toxic(docs, machine).count() == len(ODD)
    assert toxicity.score(docs.limit(0), machine).count() == 0


def test_fingerprints_that_differ_in_the_top_bit_are_linked(spark):
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ (1 << 63) ^ sum(1 << b for b in draw.sample(range(63), n)) for p in prints for n in (0, 3, 4)]
    component = {p: p for p in prints}
    for _ in range(4):
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= 4:
                component[a] = component[b] = min(component[a], component[b])
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in star_components(simhash._links(nodes, 4), "a", "b").collect()}
    groups = lambda name: {frozenset(i for i in range(len(prints)) if name(i) == n) for n in map(name, range(len(prints)))}
    assert groups(lambda i: found.get(i, i)) == groups(lambda i: component[prints[i]])


def test_columns_named_like_helpers_survive(spark):
    rows = [(1, "same text", "web", "en", 7, "a", "x"), (2, "Same text", "web", "en", 8, "b", "y"), (3, "other", "web", "en", 9, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _hash long, mixing string, _cell string")
    assert sorted(map(tuple, exact_copies.drop_copies(docs).collect())) == [rows[0], rows[2]]
    sampled = mixing.sample_mix(docs, kept_share=1.0)
    assert sampled.columns == docs.columns and sorted(map(tuple, sampled.collect())) == rows
