"""Near duplicates by word shingles against a comparison of all pairs."""

import os
import random
from itertools import combinations

import numpy as np
import pytest

from txweave.llm import minhash
from txweave.operators.joins import JoinPolicy

COLUMNS = "doc_id long, text string, node string, grp string"


def plain_sets(rows, n):
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        yield i, {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows, n, percent):
    sets = dict(plain_sets(rows, n))
    name = {i: i for i in sets}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            name[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def families(draw):
    """Texts in families of edited copies, of all degrees of likeness."""
    words = [f"w{i}" for i in range(2_000)]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "É a b", "é a b", "É A b", "x" * 200_000, "x" * 200_000 + " "]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([5, 30, 200, 600]))
        for edits in draw.choices(range(12), k=8):
            copy = list(base)
            for at in draw.choices(range(len(copy)), k=edits * len(copy) // 200 + edits % 2):
                copy[at] = draw.choice(words)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("piece, crowded, broadcast", [(2_000_000, 2_000, 2_000_000), (900, 3, 0)])
def test_equal_to_all_pairs(spark, monkeypatch, piece, crowded, broadcast):
    monkeypatch.setattr(minhash, "PIECE_SHINGLES", piece)
    monkeypatch.setattr(minhash, "CROWDED_ROWS", crowded)
    rows = families(random.Random(9))
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], COLUMNS)
    policy = JoinPolicy(broadcast_rows=broadcast, hot_rows=20)
    found = minhash.near_duplicates(docs, shingle_words=3, percent=85, policy=policy).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_components(rows, 3, 85) and len(found) == len(rows)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_close_sets_connect_what_all_pairs_connect():
    draw = np.random.default_rng(4)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(100) < 0.93], draw.integers(100, 200, draw.integers(0, 9)).astype(np.uint64)]))
            for _ in range(60)] + [base[:1], base[:1] + np.uint64(300)]
    name = list(range(len(sets)))
    for at, near in minhash.close_sets(sets, 85):
        for other in near:
            assert 100 * len(np.intersect1d(sets[at], sets[other])) >= 85 * len(np.union1d(sets[at], sets[other]))
            name = [name[at] if n == name[other] else n for n in name]
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b])):
            assert name[a] == name[b]


def test_repeated_rows_and_ids(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (None, "a b c d"), (7, "e f g"), (7, "h i j"), (None, "k l m")]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], COLUMNS)
    found = minhash.near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert sorted(((r[0], r[2]) for r in found), key=str) == sorted(
        [(4, 2), (4, 2), (2, 2), (None, 2), (7, 7), (7, 7), (None, None)], key=str)


def test_documents_table(spark, data_dir):
    table = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(table + "/documents.parquet").select("doc_id", "text").collect()]
    found = minhash.document_families(spark, table).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_components(rows, 3, 85)
