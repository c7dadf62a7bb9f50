import numpy as np
import pytest
from pyspark.sql import functions as F

from txweave.llm import bit_sliced
from txweave.llm.bit_sliced import BitSlicedIndex, top_inner_products


def brute_force(rows, queries, k):
    found = []
    for q in queries:
        ranked = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:k]
        found += [(q, r, i, -s) for r, (s, i) in enumerate(ranked, 1)]
    return found


@pytest.mark.parametrize("spread", [1, 3, 300])
def test_index_equals_brute_force_with_ties(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (300, 8))
    ids = rng.permutation(1000)[:300]
    index, rows = BitSlicedIndex(ids, vectors), dict(zip(ids.tolist(), vectors))
    for q in ids[:40].tolist():
        found = list(zip(*(x.tolist() for x in index.top(rows[q], 5, without=q))))
        assert found == [(i, s) for _, _, i, s in brute_force(rows, [q], 5)]


def test_search_over_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 20)
    monkeypatch.setattr(bit_sliced, "BATCH_QUERIES", 7)
    rng = np.random.default_rng(5)
    rows = {i: rng.normal(0, 0.2, 6).round(2) for i in range(90)}
    odd = [(100, None), (150, []), (200, [0.1, None] * 3), (250, [float("nan")] * 6), (300, [float("inf")] * 6)]
    data = [(i, v.tolist(), 0) for i, v in rows.items()] + [(i, v, 0) for i, v in odd] + [(3, rows[3].tolist(), 0)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, score int")
    found = sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 10 == 0).collect()))
    whole = {i: np.floor(256 * v).astype(int) for i, v in rows.items()}
    assert found == sorted(brute_force(whole, range(0, 90, 10), 5))
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert top_inner_products(df.filter("vec_id < 3"), F.lit(True)).count() == 6
