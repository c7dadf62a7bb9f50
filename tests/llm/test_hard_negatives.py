"""Hard negatives against a brute-force search over small vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txweave.llm import hard_negatives as hn

COLUMNS = "vec_id long, embedding array<float>, label int, block string, anchor_id long"


def brute_force(rows, positives=5, negatives=10, band=(30, 90)):
    whole = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            key = (label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
            whole[i] = min(whole.get(i, key), key)
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = []
    for a in (i for i in whole if i % 3 == 0):
        order = sorted((i for i in whole if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:positives]:
            s = score(a, p)
            fitting = [i for i in order if whole[i][0] != whole[a][0] and band[0] * s <= 100 * score(a, i) <= band[1] * s]
            found += [(a, p, rank, i, s, score(a, i)) for rank, i in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, spread", [(16_384, 1.0), (9, 1.0), (9, 1e6)])
def test_equal_to_brute_force(spark, monkeypatch, block_rows, spread):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 4)
    draw = random.Random(5)
    vector = lambda: [spread * round(draw.uniform(-0.2, 1), 1) for _ in range(6)]
    rows = [(i, vector(), draw.choice([0, 0, 0, 1, 2]), "x", 1) for i in range(90)]
    rows += [(200 + i, rows[i][1], rows[i][2], None, 2) for i in range(0, 30, 2)]  # ties
    rows += [(7, rows[7][1], 4, "x", 1), (300, None, 1, "", 1), (303, [], 1, "", 1), (306, [1.0, None], 1, "", 1),
             (309, [float("nan")] * 6, 1, "", 1), (312, [float("inf")] * 6, 1, "", 1), (315, vector(), None, "", 1),
             (None, vector(), 1, "", 1), (318, vector()[:3], 1, "", 1), (321, [0.0] * 6, 1, "", 1)]
    found = hn.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows) != []


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


def test_packed_scores_are_exact():
    draw = np.random.default_rng(3)
    for width, largest in [(1, 1), (64, 256), (768, 256), (5, 2**28)]:
        vectors = draw.integers(-largest, largest, (33, width), endpoint=True)
        anchors = draw.integers(-largest, largest, (4, width), endpoint=True)
        assert (hn.PackedBlock(vectors, largest).scores(anchors) == anchors @ vectors.T).all()
    with pytest.raises(ValueError, match="63 bits"):
        hn.PackedBlock(np.full((1, 64), 2**30), 2**30)
