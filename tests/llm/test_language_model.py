import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from txweave.llm import language_model as lm


def test_scores_of_small_rows(spark):
    texts = ["The cat sat", "the CAT ran\x0bfar", None, "", "unseen words here", "the cat sat", "the " * 6_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r["doc_id"]: r for r in lm.train_and_score(df, F.col("doc_id") == 4).collect()}
    tokens = [(t or "").encode().lower().split() + [lm.END] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i != 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9) and found[i]["train_tokens"] == n
        assert found[i]["score"] < 0 and math.isfinite(found[i]["score"])
    assert found[0]["score"] == found[5]["score"]
    assert lm.train_and_score(df.limit(0), F.lit(False)).count() == 0


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(1).normal(size=(lm.BUCKETS, lm.CLASSES)).astype(np.float32)
    features = np.random.default_rng(2).integers(1, lm.BUCKETS, (4, 9))
    assert np.allclose(np.exp(lm.class_logs(weights, features)).sum(axis=1), 1, atol=1e-5)


def test_probabilities_of_both_steps_to_a_class_sum_to_one():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=lm.BUCKETS * (lm.GROUPS + lm.CLASSES)).astype(np.float32)
    features = np.repeat(rng.integers(0, lm.BUCKETS, (5, 1)), lm.CLASSES, axis=1)
    every = np.arange(lm.CLASSES)
    assert np.isclose(np.exp(lm.chosen_logs(weights, features, every)).sum(), 1, atol=1e-5)
    before = lm.chosen_logs(weights, features, every)[77]
    lm.learn(weights, np.zeros(lm.BUCKETS * (1 + lm.GROUPS), np.float32), features[:, :1], np.array([77]))
    assert lm.chosen_logs(weights, features, every)[77] > before


def test_slopes_are_summed_by_row_of_weights():
    rng = np.random.default_rng(3)
    slope = rng.normal(size=(300, lm.CLASSES)).astype(np.float32)
    features = np.minimum(rng.geometric(0.05, (4, 300)), lm.BUCKETS - 1)
    expected = np.zeros((lm.BUCKETS, lm.CLASSES))
    np.add.at(expected, features.ravel(), np.tile(slope, (4, 1)))
    rows, total = lm.row_sums(slope, features)
    assert sorted(rows.tolist()) == np.unique(features).tolist()
    assert np.allclose(total, expected[rows], atol=1e-4)


def test_model_beats_counts_on_texts_it_has_not_seen(spark, data_dir):
    scored = lm.document_log_probabilities(spark, data_dir + "/sf0.01").filter("held_out")
    base, model = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert model > base
