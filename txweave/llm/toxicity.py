"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and their character 4- and 5-grams, so inflected and compound
forms of an insult share terms with forms seen in training. Beside one weight a
term, the machine learns a short factor vector; the products of two terms'
factors weigh their pair, which catches an insult next to a group's name where
neither says much alone.

The machine is fitted on a bounded sample of labelled documents and then scores
every whole text in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, texts
from txweave.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
GRAMS = (4, 5)
# Documents of each label that the machine is fitted on at most.
SAMPLE_PER_LABEL = 2_500
# Terms kept at most, and how far from chance (chi-square) their use must be between the labels.
TERMS = 2_048
LEAST_CHI_SQUARE = 30.0
FACTORS = 4
# A worker forgets the terms of words it has seen beyond this number.
REMEMBERED_WORDS = 200_000
LONG_WORD = 64


def word_terms(word: str) -> set[int]:
    """The 32-bit hashes of a lower-cased word and its character n-grams."""
    marked = f"<{word}>"
    grams = {marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)}
    return {crc32(g.encode()) for g in grams | {marked}}


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` holds the known hashes in rising order, one row of ``weights`` and ``factors`` each."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """``present``: documents by terms, 1 where the document has the term."""
        sums = present @ self.factors
        pairs = (sums**2 - present @ self.factors**2).sum(axis=1) / 2
        return self.bias + present @ self.weights + pairs


class KnownTerms(dict):
    """Word to the model rows of its terms, worked out once a word."""

    def __init__(self, terms: np.ndarray):
        super().__init__()
        self.row = {int(t): i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        rows = tuple(self.row[t] for t in word_terms(word) if t in self.row)
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = rows
        return rows


def _present(batch: list[str], known: KnownTerms) -> np.ndarray:
    present = np.zeros((len(batch), len(known.row)), np.float32)
    for i, text in enumerate(batch):
        rows = set().union(*map(known.__getitem__, set(WORD.findall(text.lower()))))
        present[i, list(rows)] = 1
    return present


def fit_terms(features: list[np.ndarray], toxic: np.ndarray, class_weight: tuple[float, float],
              rounds: int = 250, seed: int = 7) -> FactorizationMachine:
    """Fit on the distinct term hashes of each document by full-batch Adam steps.

    ``class_weight`` undoes the sampling of clean and toxic documents. Without
    documents of both labels the machine has no terms and gives the share of
    toxic ones, or zero without any.
    """
    weight = np.where(toxic == 1, class_weight[1], class_weight[0]).astype(np.float32)
    share = float((weight * toxic).sum() / max(weight.sum(), 1e-9))
    bias = float(np.log((share + 1e-4) / (1 - share + 1e-4)))
    none = FactorizationMachine(bias, np.empty(0, np.uint32), np.empty(0, np.float32), np.empty((0, FACTORS), np.float32))
    if not 0 < toxic.sum() < len(toxic):
        return none
    terms, used = np.unique(np.concatenate(features), return_counts=True)
    in_bad, times = np.unique(np.concatenate([f for f, y in zip(features, toxic) if y == 1]), return_counts=True)
    bad = np.zeros(len(terms), np.int64)
    bad[np.searchsorted(terms, in_bad)] = times
    n, n_bad = len(toxic), toxic.sum()
    gap = bad / n_bad - (used - bad) / (n - n_bad)
    rate = np.minimum(used / n, 1 - 1 / (2 * n))
    chi = gap**2 / (rate * (1 - rate) * (1 / n_bad + 1 / (n - n_bad)))
    best = np.sort(np.argsort(-chi, kind="stable")[:TERMS])
    best = best[chi[best] >= min(LEAST_CHI_SQUARE, n / 4)]
    if not len(best):
        return none
    terms = terms[best]
    x = np.zeros((n, len(best)), np.float32)
    for i, own in enumerate(features):
        x[i] = np.isin(terms, own)

    rng = np.random.default_rng(seed)
    model = [np.float32(bias), np.zeros(len(best), np.float32), rng.normal(0, 0.01, (len(best), FACTORS)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    scaled = weight / weight.sum()
    for t in range(1, rounds + 1):
        machine = FactorizationMachine(float(model[0]), terms, model[1], model[2])
        error = scaled * (1 / (1 + np.exp(-np.clip(machine.logits(x), -30, 30))) - toxic)
        sums = x @ model[2]
        slopes = (error.sum(), x.T @ error + 1e-5 * model[1],
                  x.T @ (error[:, None] * sums) - model[2] * (x.T @ error)[:, None] + 1e-5 * model[2])
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            step = first[i] / (1 - 0.9**t) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
            model[i] = (model[i] - 0.03 * step).astype(np.float32)
    return FactorizationMachine(float(model[0]), terms, model[1], model[2])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
        label: str = "toxic") -> FactorizationMachine:
    """Fit on at most ``SAMPLE_PER_LABEL`` documents of each label, picked by a hash of the id.

    Rows whose label is not 0 or 1 and labels without a document are left out.
    """
    marked = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_toxic")).filter("_toxic in (0, 1)")
    counts = {r[0]: r[1] for r in marked.groupBy("_toxic").count().collect()}
    order = F.xxhash64("_id")
    clean, bad = (marked.filter(F.col("_toxic") == y).orderBy(order, "_id").limit(SAMPLE_PER_LABEL) for y in (0, 1))

    def terms(batches):
        for batch in small_batches(batches):
            found = [set().union(*map(word_terms, set(WORD.findall(t.lower())))) for t in texts(batch.column("text"))]
            packed = pa.array([np.fromiter(f, np.uint32, len(f)).tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), packed], ["toxic", "terms"])

    # The sample is bounded by a parameter, so it is broadcast and the texts stay where they are.
    sampled = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(clean.unionByName(bad)), "_id").select("_toxic", "text").withColumnRenamed("_toxic", "toxic")
    rows = sampled.mapInArrow(terms, "toxic int, terms binary").collect()
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    weight = tuple(counts.get(y, 0) / max(1, (toxic == y).sum()) for y in (0, 1))
    return fit_terms([np.frombuffer(r["terms"], np.uint32) for r in rows], toxic, weight)


def _scores(batches, machine: FactorizationMachine, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    known = KnownTerms(machine.terms)
    for batch in small_batches(batches):
        logits = machine.logits(_present(texts(batch.column(text)), known)).astype(np.float64)
        yield batch, 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def score(docs: DataFrame, machine: FactorizationMachine, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, score`` of every row; 0 to 1, higher is likelier toxic.

    Null, empty and wordless texts get the score of a text without known terms.
    Other columns are ignored; repeated rows get equal scores.
    """

    def run(batches):
        for batch, scores in _scores(batches, machine, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns as they were."""

    def run(batches):
        for batch, scores in _scores(batches, machine, text):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is set aside to measure accuracy: crc32(doc_id) mod 5 = 0."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the four fifths of the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    machine = fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return score(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
