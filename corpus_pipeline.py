"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txweave.llm import exact_copies, mixing, pieces, simhash, toxicity
from txweave.runtime import scratch_path
from txweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones among them, doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the newest, of each text."""
    return exact_copies.drop_copies(docs, keep="largest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics come closer to even shares."""
    return mixing.sample_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document left, each checked to decode to its text."""
    return pieces.encode_and_verify(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
