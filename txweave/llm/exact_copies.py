"""Exact deduplication by sorting document texts.

Sampled splitters deal the normalised texts out by range, each partition is
sorted externally (spilling to disk), and equal texts then lie next to each
other, where whole texts are compared. Only built-in column functions run.

The range key is the start of the text and a 64-bit hash of all of it: equal
texts always share it, the sample that picks the splitters stays small however
long the texts are, and texts with a common beginning still spread out. A text
with more rows than a fair partition is spread over several sorted runs, whose
totals are merged by SHA-256.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txweave.sources.tables import read_table

PREFIX_CHARS = 24


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty. Texts of single-byte letters take the faster ``lower``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _sorted_copies(docs: DataFrame, text: str, doc_id: str, keep: str) -> DataFrame:
    """``docs`` with ``_hot`` (its SHA-256), ``_keep``, ``_size`` and ``_copy``, by the content sort.

    ``_copy`` numbers the rows of a text in one sorted run, the document to keep first.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    spark = docs.sparkSession
    # At most as many texts as there are partitions can hold more than a fair share of the rows.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fair = max(1, docs.count() // parts)
    hot = (
        docs.select(F.col(doc_id).alias("_id"), F.sha2(ascii_lower(F.col(text)), 256).alias("_hot"))
        .groupBy("_hot").agg(pick("_id").alias("_hot_keep"), F.count(F.lit(1)).alias("_hot_size"))
        .filter(F.col("_hot_size") > fair)
    )
    lowered = ascii_lower(F.col(text))
    keyed = docs.withColumns({"_start": F.substring(lowered, 1, PREFIX_CHARS), "_hash": F.xxhash64(lowered),
                              "_hot": F.sha2(lowered, 256)})
    keyed = keyed.join(F.broadcast(hot), "_hot", "left").withColumn(
        "_run", F.when(F.col("_hot_size").isNull(), 0).otherwise(
            F.pmod(F.xxhash64(doc_id), F.ceil(F.col("_hot_size") / fair))))
    dealt = keyed.repartitionByRange("_start", "_hash", "_run").withColumn("_text", ascii_lower(F.col(text)))
    best_first = F.col(doc_id).asc_nulls_last() if keep == "smallest" else F.col(doc_id).desc_nulls_last()
    ranked = Window.partitionBy("_start", "_hash", "_run", "_text").orderBy(best_first)
    equal = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dealt.withColumns({
        "_keep": F.coalesce("_hot_keep", pick(doc_id).over(equal)),
        "_size": F.coalesce("_hot_size", F.count(F.lit(1)).over(equal)),
        "_copy": F.row_number().over(ranked),
    })


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per document: which document stands for its text, and how many share it.

    Texts are equal when identical after lower-casing A-Z. A null text counts
    as empty. Rows that repeat a ``doc_id`` with the same text are all marked
    kept when that id stays. Other columns are ignored; no rows give no rows.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _sorted_copies(rows, "text", "doc_id", keep).select(
        "doc_id", F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_keep")).alias("kept"), F.col("_hot").alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of every text, all columns as they were; of rows that repeat an id, one stays."""
    # Numbered names, so that no column of the documents is taken for one of the sort's own.
    named = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    marked = _sorted_copies(docs.toDF(*named.values()), named[text], named[doc_id], keep)
    return marked.filter(F.col(named[doc_id]).eqNullSafe(F.col("_keep")) & (F.col("_copy") == 1)).select(
        *named.values()).toDF(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents; the newest (largest) id of equal texts stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")
