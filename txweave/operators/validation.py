"""Data-quality reports over the wallet listing, the transfers and the raw lines.

They describe problems without changing the graph: graph jobs keep every
transfer row and collapse repeated wallet rows to one vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.operators.graph import TransactionGraph

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col):
    """Fold ASCII letters to lower case and leave every other character alone."""
    return F.translate(col, _UPPER, _LOWER)


def duplicate_wallet_ids(wallets: DataFrame) -> DataFrame:
    """Ids listed on two or more rows, with whether their addresses conflict."""
    return (
        wallets.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("address").alias("addresses"),
            F.min("address").alias("kept_address"),
        )
        .filter(F.col("row_count") >= 2)
        .select("id", "row_count", "addresses", "kept_address", (F.col("addresses") >= 2).alias("conflict"))
    )


def duplicate_addresses(wallets: DataFrame) -> DataFrame:
    """Addresses held by several ids, verbatim or differing only in letter case."""
    rows = (
        wallets.filter(F.col("address").isNotNull())
        .select(ascii_lower(F.col("address")).alias("address_key"), "address", "id")
        .distinct()
    )
    per_spelling = (
        rows.groupBy("address_key", "address")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("address_key")
        .agg(F.max("n").alias("exact_ids"))
    )
    per_key = (
        rows.select("address_key", "id")
        .distinct()
        .groupBy("address_key")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("lowest_id"))
        .filter(F.col("ids") >= 2)
    )
    return per_key.join(per_spelling, "address_key").select("address_key", "ids", "exact_ids", "lowest_id")


def missing_wallets(graph: TransactionGraph, wallets: DataFrame) -> DataFrame:
    """Transfer endpoints that no wallet row lists, with their use counts."""
    listed = wallets.select("id").distinct()
    return (
        graph.endpoint_counts()
        .join(listed, "id", "left_anti")
        .select("id", F.col("out_edges").alias("sent"), F.col("in_edges").alias("received"))
    )


def duplicate_tx_hashes(transfers: DataFrame) -> DataFrame:
    """Hashes on several rows, split into verbatim repeats and distinct transfers."""
    distinct_rows = transfers.groupBy("src", "dst", "value", "fee", "tx_hash", "asset").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        distinct_rows.groupBy("tx_hash")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") >= 2)
        .select(
            "tx_hash",
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("verbatim_repeats"),
        )
    )


def parallel_edges(transfers: DataFrame) -> DataFrame:
    """Ordered pairs (src != dst) joined by two or more transfers."""
    return (
        transfers.filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.min("fee").alias("min_fee"),
            F.sum("value").alias("total_value"),
            F.sum("fee").alias("total_fee"),
        )
        .filter(F.col("transfers") >= 2)
    )


def repeated_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned line texts that occur on two or more rows of one source table.

    ``cleaned`` holds ``source, file, line_no, line`` with whitespace already
    normalised; blank lines are ignored.
    """
    return (
        cleaned.filter(F.length("line") > 0)
        .groupBy("source", "line")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file").alias("files"),
            F.min(F.struct("file", "line_no")).alias("first"),
        )
        .filter(F.col("occurrences") >= 2)
        .select(
            "source",
            "line",
            "occurrences",
            "files",
            F.col("first.file").alias("first_file"),
            F.col("first.line_no").alias("first_line_no"),
        )
    )


DUPLICATE_WALLET_IDS_SQL = """
SELECT id, count(*) AS row_count, count(DISTINCT address) AS addresses,
       min(address) AS kept_address, count(DISTINCT address) >= 2 AS conflict
FROM wallets GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_ADDRESSES_SQL = """
WITH r AS (SELECT DISTINCT translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS address_key, address, id FROM wallets WHERE address IS NOT NULL),
s AS (SELECT address_key, address, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT address_key, count(DISTINCT id) AS ids, min(id) AS lowest_id FROM r GROUP BY address_key)
SELECT k.address_key, k.ids, max(s.n) AS exact_ids, k.lowest_id
FROM k JOIN s USING (address_key) WHERE k.ids >= 2 GROUP BY k.address_key, k.ids, k.lowest_id
"""

MISSING_WALLETS_SQL = """
WITH e AS (SELECT src AS id, 1 AS o, 0 AS i FROM transfers UNION ALL SELECT dst, 0, 1 FROM transfers)
SELECT id, sum(o)::BIGINT AS sent, sum(i)::BIGINT AS received FROM e
WHERE id NOT IN (SELECT id FROM wallets) GROUP BY id
"""

DUPLICATE_TX_HASHES_SQL = """
WITH d AS (SELECT src, dst, value, fee, tx_hash, asset, count(*) AS n FROM transfers GROUP BY ALL)
SELECT tx_hash, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS verbatim_repeats
FROM d GROUP BY tx_hash HAVING sum(n) >= 2
"""

PARALLEL_EDGES_SQL = """
SELECT src, dst, count(*) AS transfers, min(fee) AS min_fee, sum(value) AS total_value, sum(fee) AS total_fee
FROM transfers WHERE src <> dst GROUP BY src, dst HAVING count(*) >= 2
"""
