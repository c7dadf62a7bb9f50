"""Typed readers for the Parquet tables a transfer-graph job receives.

Each reader selects its columns explicitly so that Catalyst prunes the
Parquet scan to them; filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WALLET_COLUMNS = ("id", "address")
TRANSFER_COLUMNS = ("src", "dst", "value", "fee", "tx_hash", "asset")
LINE_COLUMNS = ("file", "line_no", "line")
REQUEST_COLUMNS = ("request_id", "src_address", "dst_address")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_wallet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wallet listing: ``id bigint, address string``."""
    return read_table(spark, tables_dir, "wallets", WALLET_COLUMNS)


def read_transfer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transfer, a directed edge ``src -> dst``."""
    return read_table(spark, tables_dir, "transfers", TRANSFER_COLUMNS)


def read_wallet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw wallet export lines: ``file, line_no, line``."""
    return read_table(spark, tables_dir, "wallet_lines", LINE_COLUMNS)


def read_transfer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transfer export lines: ``file, line_no, line``."""
    return read_table(spark, tables_dir, "transfer_lines", LINE_COLUMNS)


def read_route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route lookups typed by users: ``request_id, src_address, dst_address``."""
    return read_table(spark, tables_dir, "route_requests", REQUEST_COLUMNS)
