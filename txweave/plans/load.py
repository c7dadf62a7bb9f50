"""The load step from raw export lines to a written graph.

Cleans both line tables, writes the cleaned text (one file per input file, in
line order), parses them, sets malformed lines aside with their reasons, and
writes the edge table and the vertex table with degrees as Parquet.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.operators.graph import build_graph
from txweave.sources import export_lines


def write_cleaned_text(cleaned: DataFrame, path: str, overwrite: bool = False) -> None:
    """One text file per input file, lines in ``line_no`` order.

    Repartitioning by ``(source, file)`` puts every line of a file in one task,
    and sorting inside the partition keeps the file's line order; the output
    folders are ``source=<table>/file=<name>``.
    """
    (
        cleaned.repartition("source", "file")
        .sortWithinPartitions("source", "file", "line_no")
        .select("source", "file", F.col("line").alias("value"))
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy("source", "file")
        .text(path)
    )


def vertices_with_degrees(wallets: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, address, listed, out_degree, in_degree`` from parsed wallets and edges."""
    listed = wallets.select("id", "address", F.lit(True).alias("listed"), F.lit(0).alias("o"), F.lit(0).alias("i"))
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select(
        F.col("e.id").alias("id"),
        F.lit(None).cast("string").alias("address"),
        F.lit(False).alias("listed"),
        F.col("e.o").alias("o"),
        F.col("e.i").alias("i"),
    )
    return listed.unionByName(ends).groupBy("id").agg(
        F.min("address").alias("address"),
        F.max("listed").alias("listed"),
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    )


def load_graph_from_lines(spark: SparkSession, wallet_lines: DataFrame, transfer_lines: DataFrame,
                          out_dir: str) -> DataFrame:
    """Run the load step into ``out_dir`` and return the written vertex table.

    Writes ``cleaned/`` (text), ``malformed/``, ``edges/`` and ``vertices/``
    (Parquet). Every line is cleaned as whitespace normalisation describes,
    then parsed; malformed lines are kept aside, not dropped silently.
    """
    cleaned = export_lines.normalize_export_tables(wallet_lines, transfer_lines).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    write_cleaned_text(cleaned, f"{out_dir}/cleaned")
    wallet_rows = export_lines.classify_wallet_lines(cleaned.filter(F.col("source") == "wallet_lines"))
    transfer_rows = export_lines.classify_transfer_lines(cleaned.filter(F.col("source") == "transfer_lines"))
    wallet_rows = wallet_rows.persist(StorageLevel.MEMORY_AND_DISK)
    transfer_rows = transfer_rows.persist(StorageLevel.MEMORY_AND_DISK)
    malformed = wallet_rows.filter(F.col("reason").isNotNull()).select(
        F.lit("wallet_lines").alias("source"), "file", "line_no", "line", "reason"
    ).unionByName(
        transfer_rows.filter(F.col("reason").isNotNull()).select(
            F.lit("transfer_lines").alias("source"), "file", "line_no", "line", "reason"
        )
    )
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/malformed")
    edges = transfer_rows.filter(F.col("reason").isNull()).select("file", "line_no", *export_lines.TRANSFER_FIELDS)
    edges.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    written_edges = spark.read.parquet(f"{out_dir}/edges")
    wallets = wallet_rows.filter(F.col("reason").isNull()).select("id", "address")
    vertices_with_degrees(wallets, written_edges).write.mode("errorifexists").parquet(f"{out_dir}/vertices")
    for df in (cleaned, wallet_rows, transfer_rows):
        df.unpersist()
    return spark.read.parquet(f"{out_dir}/vertices").select("id", "address", "listed", "out_degree", "in_degree")


def load_text_exports(spark: SparkSession, wallet_paths: str | list[str], transfer_paths: str | list[str],
                      rejects_path: str, strict: bool = False) -> DataFrame:
    """Edges with both addresses, straight from plain text exports, each traced to its file and line.

    Malformed lines of both kinds are written to ``rejects_path`` with their
    reasons. With ``strict``, a malformed transfer line fails the run instead.
    """
    wallet_lines = export_lines.normalize_lines(export_lines.read_export_files(spark, wallet_paths))
    transfer_lines = export_lines.normalize_lines(export_lines.read_export_files(spark, transfer_paths))
    edges = export_lines.parse_transfer_lines(transfer_lines, strict)
    export_lines.malformed_wallet_lines(wallet_lines).unionByName(
        export_lines.malformed_transfer_lines(transfer_lines)).write.parquet(rejects_path)
    graph = build_graph(export_lines.parse_wallet_lines(wallet_lines), edges)
    for end in ("src", "dst"):
        edges = graph.with_address(edges, end, f"{end}_address", repeated=True)
    return edges.select("file", "line_no", "src", "dst", "src_address", "dst_address", "value", "fee", "tx_hash", "asset")
