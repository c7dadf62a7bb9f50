"""Keyed tables kept current as export files arrive.

Three tables are kept this way: totals per sender, the merged wallet listing, and
the transfers without repeated deliveries. Each micro-batch holds whole export
files. They are parsed, reduced to one row per file and key and written once, under
the batch id; rows of earlier files are neither read nor written again. Readers reduce
the rows of all files by key with the same function, so a key has one row whatever
the order of the files.

A batch replayed after a stop overwrites its own folder, and the query's
checkpoint knows which files each batch holds, so no file is skipped or applied
twice. The names of applied files are written last; readers leave out batches
that have none yet. Malformed lines are set aside with their reasons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txweave.sources import export_lines
from txweave.streaming.ingest import landed_lines

FIELDS = export_lines.TRANSFER_FIELDS


def merge_sender_totals(rows: DataFrame, *by: str) -> DataFrame:
    """``id, transfers, spent, fee_paid``, summed by id, and apart for each value of the columns ``by``."""
    return rows.groupBy(*by, "id").agg(*[F.sum(c).alias(c) for c in ("transfers", "spent", "fee_paid")])


def merge_wallets(rows: DataFrame, *by: str) -> DataFrame:
    """``id, address, lines, first_file``: the smallest address and file name of each id, and its number of lines."""
    return rows.groupBy(*by, "id").agg(
        F.min("address").alias("address"), F.sum("lines").alias("lines"), F.min("first_file").alias("first_file"))


def merge_transfers(rows: DataFrame, *by: str) -> DataFrame:
    """Each transfer once, with the place of its first delivery and the number of ``deliveries``.

    Transfers are the same when all six fields are; a missing asset equals a missing one only.
    """
    return rows.groupBy(*by, *FIELDS).agg(
        F.min(F.struct("file", "line_no")).alias("first"), F.sum("deliveries").alias("deliveries")
    ).select("first.file", "first.line_no", *FIELDS, "deliveries")


def _sender_rows(good: DataFrame) -> DataFrame:
    return good.select(
        "file", F.col("src").alias("id"), F.lit(1).cast("bigint").alias("transfers"), F.col("value").alias("spent"),
        F.col("fee").alias("fee_paid"))


def _wallet_rows(good: DataFrame) -> DataFrame:
    return good.select("file", "id", "address", F.lit(1).cast("bigint").alias("lines"), F.col("file").alias("first_file"))


def _transfer_rows(good: DataFrame) -> DataFrame:
    return good.select("file", "line_no", *FIELDS, F.lit(1).cast("bigint").alias("deliveries"))


def mark_applied(files: DataFrame, table_dir: str, batch_id: int) -> None:
    """Record the files (``file``) of a batch whose rows are all written; only then do readers see them."""
    files.select("file").write.mode("overwrite").parquet(f"{table_dir}/applied/batch_id={batch_id}")


def _mark_applied(lines: DataFrame, table_dir: str, batch_id: int) -> None:
    mark_applied(lines.select("file").distinct(), table_dir, batch_id)


def _apply_files(batch: DataFrame, batch_id: int, table_dir: str, classify: Callable, rows: Callable, merge: Callable) -> None:
    lines = classify(export_lines.normalize_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    merge(rows(lines.filter("reason IS NULL")), "file").write.mode("overwrite").parquet(f"{table_dir}/rows/batch_id={batch_id}")
    lines.filter("reason IS NOT NULL").select("file", "line_no", "line", "reason").write.mode("overwrite").parquet(
        f"{table_dir}/malformed/batch_id={batch_id}")
    _mark_applied(lines, table_dir, batch_id)
    lines.unpersist()


def applied_rows(spark: SparkSession, table_dir: str, part: str = "rows") -> DataFrame:
    last = spark.read.parquet(f"{table_dir}/applied").agg(F.max("batch_id")).first()[0]
    # Batches are applied in order, so all up to the last one with file names are whole.
    return spark.read.parquet(f"{table_dir}/{part}").filter(F.col("batch_id") <= F.lit(last)).drop("batch_id")


def read_sender_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return merge_sender_totals(applied_rows(spark, table_dir))


def read_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    return merge_wallets(applied_rows(spark, table_dir))


def read_transfers(spark: SparkSession, table_dir: str) -> DataFrame:
    return merge_transfers(applied_rows(spark, table_dir))


def read_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Malformed lines of the applied files, as ``file, line_no, line, reason``."""
    return applied_rows(spark, table_dir, "malformed")


def _start(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool,
           classify: Callable, rows: Callable, merge: Callable) -> StreamingQuery:
    writer = landed_lines(spark, landing_dir).writeStream.foreachBatch(
        lambda batch, batch_id: _apply_files(batch, batch_id, table_dir, classify, rows, merge)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_sender_totals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep totals per sender current as transfer files land; read them with ``read_sender_totals``."""
    return _start(spark, landing_dir, table_dir, checkpoint_dir, available_now,
                  export_lines.classify_transfer_lines, _sender_rows, merge_sender_totals)


def start_wallet_merge(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep one address per wallet current as wallet files land; read them with ``read_wallets``."""
    return _start(spark, landing_dir, table_dir, checkpoint_dir, available_now,
                  export_lines.classify_wallet_lines, _wallet_rows, merge_wallets)


def start_transfer_merge(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each transfer once, however often it is delivered; read them with ``read_transfers``."""
    return _start(spark, landing_dir, table_dir, checkpoint_dir, available_now,
                  export_lines.classify_transfer_lines, _transfer_rows, merge_transfers)
