"""Streaming ingestion of arriving export files, exactly once across restarts.

Export files land in a folder as Parquet files of ``file, line_no, line``
rows (one landed file per export file). A Structured Streaming query reads
the folder in micro-batches of whole export files: all that wait, up to
``FILES_PER_BATCH``, so a backlog of small files doesn't cost a batch each.
Lines are cleaned and parsed with the batch functions.

Exactly-once comes from two pieces: the query's checkpoint records which
files every batch id consumed, so a restart replays an unfinished batch with
the same files; and every write inside ``foreachBatch`` goes to a folder
named by the batch id with overwrite semantics, so a replayed batch replaces
its own partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txweave.sources import export_lines

LANDING_SCHEMA = "file string, line_no bigint, line string"
FILES_PER_BATCH = 1_000


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of landed export lines, at most ``files_per_batch`` whole files per batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def write_transfer_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Clean, parse and write one micro-batch of transfer lines (idempotent per batch id)."""
    classified = export_lines.classify_transfer_lines(export_lines.normalize_lines(batch)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    good = classified.filter(F.col("reason").isNull()).select("file", "line_no", *export_lines.TRANSFER_FIELDS)
    bad = classified.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    good.write.mode("overwrite").parquet(_batch_path(f"{table_dir}/edges", batch_id))
    bad.write.mode("overwrite").parquet(_batch_path(f"{table_dir}/malformed", batch_id))
    classified.unpersist()


def start_transfer_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once the folder is drained."""
    writer = (
        landed_lines(spark, landing_dir)
        .writeStream.foreachBatch(lambda df, batch_id: write_transfer_batch(df, batch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The edge table written so far: ``file, line_no`` and the six edge fields."""
    return spark.read.parquet(f"{table_dir}/edges").select("file", "line_no", *export_lines.TRANSFER_FIELDS)


def read_ingest_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Malformed lines set aside so far, with their reasons."""
    return spark.read.parquet(f"{table_dir}/malformed").select("file", "line_no", "line", "reason")
