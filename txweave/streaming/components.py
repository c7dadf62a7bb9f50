"""Connected components kept current as transfer files arrive.

A wallet is stored once, with the name of the component that it first joined.
When a file links components that have different names, only these names are
stored as merged; no member is written again. A file is therefore read along
with the stored names of its own wallets, never with earlier files. Files that
wait together are applied together. Readers follow the merged names, which are far fewer than the wallets.

A name is the smallest id that was linked to the wallet at the time. The smallest
wallet of a component always keeps its own id as name, so the smallest of all
merged names is the component's smallest id, whatever the order of the files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txweave.operators.joins import JoinPolicy, lookup_join
from txweave.operators.stars import star_components
from txweave.sources import export_lines
from txweave.streaming.ingest import landed_lines
from txweave.streaming.upserts import applied_rows, mark_applied


def apply_transfer_file(batch: DataFrame, batch_id: int, table_dir: str, policy: JoinPolicy = JoinPolicy()) -> None:
    """Add the wallets and links of one or more whole files. A batch applied again replaces what it wrote before."""
    spark = batch.sparkSession
    lines = export_lines.classify_transfer_lines(export_lines.normalize_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = lines.filter("reason IS NULL").select("src", "dst").distinct()
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    if batch_id:
        stored = spark.read.parquet(f"{table_dir}/members").filter(F.col("batch_id") < F.lit(batch_id))
        known = stored.join(ends, "id", "left_semi").select("id", "name").checkpoint()
    else:
        known = spark.createDataFrame([], "id bigint, name bigint")
    linked = star_components(pairs.unionByName(known.select(F.col("id").alias("src"), F.col("name").alias("dst"))),
                             "src", "dst", policy).checkpoint()
    names = known.select(F.col("name").alias("node")).distinct()
    parts = {
        "members": linked.join(known.select(F.col("id").alias("node")).unionByName(names), "node", "left_anti").select(
            F.col("node").alias("id"), F.col("component").alias("name")),
        "merged": linked.join(names, "node", "left_semi").filter("node <> component").select(
            F.col("node").alias("name"), F.col("component").alias("merged_into")),
        "malformed": lines.filter("reason IS NOT NULL").select("file", "line_no", "line", "reason"),
    }
    for part, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{table_dir}/{part}/batch_id={batch_id}")
    mark_applied(lines.select("file").distinct(), table_dir, batch_id)
    lines.unpersist()


def read_components(spark: SparkSession, table_dir: str, policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """``id, component, size`` of every wallet in the applied files; component is its smallest id."""
    final = star_components(applied_rows(spark, table_dir, "merged"), "name", "merged_into", policy).checkpoint()
    members = lookup_join(applied_rows(spark, table_dir, "members"), final, "name", "node", small_rows=final.count(),
                          policy=policy).select("id", F.coalesce("component", "name").alias("component")).checkpoint()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("component", "_component").checkpoint()
    return lookup_join(members, sizes, "component", "_component", "inner", small_rows=sizes.count(), policy=policy)


def start_components(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep components current as transfer files land; read them with ``read_components``."""
    writer = landed_lines(spark, landing_dir).writeStream.foreachBatch(
        lambda batch, batch_id: apply_transfer_file(batch, batch_id, table_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
