"""A Merkle manifest of a dataset: one root that vouches for every document.

Each source has a tree over its documents in rising order of id, and the roots
of the sources form one more tree. A document's proof is what stands beside its
path to the root; with it a single row can be checked against the root alone.

Positions come from a range sort, so no source has to fit one task. Aligned
blocks of nodes keep each level of their part of the tree as one string of
concatenated hex digests: fixed-width substrings hash the parents, and what
flanks a node within its run is its part of the proof. The tops of the blocks
are the nodes of the next, much smaller, tier, until one is left. Only built-in
column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txweave.runtime import ensure_checkpoint_dir

ARITY = 3
# Levels of the tree inside one block.
BLOCK_LEVELS = 5
DIGEST = 64
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each written as UTF-8 byte count, colon and value, or as a dash if null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _numbered(rows: DataFrame, group: str | None, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in ``order`` within their group, from zero, and the ``size`` of the group."""
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [group] if group else []
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()
    # One row for each group in each sorted partition: its rows are neighbours there.
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    named = [F.col(group).alias("_group")] if group else []
    runs = placed.groupBy("_part", *named).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy(*["_group"] * len(keys))
    runs = runs.withColumns({
        "_start": F.coalesce(F.sum("_n").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "size": F.sum("_n").over(same)}).withColumnRenamed("_part", "_run_part")
    matches = F.col("_part") == F.col("_run_part")
    if group:
        matches = matches & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(runs, matches).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_start")).alias("position"), "size")


def _slice(level: Column, first: Column, digests: Column | int) -> Column:
    """Digests of a level, a binary string, counted from zero."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), F.lit(digests * DIGEST).cast("int") if isinstance(
        digests, int) else (digests * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    """The next level up: the digests of every run of nodes, the last run as short as it is."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (ARITY * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_slice(level, i * ARITY, ARITY), 256)), "").cast("binary")


def _beside(levels: Column, position: Column) -> Column:
    """What stands before and after the path of a node at each level of its block."""

    def at(level, i):
        node = F.floor(position / F.pow(F.lit(ARITY), i)).cast("int")
        first = node - node % ARITY
        return F.struct(_slice(level, first, node - first).cast("string").alias("before"),
                        _slice(level, node + 1, first + ARITY - 1 - node).cast("string").alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), at)


def _tier(nodes: DataFrame, extra: list[str], finish) -> DataFrame:
    """``tree, position, path`` and what ``finish`` adds for every node, and its ``extra`` columns.

    ``nodes`` has ``tree, position, size, node``. ``finish`` gets the roots of
    all trees as such rows and returns ``tree, path`` and more columns.
    """
    width = ARITY ** BLOCK_LEVELS
    members = F.sort_array(F.collect_list(F.struct("position", "node", *extra)))
    # A tree that fits one block ends at its root; in larger ones every block rises by all its levels.
    height = F.when(F.col("size") > width, BLOCK_LEVELS).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS)), F.lit(0),
                    lambda h, i: F.when(F.pow(F.lit(ARITY), i) < F.col("size"), i + 1).otherwise(h).cast("int")))
    blocks = (
        nodes.groupBy("tree", F.floor(F.col("position") / width).alias("block"), "size").agg(members.alias("members"))
        .withColumn("levels", F.aggregate(
            F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), height),
            F.array(F.array_join(F.col("members.node"), "").cast("binary")),
            lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
    ).checkpoint()
    tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"),
                         F.element_at("levels", -1).cast("string").alias("node"))
    if tops.filter("size > 1").isEmpty():
        above = finish(tops).withColumn("position", F.lit(0).cast("bigint"))
    else:
        above = _tier(tops, [], finish)
    more = [c for c in above.columns if c not in ("tree", "position", "path")]
    above = above.withColumnsRenamed({"tree": "_tree", "position": "_block", "path": "_above"})
    placed = F.transform("members", lambda m: F.struct(
        m["position"].alias("position"), *[m[c].alias(c) for c in extra],
        F.concat(_beside(F.col("levels"), m["position"] % width), F.col("_above")).alias("path")))
    joined = blocks.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")))
    return joined.select("tree", *more, F.explode(placed).alias("m")).select("tree", "m.*", *more)


def fold(path: Column, digest: Column) -> Column:
    """The root that a node's digest and what stands beside its path lead to."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def build_manifest(leaves: DataFrame, doc_id: str = "doc_id", source: str = "source", leaf: str = "leaf",
                   received: str = "received") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``leaves``.

    ``leaf`` is the digest of the document as published and ``received`` that of
    the copy to check (see ``leaf_digest``). ``subroot`` is the root of the
    source's tree and ``root`` that of all. The received digest is folded with
    the published proof; ``verified`` says whether it leads to the root.

    Nodes are hashed in runs of three, the last run as short as it is, while a
    level has several. Documents of a null source form a tree of their own,
    which comes first. A null id comes before all others; rows that repeat an id
    are leaves of their own, in order of their digests. A null ``received`` is
    a lost document and not verified. Other columns are ignored; no rows give no rows.
    """
    rows = leaves.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(leaf).alias("node"),
                         F.col(received).alias("received"))
    placed = _numbered(rows, "source", ["doc_id", "node", "received"])
    sources = _numbered(placed.select("source").distinct(), None, ["source"]).select(
        F.col("source").alias("_source"), F.col("position").alias("tree"), F.col("size").alias("sources")).checkpoint()
    nodes = placed.join(sources.drop("sources"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "position", "size", "node", "doc_id", "received")
    count = sources.count()

    def whole_root(top: DataFrame) -> DataFrame:
        return top.select("tree", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"))

    def source_roots(tops: DataFrame) -> DataFrame:
        roots = tops.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"),
                            F.lit(count).cast("bigint").alias("size"), "node", F.col("node").alias("subroot"))
        return _tier(roots, ["subroot"], whole_root).drop("tree").withColumnRenamed("position", "tree")

    proved = _tier(nodes.withColumn("leaf", F.col("node")), ["doc_id", "leaf", "received"], source_roots)
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                         fold(F.col("path"), F.col("received")).alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
