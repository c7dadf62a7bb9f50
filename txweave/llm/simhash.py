"""Near-duplicate documents by SimHash fingerprints joined on shared blocks.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles. Fingerprints that differ in few bits are found by the
pigeonhole principle: split into more blocks than bits may differ, close pairs
agree on all bits of some blocks. Fingerprints are grouped on every such choice
of blocks and compared inside their group by Hamming distance.

Copies collapse to one row per fingerprint first. A group yields the links of a
spanning forest instead of all its close pairs, so a large family of near
copies gives as many links as it has members; components stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, text_bytes, whole_runs
from txweave.operators.joins import JoinPolicy, lookup_join
from txweave.operators.stars import star_components
from txweave.sources.tables import read_table

SEED = 42
# More blocks, and so longer keys, are taken until a group is expected to hold no more than this.
GROUP_ROWS = 4_096
# A group beyond this size is compared in pieces, each piece with each other one.
PIECE_ROWS = 50_000
_ONES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first.

    Every eighth bit is added in a byte of its own, 255 hashes at a time.
    """
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 65_280):
        part = hashes[start:start + 65_280]
        lanes = (part[:, None] >> np.arange(8, dtype=np.uint64)) & _ONES
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    return counts.T.ravel()


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, A-Z lowered, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    return int(np.packbits(2 * bit_counts(hashes) > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint bigint`` (the 64 bits as a signed number) of every row."""

    def run(batches):
        for batch in small_batches(batches):
            values = [fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def shared_block_masks(distance: int, rows: int) -> list[int]:
    """Masks of block choices, one of which any two fingerprints within ``distance`` agree on."""
    for blocks in range(distance + 1, 65):
        cuts = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
        masks = [sum(choice) for choice in combinations(parts, blocks - distance)]
        if rows <= GROUP_ROWS << min(m.bit_count() for m in masks) or len(masks) > 100:
            break
    return masks


def close_forest(bits: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``position, near positions`` that connect what chains of close fingerprints connect.

    A fingerprint leaves the rest as soon as it is reached, so a dense family
    is compared in little more than one pass.
    """
    rest = np.arange(len(bits))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield at, found
                reached.extend(found)


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: nodes whose fingerprints are close, enough of them to connect every group."""
    masks = [m - (1 << 64) if m >> 63 else m for m in shared_block_masks(distance, prints.count())]
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("k")).select("node", "fingerprint", "k.*")
    large = keyed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PIECE_ROWS)
    pieces = F.coalesce(F.ceil(F.col("n") / PIECE_ROWS), F.lit(1)).cast("int")
    pieced = keyed.join(large, ["choice", "shared"], "left").withColumn("pieces", pieces).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), "pieces").cast("int"))
    paired = pieced.select("node", "fingerprint", "choice", "shared", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda other: F.struct(F.least("own", other).alias("p"), F.greatest("own", other).alias("q")))).alias("pair"))
    keys = ["choice", "shared", "p", "q"]
    dealt = paired.select("node", "fingerprint", "choice", "shared", "pair.*").repartition(*keys).sortWithinPartitions(*keys)

    def run(batches):
        for table in whole_runs(batches, keys):
            # Counting bits needs the unsigned number; for a signed one it counts those of its absolute value.
            node, bits = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            group = np.stack([table[c].to_numpy().astype(np.int64) for c in keys])
            edges = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for lo, hi in zip([0, *edges], [*edges, len(node)]):
                for at, near in close_forest(bits[lo:hi], distance) if hi - lo > 1 else ():
                    a.append(np.full(len(near), node[lo + at]))
                    b.append(node[lo + near])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4,
                    distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that chains of fingerprints within
    ``distance`` bits reach. A text of fewer than ``shingle_words`` words is one
    shingle; a null, empty or blank text has fingerprint zero and links like any
    other. Other columns are ignored; repeated rows stay; no rows give no rows.
    """
    prints = fingerprints(docs, text, doc_id, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")).checkpoint()
    linked = star_components(_links(nodes.select("node", "fingerprint"), distance), "a", "b")
    named = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    policy = JoinPolicy()
    return lookup_join(prints, named, "fingerprint", "fingerprint", small_rows=nodes.count(),
                       hot_keys=policy.hot_keys(nodes, "fingerprint", "n"), policy=policy)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4,
                         distance: int = 4) -> DataFrame:
    """``docs`` with the smallest id of every near-duplicate group, all columns as they were."""
    found = near_duplicates(docs, text, doc_id, shingle_words, distance)
    dropped = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
