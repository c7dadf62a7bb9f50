"""Near-duplicate documents by word shingles, found with an LSH forest.

A document's set of shingles gives one signature of min-hashes for each tree of
the forest. Every tree sorts the documents by its signature, so neighbours
share the longest prefix. How much of the prefix documents have to share to be
compared depends on the region: the shortest allowed one where few documents
share it, a longer one where many do. Inside a region a sketch of the whole
signature tells which neighbours are worth a closer look.

Candidates only decide which documents are read again: links are confirmed on
full sets. Texts with equal sets collapse to one first, and groups yield the
links of a spanning forest, so large families of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, text_bytes, whole_runs
from txweave.operators.joins import JoinPolicy, lookup_join
from txweave.operators.stars import star_components
from txweave.sources.tables import read_table

TREES = 12
# Min-hashes of 16 bits that neighbours share at least, and at most.
SHORTEST, LONGEST = 3, 6
# A region with more rows looks at a longer prefix.
CROWDED_ROWS = 2_000
# A group of candidates with more shingles is confirmed in pieces.
PIECE_SHINGLES = 2_000_000

_random = np.random.default_rng(42)
_WORDS = _random.integers(1 << 63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = _random.integers(1 << 63, size=TREES * LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles; A-Z lowered, words split at ASCII white space.

    Fewer words are one shingle; none give an empty set.
    """
    split = text.lower().split()
    if len(split) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(split), len(split))] if split else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, split), np.uint64, len(split))
    n = len(split) - words + 1
    mixed = np.full(n, words, np.uint64)
    for i in range(words):
        mixed = (mixed ^ mixed >> np.uint64(31)) * _WORDS[0] + hashes[i:i + n] * _WORDS[1 + i % 7]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _WORDS[0]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Sixteen bits of the least shingle under every order of the forest."""
    least = np.full(len(_ORDERS), ~np.uint64(0))
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start:start + 512, None] * _ORDERS).min(axis=0), out=least)
    return least & np.uint64(0xFFFF)


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, regions, deeper, sketch``; the last four are null for empty sets."""
    shift = np.uint64(16) * np.arange(LONGEST, dtype=np.uint64)[::-1]

    def run(batches):
        for batch in small_batches(batches):
            sizes, digests, regions, deeper, sketches = [], [], [], [], []
            for text in text_bytes(batch.column("text")):
                found = shingle_set(text, words)
                sizes.append(len(found))
                if not len(found):
                    for column in (digests, regions, deeper, sketches):
                        column.append(None)
                    continue
                least = min_hashes(found)
                trees = least.reshape(TREES, LONGEST)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                first = (trees[:, :SHORTEST] << shift[-SHORTEST:]).sum(axis=1, dtype=np.uint64)
                regions.append((first + (np.arange(TREES, dtype=np.uint64) << np.uint64(48))).astype(np.int64))
                deeper.append((trees[:, SHORTEST:] << shift[SHORTEST:]).sum(axis=1, dtype=np.uint64).astype(np.int64))
                sketches.append(least.astype(np.uint8).tobytes())
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(regions, lists), pa.array(deeper, lists), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "regions", "deeper", "sketch"])

    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, regions array<bigint>, "
                                "deeper array<bigint>, sketch binary")


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    none = [np.empty(0, np.int64)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(none + [pair[side] for pair in found])) for side in (0, 1)], ["a", "b"])


def alike_sketches(sketches: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``position, positions`` that connect what chains of sketches with ``least`` equal bytes connect."""
    rest = np.arange(len(sketches))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = (sketches[rest] == sketches[at]).sum(axis=1) >= least
            if near.any():
                found, rest = rest[near], rest[~near]
                yield at, found
                reached.extend(found)


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: nodes that are neighbours in some tree and look alike, enough of them to connect every group."""
    share = percent / 100
    # Five standard deviations below what the sketches of a pair at the limit agree on.
    least = int(len(_ORDERS) * share - 5 * sqrt(len(_ORDERS) * share * (1 - share)))
    rows = nodes.select("node", "sketch", F.explode(F.arrays_zip("regions", "deeper")).alias("t")).select(
        "node", "sketch", F.col("t.regions").alias("region"), F.col("t.deeper").alias("deeper"))
    # The last key only splits what no prefix can: a third of all rows may share their signature. Every tree
    # deals such rows out differently, so that their parts stay connected.
    dealt = F.xxhash64("node", "region")
    ordered = rows.withColumn("dealt", dealt).repartitionByRange("region", "deeper", "dealt").drop("dealt").sortWithinPartitions(
        "region", "deeper")

    def look(nodes, deeper, sketches, depth):
        if len(nodes) > CROWDED_ROWS and depth < LONGEST:
            prefix = deeper >> 16 * (LONGEST - depth - 1)
            cuts = np.flatnonzero(prefix[1:] != prefix[:-1]) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(nodes)]):
                if hi - lo > 1:
                    yield from look(nodes[lo:hi], deeper[lo:hi], sketches[lo:hi], depth + 1)
        else:
            for at, near in alike_sketches(sketches, least):
                yield np.full(len(near), nodes[at]), nodes[near]

    def run(batches):
        for table in whole_runs(batches, ["region"]):
            table = table.combine_chunks()
            region, node, deeper = (table[c].to_numpy() for c in ("region", "node", "deeper"))
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(node), -1)
            together = region[1:] == region[:-1]
            alike = together & ((sketches[1:] == sketches[:-1]).sum(axis=1) >= least)
            found = [(node[:-1][alike], node[1:][alike])]
            # Where all direct neighbours look alike, nothing more is to be found.
            starts = np.flatnonzero(np.concatenate(([True], ~together)))
            ends = np.append(starts[1:], len(node))
            gaps = np.concatenate(([0], np.cumsum(together & ~alike)))
            for lo, hi in zip(starts, ends):
                if hi - lo > 2 and gaps[hi - 1] > gaps[lo]:
                    found += look(node[lo:hi], deeper[lo:hi], sketches[lo:hi], SHORTEST)
            yield _pairs(found)

    return ordered.mapInArrow(run, "a bigint, b bigint")


def close_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``position, positions`` that connect what chains of similar sets connect.

    Two sets are similar if at least ``percent`` of their union is common to
    both. A set leaves the rest as soon as it is reached.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    members = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(numbers), np.int32)
    rest = np.argsort(sizes, kind="stable")
    waiting = np.ones(len(rest), bool)
    size, flat, starts = _laid_out(members, sizes, rest)
    while waiting.any():
        first = int(np.argmax(waiting))
        waiting[first] = False
        reached = [rest[first]]
        while reached:
            at = reached.pop()
            lo = np.searchsorted(100 * size, percent * sizes[at])
            hi = np.searchsorted(percent * size, 100 * sizes[at], side="right")
            if not waiting[lo:hi].any():
                continue
            marked[members[at]] = 1
            common = np.add.reduceat(marked[flat[starts[lo]:starts[hi]]], starts[lo:hi] - starts[lo])
            marked[members[at]] = 0
            near = waiting[lo:hi] & (100 * common >= percent * (sizes[at] + size[lo:hi] - common))
            if near.any():
                found = rest[lo:hi][near]
                yield at, found
                reached.extend(found)
                waiting[lo:hi][near] = False
                if 2 * waiting.sum() < len(rest):  # Lay the rest out anew, so that it stays in one stretch.
                    rest = rest[waiting]
                    waiting = np.ones(len(rest), bool)
                    size, flat, starts = _laid_out(members, sizes, rest)


def _laid_out(members: list[np.ndarray], sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sizes of the sets in ``rows``, their members one after the other, and where each starts."""
    flat = np.concatenate([members[r] for r in rows]) if len(rows) else np.empty(0, np.int64)
    return sizes[rows], flat, np.concatenate(([0], np.cumsum(sizes[rows])))


def _confirmed(docs: DataFrame, members: DataFrame, words: int, percent: int, policy: JoinPolicy) -> DataFrame:
    """``a, b``: enough links between similar full sets to connect every group that they form.

    ``members`` has ``node`` and the ``places`` (``grp, part, other``) whose
    members are compared. Only texts of members are shuffled while those can be
    broadcast.
    """
    texts = lookup_join(docs, members, "doc_id", "node", "inner", small_rows=members.count(), policy=policy)
    keys = ["grp", "part", "other"]
    dealt = texts.select("doc_id", "text", F.explode("places").alias("p")).select("doc_id", "text", "p.*").repartition(
        *keys).sortWithinPartitions(*keys)

    def run(batches):
        for table in whole_runs(batches, keys):
            table = table.combine_chunks()
            node, text = table["doc_id"].to_numpy(), table["text"].cast(pa.binary())
            key = np.stack([table[k].to_numpy() for k in keys])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            found = []
            for lo, hi in zip([0, *cuts], [*cuts, len(node)]):
                if hi - lo > 1:
                    sets = [shingle_set(text[i].as_py(), words) for i in range(lo, hi)]
                    found += [(np.full(len(near), node[lo + at]), node[lo + near]) for at, near in close_sets(sets, percent)]
            yield _pairs(found)

    return dealt.mapInArrow(run, "a bigint, b bigint")


def _links(docs: DataFrame, nodes: DataFrame, words: int, percent: int, policy: JoinPolicy) -> DataFrame:
    """``a, b``: confirmed links that connect every group of similar sets."""
    loose = star_components(_candidates(nodes, percent), "a", "b").withColumnRenamed("component", "grp").join(
        nodes.select("node", "n_shingles"), "node").checkpoint()
    pieces = lambda total: F.ceil(total / PIECE_SHINGLES)
    large = loose.groupBy(F.col("grp").alias("large")).agg(pieces(F.sum("n_shingles")).alias("pieces")).filter(
        "pieces > 1").checkpoint()
    n_large = large.count()
    placed = lookup_join(loose, large, "grp", "large", small_rows=n_large, policy=policy).withColumn(
        "pieces", F.coalesce("pieces", F.lit(1).cast("bigint"))).withColumn("part", F.pmod(F.xxhash64("node"), "pieces"))
    place = lambda part, other: F.struct("grp", part.alias("part"), other.cast("bigint").alias("other"))
    links = _confirmed(docs, placed.select("node", F.array(place(F.col("part"), F.lit(0))).alias("places")),
                       words, percent, policy).checkpoint()
    if not n_large:
        return links
    # In groups of several pieces, whatever isn't connected yet to the largest part meets every piece.
    named = star_components(links, "a", "b")
    split = placed.filter("pieces > 1").join(named, "node", "left").withColumn("name", F.coalesce("component", "node")).checkpoint()
    rest = split.groupBy("grp", "name").agg(F.sum("n_shingles").alias("n")).groupBy(F.col("grp").alias("large")).agg(
        F.max_by("name", "n").alias("main"), pieces(F.sum("n") - F.max("n")).alias("batches")).filter("batches > 0")
    left = lookup_join(split, rest, "grp", "large", "inner", small_rows=n_large, policy=policy)
    own = F.pmod(F.xxhash64("node", F.lit(1)), "batches")
    count = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    meets_rest = F.transform(count("batches"), lambda other: place(F.col("part"), other))
    meets_all = F.transform(count("pieces"), lambda part: place(part, own))
    places = F.when(F.col("name") == F.col("main"), meets_rest).otherwise(F.array_union(meets_rest, meets_all))
    return links.unionByName(_confirmed(docs, left.select("node", places.alias("places")), words, percent, policy))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 5,
                    percent: int = 80, policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if at least ``percent`` of the distinct shingles of both
    are common to both. ``component_id`` is the smallest id that chains of links
    reach; that document is ``kept``. A text of fewer than ``shingle_words``
    words is one shingle; a null, empty or blank text has none and is linked
    with nothing. Ids should be unique: rows that repeat one stay, and each
    follows its own text. Other columns are ignored; no rows give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    marked = _signatures(rows, shingle_words).checkpoint()
    nodes = marked.filter("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("n_shingles", "regions", "deeper", "sketch")]).checkpoint()
    named = nodes.join(star_components(_links(rows, nodes, shingle_words, percent, policy), "a", "b"), "node", "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("component_id"))
    found = lookup_join(marked.select("doc_id", "n_shingles", "digest"), named, "digest", "_digest",
                        small_rows=nodes.count(), hot_keys=policy.hot_keys(nodes, "digest", "copies"), policy=policy)
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of near duplicates among all documents: three-word shingles, 85 percent in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
