"""Hard negatives for contrastive training, from exact integer inner products.

A vector's components are small integers. Lifted so that none is negative, the
components of several candidates share one wide number, each in a field of its
own that is broad enough for the whole inner product (Kronecker packing). One
multiplication by an anchor's component then serves all candidates of the
number, and the summed fields are unpacked into exact scores.

Every candidate belongs to one block, which is packed once; the anchors, far
fewer, are sent to every block and stream past it. Scores are needed twice:
first to find each anchor's positives, then to find the negatives whose scores
lie in a band below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches

BLOCK_ROWS = 16_384
ANCHORS_AT_ONCE = 64
# Whole numbers up to 2^53 are exact in a double, whose matrix products are much faster.
DOUBLE_BITS, LONG_BITS = 53, 63


class PackedBlock:
    """Candidates' components, several candidates to a number."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` bounds the size of every component of candidates and anchors."""
        self.rows, width = vectors.shape
        self.lift = largest
        self.totals = vectors.sum(axis=1)
        self.field = max(1, (width * (2 * largest) ** 2).bit_length())
        if self.field > LONG_BITS:
            raise ValueError("inner products of these components don't fit 63 bits")
        self.kind, bits = (np.float64, DOUBLE_BITS) if self.field <= DOUBLE_BITS else (np.int64, LONG_BITS)
        self.fields = bits // self.field
        lifted = np.zeros((-(-self.rows // self.fields) * self.fields, width), np.int64)
        lifted[:self.rows] = vectors + self.lift
        shifts = self.field * np.arange(self.fields)
        self.packed = (lifted.reshape(self.fields, -1, width) << shifts[:, None, None]).sum(axis=0).T.astype(self.kind)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner product of every anchor (a row) with every candidate (a column)."""
        products = ((anchors + self.lift).astype(self.kind) @ self.packed).astype(np.int64)
        unpacked = [products >> self.field * i & (1 << self.field) - 1 for i in range(self.fields)]
        lifted = np.concatenate(unpacked, axis=1)[:, :self.rows]
        # (a + l)(c + l) = ac + l a + l c + l l, summed over the components.
        extra = self.lift * (anchors.sum(axis=1)[:, None] + self.totals + anchors.shape[1] * self.lift)
        return lifted - extra


def highest(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, in that order; ties go to earlier rows."""
    found = scores[rows]
    if len(rows) > k:
        least = np.partition(found, -k)[-k]
        above = rows[found > least]
        rows = np.concatenate([above, rows[found == least][:k - len(above)]])
    return rows[np.lexsort((rows, -scores[rows]))]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows; shorter ones end in zeros."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _search(anchors: DataFrame, candidates: DataFrame, blocks: int, width: int, largest: int, schema: str,
            pick: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Let every anchor meet every block of candidates; ``pick`` names the rows to return for one anchor and block.

    Both sides hold ``id, label, v, wanted``. Sorting puts a block's candidates
    before its anchors, so a task holds one block and a few anchors at a time.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64()] * len(names)
    dealt = candidates.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "is_anchor": F.lit(False)}).unionByName(
        anchors.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))),
                             "is_anchor": F.lit(True)}))
    # As many partitions as blocks, in case there are more than usual.
    dealt = dealt.repartition(blocks, "block").sortWithinPartitions("block", "is_anchor", "id")

    def run(batches):
        held, block, packed, ids, labels = [], None, None, None, None
        for batch in small_batches(batches, rows=ANCHORS_AT_ONCE):
            of, anchor = batch.column("block").to_numpy(), np.asarray(batch.column("is_anchor"))
            cuts = np.flatnonzero((of[1:] != of[:-1]) | (anchor[1:] != anchor[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(of)]):
                part = batch.slice(lo, hi - lo)
                if not anchor[lo]:
                    if of[lo] != block:
                        held, block, packed = [], of[lo], None
                    held.append(part)
                    continue
                if of[lo] != block:
                    continue  # no candidates there
                if packed is None:
                    whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    packed = PackedBlock(_matrix(whole.column("v"), width), largest)
                    ids, labels, held = whole.column("id").to_numpy(), whole.column("label").to_numpy(), []
                found = [row for one, scores in zip(part.drop_columns("v").to_pylist(),
                                                    packed.scores(_matrix(part.column("v"), width)))
                         for row in pick(one, ids, labels, scores)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * len(names), kinds)], names)

    return dealt.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256, vec_id: str = "vec_id",
                   embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Wrongly close vectors for each row that ``anchors`` selects and each of its positives.

    Components become floor(scale * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products; the
    negatives of each are the ``negatives`` highest-scoring rows of other labels
    whose score is from ``band[0]`` to ``band[1]`` percent of the positive's.
    Ties go to smaller ids. Anchors without positives and positives without
    negatives in the band give no rows.

    Rows with a null id, label or vector, an empty vector or a null or non-finite
    component take no part. Shorter vectors count as ending in zeros; of rows
    that repeat an id, the least label and vector counts. Other columns are ignored.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    numbers = F.col(embedding).cast("array<double>")
    rows = (
        vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(numbers) > 0)
                       & F.forall(numbers, finite))
        .groupBy(F.col(vec_id).cast("bigint").alias("id"))
        .agg(F.min(F.struct(F.col(label).cast("bigint").alias("label"),
                            F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint")).alias("v"),
                            F.coalesce(anchors, F.lit(False)).alias("anchor"))).alias("r"))
        .select("id", "r.*", F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("wanted"))
    ).checkpoint()
    n, width, largest = rows.agg(
        F.count(F.lit(1)), F.max(F.size("v")),
        F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v"))))).first()
    blocks, width, largest = -(-n // BLOCK_ROWS) or 1, width or 1, int(largest or 1)
    candidates, asked = rows.drop("anchor"), rows.filter("anchor").drop("anchor")

    def nearest_alike(anchor, ids, labels, scores):
        alike = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for row in highest(scores, alike, positives):
            yield anchor["id"], ids[row], scores[row]

    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
    alike = _search(asked, candidates, blocks, width, largest, "anchor_id bigint, id bigint, score bigint", nearest_alike)
    wanted = alike.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("wanted"))
    paired = asked.drop("wanted").join(wanted, F.col("id") == F.col("anchor_id")).select(*candidates.columns)

    def in_band(anchor, ids, labels, scores):
        others = np.flatnonzero(labels != anchor["label"])
        near = scores[others]
        for positive in anchor["wanted"]:
            least, most = -(-band[0] * positive["score"] // 100), band[1] * positive["score"] // 100
            fitting = others[(near >= least) & (near <= most)]
            for row in highest(scores, fitting, negatives):
                yield anchor["id"], positive["id"], ids[row], positive["score"], scores[row]

    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    found = _search(paired, candidates, blocks, width, largest, "anchor_id bigint, positive_id bigint, "
                    "negative_id bigint, positive_score bigint, negative_score bigint", in_band)
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
