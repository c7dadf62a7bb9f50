"""Exact top-k inner-product search with a bit-sliced index.

The index stores each bit of each quantised component as a bitmap over rows. A
query's scores are sums of those slices, shifted by the bits of its own
components, and are added for all rows at once with bitwise full adders. The
best rows are then picked from the most significant slice of the sums downward;
only ties at the boundary are left, and the smaller ids win.

Rows are dealt into blocks and queries into batches. Every pair of the two is
one bounded group, which returns its best rows; these are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txweave.sources.tables import read_table

BLOCK_ROWS = 8_192
BATCH_QUERIES = 1_024


class BitSlicedIndex:
    """Bitmaps of all components' bits over rows in rising order of ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lifted = (self.vectors - self.vectors.min()).T
        self.bits = max(1, int(lifted.max()).bit_length())
        planes = (lifted[:, None, :] >> np.arange(self.bits)[:, None]) & 1
        packed = self._pack(planes)
        # A negative weight counts the distance from the largest value instead, which is the complement.
        self.slices = np.stack([packed, ~packed])
        self.rows = self._pack(np.ones(len(ids), np.int64))

    @staticmethod
    def _pack(planes: np.ndarray) -> np.ndarray:
        spare = -planes.shape[-1] % 64
        planes = np.pad(planes.astype(np.uint8), [(0, 0)] * (planes.ndim - 1) + [(0, spare)])
        return np.packbits(planes, axis=-1, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's score, least significant first; all are off by the same constant."""
        size = np.abs(query)
        columns: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + self.bits + 1)]
        for i in range(int(size.max()).bit_length()):
            weighed = np.flatnonzero(size >> i & 1)
            chosen = self.slices[(query[weighed] < 0).astype(int), weighed]
            for b in range(self.bits):
                columns[i + b].append(chosen[:, b])
        totals = []
        while columns:
            column = columns.pop(0)
            if not column:
                if columns:
                    totals.append(np.zeros_like(self.rows))
                continue
            added = np.concatenate(column)
            while len(added) > 1:
                third = len(added) // 3
                if third:
                    a, b, c, rest = (*np.split(added[:3 * third], 3), added[3 * third:])
                    either = a ^ b
                    total, carry = either ^ c, (a & b) | (either & c)
                else:
                    total, carry, rest = added[:1] ^ added[1:], added[:1] & added[1:], added[:0]
                if not columns:
                    columns.append([])
                columns[0].append(carry)
                added = np.concatenate([total, rest])
            totals.append(added[0])
        return totals

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``ids, scores`` of the ``k`` highest inner products, ties to smaller ids; all rows if fewer."""
        level, sure = self.rows.copy(), np.zeros_like(self.rows)
        if without is not None:
            for at in range(*np.searchsorted(self.ids, [without, without + 1])):
                level[at // 64] &= ~np.uint64(1 << at % 64)
        if int(np.bitwise_count(level).sum()) > k:
            missing = k
            for bits in reversed(self.sums(query)):
                high = level & bits
                n = int(np.bitwise_count(high).sum())
                if n > missing:
                    level = high
                else:
                    sure |= high
                    level, missing = level & ~bits, missing - n
                    if not missing:
                        break
            rows = np.concatenate([self._positions(sure), self._positions(level)[:missing]])
        else:
            rows = self._positions(level)
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))
        return self.ids[rows][best], scores[best]

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the best ``k`` other rows for each row that ``queries`` selects.

    Components are quantised to floor(scale * x); the score is the integer inner
    product. Vectors that are null, empty or hold a null or non-finite component
    take no part. Shorter vectors count as ending in zeros. Rows that repeat an
    id count once, with the least vector. Scores have to fit 64 bits.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    numbers = F.col(embedding).cast("array<double>")
    rows = (
        vectors.filter((F.size(numbers) > 0) & F.forall(numbers, finite))
        .withColumn("_query", F.coalesce(queries, F.lit(False)))
        .groupBy(F.col(vec_id).cast("bigint").alias("vec_id"), "_query")
        .agg(F.min(F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint"))).alias("v"))
    ).checkpoint()
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("_query"), 1))).first()
    blocks, batches = -(-n // BLOCK_ROWS) or 1, -(-n_queries // BATCH_QUERIES) or 1
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    indexed = rows.select("vec_id", "v", spread(blocks).alias("block"), every(batches).alias("batch"))
    asked = rows.filter("_query").select("vec_id", "v", spread(batches).alias("batch"), every(blocks).alias("block"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        if queries.num_rows and block.num_rows:
            width = int(max(pa.compute.max(pa.compute.list_value_length(t["v"])).as_py() for t in (queries, block)))
            index = BitSlicedIndex(block["vec_id"].to_numpy(), _matrix(block["v"], width))
            for own, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["v"], width)):
                ids, scores = index.top(query, k, without=own)
                found.append(np.stack([np.full(len(ids), own), ids, scores], axis=1))
        out = np.concatenate(found)
        return pa.table({"query_id": out[:, 0], "vec_id": out[:, 1], "score": out[:, 2]})

    found = asked.groupBy("block", "batch").cogroup(indexed.groupBy("block", "batch")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every vector whose id is divisible by 50."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
