"""Skew-aware lookup joins.

Most joins in a transfer graph attach a per-wallet value (an address, a rank,
a label, a distance) to edge rows. The per-wallet side has one row per key,
but the edge side is heavily skewed: an exchange wallet can appear on a third
of all transfers. A plain shuffle join would send all of that wallet's rows to
one task. ``lookup_join`` therefore

* broadcasts the per-key side when its row count is known to be small, and
* otherwise salts the hot keys: a hot key's edge rows are spread over several
  salt values by a hash of the row, and its single lookup row is copied once
  per salt. Hot keys are counted in the rows being joined and stored once; the
  list has at most ``total rows / hot_rows`` entries, so it is safe to broadcast.

``KeyedRows`` does the same for rows that look up new values round after round:
they are partitioned and stored once, salted if keys are hot, and a round shuffles the values only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.runtime import ensure_checkpoint_dir

# Lookup sides with at most this many rows are broadcast to every task. Spark's driver
# holds each of them whole, and iterative jobs send a new one every round.
DEFAULT_BROADCAST_ROWS = 500_000
# A key with more rows than this on the large side is split over salts.
DEFAULT_HOT_ROWS = 1_000_000
# Rows without a key match nothing; they are spread over this many salts.
KEYLESS_SALTS = 1_024


@dataclass(frozen=True)
class JoinPolicy:
    """How lookup joins treat the per-key side and hot keys."""

    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    hot_rows: int = DEFAULT_HOT_ROWS

    def hot_keys(self, key_counts: DataFrame, key: str, count: str) -> DataFrame:
        """Keys whose row count exceeds ``hot_rows``, with their salt count."""
        return key_counts.filter(F.col(count) > self.hot_rows).select(
            F.col(key).alias("_hot_key"),
            F.ceil(F.col(count) / F.lit(self.hot_rows)).cast("int").alias("_salts"),
        )


def count_hot_keys(rows: DataFrame, key: str, policy: JoinPolicy) -> DataFrame:
    """The hot keys of ``rows``, counted once and stored."""
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return policy.hot_keys(counts, key, "n").checkpoint()


def _spread(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """``rows`` with ``_salt``, which deals the rows of a hot key out by their hash."""
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    salts = F.when(F.col(key).isNull(), F.lit(KEYLESS_SALTS)).otherwise(F.coalesce("_salts", F.lit(1)))
    return (
        rows.join(F.broadcast(hot_keys), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_salt", F.pmod(row_hash, salts).cast("int"))
        .drop("_hot_key", "_salts")
    )


def _copied(lookup: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """``lookup`` (keyed by ``_lookup_key``) with one copy for each salt of its key."""
    return (
        lookup.join(F.broadcast(hot_keys), F.col("_lookup_key") == F.col("_hot_key"), "left")
        .withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
        .drop("_hot_key", "_salts")
    )


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    small_rows: int | None = None,
    hot_keys: DataFrame | None = None,
    policy: JoinPolicy = JoinPolicy(),
) -> DataFrame:
    """Join ``big`` to ``small``, whose ``small_key`` is unique, on key equality.

    The result holds big's columns plus small's columns other than its key.
    ``small_rows`` is the known size of ``small``, or a bound of it; ``hot_keys``
    has columns ``_hot_key`` and ``_salts`` as made by ``JoinPolicy.hot_keys`` and
    is counted in ``big`` where it isn't given.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner' joins")
    small_cols = [c for c in small.columns if c != small_key]
    lookup = small.withColumnRenamed(small_key, "_lookup_key")
    same_key = F.col(big_key) == F.col("_lookup_key")
    if small_rows is not None and small_rows <= policy.broadcast_rows:
        return big.join(F.broadcast(lookup), same_key, how).drop("_lookup_key")
    if hot_keys is None:
        hot_keys = count_hot_keys(big, big_key, policy)
    same_salt = F.col("_salt") == F.col("_lookup_salt")
    joined = _spread(big, big_key, hot_keys).join(_copied(lookup, hot_keys), same_key & same_salt, how)
    return joined.select(*big.columns, *small_cols)


class KeyedRows:
    """Stored rows that look up a fresh value of their ``key`` again and again.

    ``value_rows`` is how many keys have values. Up to the broadcast size every
    task gets all values; beyond it the rows are kept partitioned by key, and by salt if any key is hot.
    """

    def __init__(self, rows: DataFrame, key: str, value_rows: int, policy: JoinPolicy):
        self.key = key
        self.columns = rows.columns
        self.hot_keys = None
        self.spread = value_rows > policy.broadcast_rows
        if self.spread:
            hot_keys = count_hot_keys(rows, key, policy)
            partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            if hot_keys.isEmpty():
                # Values that are partitioned by id already stay where they are.
                rows = rows.filter(F.col(key).isNotNull()).repartition(partitions, key)
            else:
                self.hot_keys = hot_keys
                rows = _spread(rows, key, hot_keys).repartition(partitions, key, "_salt")
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        if self.spread:
            self.rows.count()  # How stored rows are partitioned is known to the planner only once they are there.

    def join(self, values: DataFrame) -> DataFrame:
        """The rows whose key is an ``id`` of ``values``, with its other columns."""
        lookup = values.withColumnRenamed("id", "_lookup_key")
        same = F.col(self.key) == F.col("_lookup_key")
        if self.hot_keys is not None:
            joined = self.rows.join(_copied(lookup, self.hot_keys), same & (F.col("_salt") == F.col("_lookup_salt")))
        else:
            joined = self.rows.join(lookup if self.spread else F.broadcast(lookup), same)
        return joined.select(*self.columns, *[c for c in values.columns if c != "id"])

    def release(self) -> None:
        self.rows.unpersist()
