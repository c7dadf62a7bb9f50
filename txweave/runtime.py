"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Iterative graph algorithms re-plan a DataFrame every round. Without a cut the
logical plan grows with the round count and a lost executor would recompute
every earlier round. Rounds are therefore persisted, and every few rounds the
state is written with a reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Rounds between reliable checkpoints. A round reads the previous state twice
# (to pick the changed rows and to merge), so an uncut plan doubles per round.
# Cutting every round keeps the plan one round deep; measured, it is also no
# slower than caching the rounds in between.
CHECKPOINT_EVERY = 1


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, wiring it from the config.

    The folder comes from the SparkContext, else from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a private temporary folder;
    a cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txweave-checkpoint-"))
    else:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: iterative jobs need a shared folder "
            "that every executor can reach to cut their lineage"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """``df`` cut from its lineage and cached; ``previous``, the round before it, leaves the cache.

    A checkpoint alone keeps the planner's estimate of its size. In rounds that
    join their own state the estimate is multiplied by itself every time, until
    planning takes longer than the work. The size of cached rows is known.
    """
    df = df.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    if previous is not None:
        previous.unpersist()
    return df


class RoundKeeper:
    """Keeps the state of an iterative algorithm between rounds.

    ``keep(df)`` persists the new state (memory, spilling to disk) and, every
    ``checkpoint_every`` rounds, truncates its lineage with a reliable
    checkpoint. The previous round's cached copy is released once the new one
    is materialised. Callers materialise the state with an action (usually the
    convergence count) right after ``keep``.
    """

    def __init__(self, spark: SparkSession, checkpoint_every: int = CHECKPOINT_EVERY):
        self.spark = spark
        self.checkpoint_every = max(1, checkpoint_every)
        self.rounds = 0
        self._held: list[DataFrame] = []
        ensure_checkpoint_dir(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        self.rounds += 1
        if self.rounds % self.checkpoint_every == 0:
            df = df.checkpoint(eager=True)
        else:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        # The state before the previous one is no longer read: the previous
        # state was materialised by the caller's action after its own keep().
        while len(self._held) > 2:
            self._held.pop(0).unpersist()
        return df

    def finish(self, df: DataFrame) -> DataFrame:
        """Return the final state cut from its lineage and release every cached round.

        The result is a reliable checkpoint, so it stays valid after the
        caches it was computed from are dropped.
        """
        if df.storageLevel.useMemory or df.storageLevel.useDisk:
            df = df.checkpoint(eager=True)
        self.close()
        return df

    def close(self) -> None:
        while self._held:
            self._held.pop().unpersist()


class KeyedRounds:
    """Keeps a state with one row per ``key`` between rounds that join it to new values by that key.

    A ``large`` state is cached and stays partitioned by its key, so a round shuffles
    the new values only; its lineage is cut every few rounds. Others are checkpointed every round.
    """

    CUT_EVERY = 4  # The plan of a round doubles with every round since the last cut.

    def __init__(self, spark: SparkSession, key: str, large: bool):
        self.key = key
        self.large = large
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.rounds = 0
        self._held: DataFrame | None = None
        ensure_checkpoint_dir(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        if not self.large:
            return df.checkpoint()
        if self.rounds % self.CUT_EVERY == 0:
            df = df.checkpoint().repartition(self.partitions, self.key)
        self.rounds += 1
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()  # How stored rows are partitioned is known to the planner only once they are there.
        self._release()
        self._held = df
        return df

    def finish(self, df: DataFrame) -> DataFrame:
        """``df``, made from the last state, cut from its lineage; the state leaves the cache."""
        if self.large:
            df = df.checkpoint()
            self._release()
        return df

    def _release(self) -> None:
        if self._held is not None:
            self._held.unpersist()
            self._held = None
