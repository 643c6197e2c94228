"""Session helpers: shared working folders and small-table checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Tables that are joined by broadcast must stay under this many rows; larger
# ones take a shuffle join instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session and registers it with the
    SparkContext, so ``DataFrame.checkpoint()`` writes there. Only a session
    with a ``local[...]`` master may leave it unset; it then gets a folder on
    this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        # In local mode every executor runs on this machine, so a local folder is shared.
        root = tempfile.mkdtemp(prefix="bugsift-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder.

    Used where a result is read several times and must not be recomputed
    differently (dense numbering) or where recomputation after a lost
    executor would be expensive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, upper_bound: int | None = None) -> DataFrame:
    """Broadcast-hint ``df`` when its size is proven small, else leave it to a shuffle join.

    ``upper_bound``, when the caller knows one (e.g. the vocabulary size for a
    set of terms), proves the size without running a count.
    """
    if upper_bound is not None and upper_bound <= max_rows:
        return F.broadcast(df)
    return F.broadcast(df) if is_small(df, max_rows) else df
