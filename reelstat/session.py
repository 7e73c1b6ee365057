"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a cluster deployment should carry. Adaptive execution re-plans joins
# and coalesces partitions at run time; skew-join handling splits the hot keys
# (one movie holds a tenth of the log, one account rates thousands of movies).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming progress write there, so the
    folder must be on storage every executor can reach. The setting is read
    from the session; the caller owns it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session has no other executors to share with, so
        # a fresh folder of this run's own is as good as a shared one.
        path = tempfile.mkdtemp(prefix="reelstat-checkpoints-")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative algorithms so every round starts from a short plan and
    a lost executor recomputes from the checkpoint rather than from the scan.
    The rows are persisted first, because writing a reliable checkpoint
    otherwise evaluates the plan a second time.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared checkpoint folder, and read it back.

    Later plans start from the files, know their size and can split their hot
    keys; a lost executor costs a re-read.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str, rows: int = 1 << 20) -> DataFrame:
    """Deal ``df`` by ``keys`` to tasks of about ``rows`` rows, however many there are.

    Meant for grouping by keys that hardly repeat: each task then sorts a
    bounded number of rows, and none are sorted in vain before the shuffle.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows + 1), *keys)


def _as_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    t = text.strip().lower()
    digits = t.rstrip("kmgb")
    return int(float(digits) * units.get(t[len(digits):] or "b", 1))


def broadcast_budget(spark: SparkSession) -> int:
    """Bytes a join side may hold to be broadcast: the session's broadcast-join threshold."""
    return _as_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows * row_bytes`` fits the budget, else leave it to a shuffle join.

    Callers pass a row count they know (movies, users or clusters), so the
    decision is made on a checked size, not on a plan estimate that may be
    missing for checkpointed data.
    """
    limit = broadcast_budget(df.sparkSession)
    if limit > 0 and rows * row_bytes <= limit:
        return F.broadcast(df)
    return df
