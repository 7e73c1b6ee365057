"""Tables that several steps of one operator read: written once to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import checkpoint_dir


def folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Every call takes a new folder, so a restarted job never meets half-written
    files, and a lost executor costs a re-read instead of a recomputation. The
    files live as long as the checkpoint folder's owner keeps them.
    """
    path = folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_id() -> Column:
    """``doc_id``; where it is null, a number above all usual ids that follows from the text, so that such documents stay apart."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1) - F.shiftrightunsigned(F.xxhash64("text"), 16))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
