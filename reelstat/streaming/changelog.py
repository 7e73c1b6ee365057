"""An idempotent, restartable table sink for streaming aggregations.

Every micro-batch writes its rows to its own folder
``<table>/batch_id=<n>`` with overwrite semantics. A micro-batch replayed
after a failure or restart rewrites exactly the same folder, so nothing is
lost or doubled; together with the query's checkpoint this gives
exactly-once results on plain Parquet. The current table is
what the batches add up to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written batches with their ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
