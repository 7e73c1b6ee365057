"""The tables that a report leaves beside the result it returns."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import checkpoint_dir

log = logging.getLogger(__name__)


class Report:
    """One run of a report: its tables lie in one folder, each under its own name.

    Without ``out_dir`` the folder is a new one under the shared checkpoint
    folder. An ``out_dir`` may hold tables of an earlier run; they are replaced.
    """

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None = None) -> None:
        self.spark = spark
        self.path = out_dir.rstrip("/") if out_dir else f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table once and read it back, so that later steps start from its files."""
        path = f"{self.path}/{table}"
        df.write.mode("overwrite").parquet(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def measure(self, df: DataFrame, table: str) -> None:
        """Write a table of a few figures and log them."""
        for row in self.write(df, table).collect():
            log.info("%s: %s", table, row.asDict())
