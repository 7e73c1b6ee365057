"""How long users keep rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.functions.columns import utc_date_of_epoch


def user_retention(ratings: DataFrame) -> DataFrame:
    """Per month in which users started and months since: users active then, and their share of the starters.

    A user is active in a UTC month if any of their rows has its ``ts`` in it.
    The log is first reduced to one row per user and month, so the window
    over a user holds no more rows than there are months.
    """
    day = utc_date_of_epoch(F.col("ts"))
    months = ratings.where(F.col("ts").isNotNull()).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    started = months.withColumn("start", F.min("month").over(Window.partitionBy("user_id")))
    counts = started.groupBy("start", (F.col("month") - F.col("start")).alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone is active in the month they start in, so that month has the most users.
    size = F.max("n_users").over(Window.partitionBy("start"))
    return counts.select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "n_users",
        (F.col("n_users") / size).alias("share"),
    ).orderBy("cohort_month", "months_since")
