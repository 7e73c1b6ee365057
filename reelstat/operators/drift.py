"""How ratings change as a movie collects more of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.functions.columns import SECONDS_PER_DAY


def rating_order_drift(ratings: DataFrame, first: int = 20, min_count: int = 10) -> DataFrame:
    """Mean rating by position in a movie's history, beside the same movies' all-time mean.

    A movie's rows are numbered in time order, nulls first. Block 0 holds the
    ``first`` earliest; each later block doubles the number of rows covered.
    Movies with fewer than ``min_count`` ratings are left out and the others
    weigh the same. Rows are numbered within a day and the days before are
    added up, so the history of a popular movie is never sorted in one task.
    """
    day = F.floor(F.col("ts") / F.lit(SECONDS_PER_DAY))
    rows = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", F.coalesce(day, F.lit(-(1 << 62))).alias("day"), "ts", "user_id", "rating", "ingested_at")
    in_order = W.partitionBy("movie_id", "day").orderBy(F.asc_nulls_first("ts"), "user_id", F.asc_nulls_first("rating"), "ingested_at")
    earlier = W.partitionBy("movie_id").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = rows.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n"))
    days = days.select("movie_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.withColumn("number", F.row_number().over(in_order)).join(days, ["movie_id", "day"])
    fold = F.floor((F.col("before") + F.col("number") - 1) / F.lit(first))
    block = F.when(fold == 0, 0).otherwise(F.length(F.bin(fold)))
    blocks = numbered.groupBy("movie_id", block.alias("block")).agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    movie = W.partitionBy("movie_id")
    blocks = blocks.withColumn("all_n", F.sum("n").over(movie)).withColumn("all_total", F.sum("total").over(movie))
    return (
        blocks.where((F.col("all_n") >= min_count) & (F.col("n") > 0))
        .groupBy("block")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            F.avg(F.col("total") / F.col("n")).alias("avg_block"),
            F.avg(F.col("all_total") / F.col("all_n")).alias("avg_final"),
        )
    )
