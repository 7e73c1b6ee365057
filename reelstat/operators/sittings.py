"""Ratings that a user gives in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def sitting_positions(ratings: DataFrame, pause: int = 1800) -> DataFrame:
    """Every distinct complete rating with its ``sitting`` of the user and ``position`` in it, both from 1.

    A rating more than ``pause`` seconds after the user's previous one starts a
    new sitting. Equal times are ordered by movie, then rating.
    """
    rows = ratings.select("user_id", "movie_id", "rating", "ts").dropna().distinct()
    order = W.partitionBy("user_id").orderBy("ts", "movie_id", "rating")
    before = F.lag("ts").over(order)
    rows = rows.withColumn("starts", before.isNull() | (F.col("ts") - before > pause)).withColumn("at", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    first = F.max(F.when(F.col("starts"), F.col("at"))).over(so_far)
    return rows.select("user_id", "movie_id", "rating", "ts", F.count_if("starts").over(so_far).alias("sitting"), (F.col("at") - first + 1).alias("position"))


def sittings(positions: DataFrame) -> DataFrame:
    """One row per sitting: its user, first and last time, and number of ratings."""
    return positions.groupBy("user_id", "sitting").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_ratings"))


def position_means(positions: DataFrame) -> DataFrame:
    """Per position in a sitting: ratings, their mean, and the mean of their movies' overall means.

    Ratings are first summed per movie and position, so a hot movie's rows are never joined.
    """
    per_movie = positions.groupBy("movie_id", "position").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    usual = positions.groupBy("movie_id").agg(F.avg("rating").alias("usual"))
    means = per_movie.join(usual, "movie_id").groupBy("position")
    n = F.sum("n")
    return means.agg(n.alias("n_ratings"), (F.sum("s") / n).alias("avg_rating"), (F.sum(F.col("n") * F.col("usual")) / n).alias("avg_usual"))
