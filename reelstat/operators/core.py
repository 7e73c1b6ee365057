"""The dense core of the current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.profiles import latest_ratings
from reelstat.session import stored


def core_ratings(ratings: DataFrame, least: int = 10) -> DataFrame:
    """The largest set of current ratings in which every user and every movie has at least ``least``.

    Users and movies with fewer leave with all their rows, round by round,
    until nobody falls short. The set may be empty.
    """
    rows = stored(latest_ratings(ratings).select("user_id", "movie_id", "rating", "ts"), "core")
    before, left = -1, rows.count()
    while left != before:
        for key in ("user_id", "movie_id"):
            enough = stored(rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= least).select(key), "core-keys")
            rows = stored(rows.join(enough, key, "left_semi").select("user_id", "movie_id", "rating", "ts"), "core")
        before, left = left, rows.count()
    return rows
