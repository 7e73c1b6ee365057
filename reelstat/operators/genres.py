"""Ratings by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_year_of_epoch
from reelstat.operators.profiles import latest_ratings
from reelstat.session import stored


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each catalogued movie's genres once, in lower case without outer spaces and tabs."""
    pieces = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    named = pieces.select("movie_id", F.lower(F.btrim("genre", F.lit(" \t"))).alias("genre"))
    return named.where(F.col("genre") != "").distinct()


def genre_yearly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and UTC year (null ``ts`` a null year): mean and count of non-null ratings.

    A movie's ratings count in each of its genres. The log is first reduced
    to sums per movie and year, so the genres never meet the rating rows of a
    hot movie.
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", utc_year_of_epoch(F.col("ts")).alias("year"))
        .agg(F.sum("rating").alias("s"), F.count("rating").alias("n"))
    )
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre", "year")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n_ratings"))
        .select("genre", "year", F.when(F.col("n_ratings") > 0, F.col("s") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")
        .orderBy("genre", F.asc_nulls_first("year"))
    )


def user_genre_tastes(ratings: DataFrame, movies: DataFrame, damping: int = 5) -> DataFrame:
    """Per user and genre: movies rated, and how far their ratings exceed what the movies and the user's other ratings suggest.

    A rating's surplus is its deviation from the movie's mean, less the user's
    mean deviation. ``taste`` is the sum of the surpluses in a genre over their
    number plus ``damping``; ``rank`` orders a user's genres by it.
    """
    current = stored(latest_ratings(ratings).join(movies.select("movie_id").distinct(), "movie_id", "left_semi").select("user_id", "movie_id", "rating"), "current")
    means = current.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    named = movie_genres(movies).groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    # One row per movie, written so that the join knows its size and can split a hot movie.
    known = stored(means.join(named, "movie_id", "left"), "movie-genres")
    apart = current.join(known, "movie_id").select("user_id", (F.col("rating") - F.col("mean")).alias("deviation"), "genres")
    users = apart.groupBy("user_id").agg(F.avg("deviation").alias("usual"))
    sums = apart.select("user_id", "deviation", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(F.count("*").alias("n_movies"), F.sum("deviation").alias("s"))
    taste = F.round((F.col("s") - F.col("n_movies") * F.col("usual")) / (F.col("n_movies") + damping), 9)
    rank = F.row_number().over(W.partitionBy("user_id").orderBy(F.desc("taste"), "genre"))
    return sums.join(users, "user_id").select("user_id", "genre", "n_movies", taste.alias("taste")).withColumn("rank", rank)
