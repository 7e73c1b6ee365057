"""Movies that the catalogue lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.profiles import latest_ratings
from reelstat.session import stored

#: Articles that catalogues move behind a comma: "Harbour, The (1999)".
ARTICLES = ("the", "a", "an", "la", "le", "les", "die", "der", "el", "il")


def plain_title(title: Column) -> Column:
    """A title in lower case, with single spaces and its trailing article in front."""
    spaced = F.btrim(F.regexp_replace(F.lower(title), "[ \t]+", " "), F.lit(" "))
    return F.regexp_replace(spaced, rf"(?s)\A(.*), ({'|'.join(ARTICLES)})( ?\([0-9]{{4}}\))?\z", "$2 $1$3")


def duplicate_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every movie id that shares its title with another, beside its own and the whole group's ratings.

    ``main_id`` is the smallest id of the group. Of a user's ratings of several
    of its movies only the latest counts for the group, equal times going to the
    greater rating. Null and blank titles match nothing.
    """
    titles = movies.select("movie_id", plain_title(F.col("title")).alias("title")).where("title != ''").distinct()
    groups = titles.groupBy("title").agg(F.min("movie_id").alias("main_id"), F.max("movie_id").alias("last_id")).where("main_id < last_id")
    same = stored(titles.join(groups, "title").select("movie_id", "main_id").distinct(), "duplicates")
    current = stored(latest_ratings(ratings.join(same, "movie_id", "left_semi")), "duplicate-ratings")
    own = current.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    last = current.join(same, "movie_id").groupBy("main_id", "user_id").agg(F.max(F.struct("ts", "rating")).alias("r"))
    pooled = last.groupBy("main_id").agg(F.count("*").alias("n_pooled"), F.avg("r.rating").alias("avg_pooled"))
    rows = same.join(own, "movie_id", "left").join(pooled, "main_id", "left").na.fill(0, ["n_ratings", "n_pooled"])
    return rows.select("movie_id", "main_id", "n_ratings", "avg_rating", "n_pooled", "avg_pooled")
