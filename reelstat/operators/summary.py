"""Counts, means, histograms and dispersion per movie or per user.

Every operator is one hash aggregation with a map-side partial step, so the
hot keys (one movie with a tenth of the log, one bulk-rating account) are
combined inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.functions.columns import bin_label, floor_bin


def rating_counts(ratings: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` (null key a group), most-rated first, ties by key.

    Every row counts, exact repeats and null ratings included.
    """
    return (
        ratings.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .orderBy(F.desc("n_ratings"), F.asc_nulls_last(key))
    )


def mean_count(ratings: DataFrame, key: str) -> DataFrame:
    """One row: mean rows per ``key`` group (null a group) and the number of groups."""
    per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.avg("n").alias("mean_count"),
        F.count(F.lit(1)).alias("n_groups"),
    )


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Per ``key``: mean of its non-null ratings and their count."""
    return ratings.groupBy(key).agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("n_ratings"),
    )


def mean_rating_histogram(ratings: DataFrame, key: str, width: float = 0.5, count_name: str = "n_keys") -> DataFrame:
    """Bin keys by their mean rating and total the ratings behind each bin.

    ``bin`` is the mean floored to a multiple of ``width``; ``total_ratings``
    sums the keys' non-null rating counts, ``count_name`` counts the keys.
    Empty bins are absent.
    """
    means = mean_ratings(ratings, key).where(F.col("avg_rating").isNotNull())
    return (
        means.groupBy(floor_bin(F.col("avg_rating"), width).alias("bin"))
        .agg(
            F.sum("n_ratings").alias("total_ratings"),
            F.count(F.lit(1)).alias(count_name),
        )
        .select("bin", bin_label(F.col("bin")).alias("label"), "total_ratings", count_name)
        .orderBy("bin")
    )


def value_multiset(ratings: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Per ``key``: its distinct non-null values with their multiplicities, sorted.

    Keys whose values are all null keep a row with an empty list. The list
    length is the number of distinct values on the rating scale, not the
    number of rows, so hot keys stay small.
    """
    pairs = ratings.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    collected = F.collect_list(F.struct(F.col(value).alias("v"), "c"))
    return pairs.groupBy(key).agg(
        F.sort_array(F.filter(collected, lambda x: x["v"].isNotNull())).alias("vals")
    )


def _multiset_n(vals: Column) -> Column:
    return F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, x: acc + x["c"])


def _multiset_sum(vals: Column) -> Column:
    return F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x["v"] * x["c"])


def multiset_stddev(vals: Column, n: Column) -> Column:
    """Sample standard deviation of a sorted ``(v, c)`` multiset.

    Summing in value order makes the result a function of the multiset alone:
    equal multisets give bit-identical values whatever the partitioning.
    Two passes (mean, then squared deviations) keep it accurate.
    """
    mean = _multiset_sum(vals) / n
    m2 = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x["c"] * (x["v"] - mean) * (x["v"] - mean))
    # One distinct value: exactly 0, whatever the mean rounds to.
    return F.when((n >= 2) & (F.size(vals) == 1), F.lit(0.0)).when(n >= 2, F.sqrt(m2 / (n - 1)))


def rating_dispersion(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Per ``key`` (null a group): sample standard deviation and count of non-null ratings.

    ``stddev`` is null below two ratings and 0 when all are equal. Keys whose
    ratings are all null keep a row with ``n_ratings`` 0.
    """
    ms = value_multiset(ratings, key)
    n = _multiset_n(F.col("vals"))
    return ms.select(key, multiset_stddev(F.col("vals"), n).alias("stddev"), n.alias("n_ratings"))


def top_rated(ratings: DataFrame, min_count: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies among those with at least ``min_count`` rows.

    ``n_ratings`` counts all rows of a movie, null ratings included;
    ``avg_rating`` averages the non-null ones. Equal means go to the smaller
    id. One aggregation, then a bounded top-k (``TakeOrderedAndProject``).
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .where((F.col("n_ratings") >= min_count) & F.col("avg_rating").isNotNull())
    )
    best = per_movie.orderBy(F.desc("avg_rating"), F.asc("movie_id")).limit(k)
    order = Window.orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return best.select(
        F.row_number().over(order).alias("rank"), "movie_id", "n_ratings", "avg_rating"
    )
