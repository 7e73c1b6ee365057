"""Yearly trend and early-rating cohorts.

A movie's early ratings are its first ``first_n`` rows in time order. The
per-movie ``row_number`` window is filtered directly above itself, so
Catalyst plans a partial ``WindowGroupLimit`` before the shuffle: each input
partition keeps at most ``first_n`` rows per movie, and the hot movie never
sends more than ``first_n`` rows per partition to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.functions.columns import utc_year_of_epoch

HIGH_THRESHOLD = 3.5
FIRST_N = 20
MIN_COUNT = 10


def yearly_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year of ``ts`` (null ts a null year): mean and count of non-null ratings."""
    return (
        ratings.groupBy(utc_year_of_epoch(F.col("ts")).alias("year"))
        .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
        .orderBy(F.asc_nulls_first("year"))
    )


def _time_key(order: str) -> Column:
    if order == "numeric":
        return F.asc_nulls_first("ts")
    if order == "string":
        # Epoch seconds compared as decimal text: 999999999 sorts after 1000000000.
        return F.asc_nulls_first(F.col("ts").cast("string"))
    raise ValueError(f"order must be 'numeric' or 'string', not {order!r}")


def early_ratings(
    ratings: DataFrame,
    first_n: int = FIRST_N,
    min_count: int = MIN_COUNT,
    order: str = "numeric",
    tie_break_arrival: bool = True,
) -> DataFrame:
    """The first ``first_n`` rows of every movie with at least ``min_count`` non-null ratings.

    Rows, null ratings and exact repeats included, are ordered by time
    (``ts`` numerically, or as text with ``order='string'``), null first,
    then ``user_id``, then ``rating`` null first, then ``ingested_at``.
    ``rank`` numbers them from 1.
    """
    eligible = _movie_stats(ratings).where(F.col("n_nonnull") >= min_count).select("movie_id")
    return first_rows(ratings, first_n, order, tie_break_arrival).join(
        eligible, "movie_id", "left_semi"
    )


def _movie_stats(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("n_nonnull"), F.avg("rating").alias("final_avg"))
    )


def first_rows(ratings: DataFrame, first_n: int | Column, order: str = "numeric", tie_break_arrival: bool = False) -> DataFrame:
    """Each movie's first ``first_n`` rows in time order, numbered by ``rank`` (see :func:`early_ratings`)."""
    sort_keys = [_time_key(order), F.asc("user_id"), F.asc_nulls_first("rating")]
    if tie_break_arrival:
        sort_keys.append(F.asc("ingested_at"))
    w = Window.partitionBy("movie_id").orderBy(*sort_keys)
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= first_n)
        .select("movie_id", "rank", "user_id", "rating", "ts", "ingested_at")
    )


def cohort_of(avg: Column, threshold: float = HIGH_THRESHOLD) -> Column:
    """'high' at or above the threshold, 'low' below, null for a null mean."""
    return F.when(avg >= threshold, F.lit("high")).when(avg < threshold, F.lit("low"))


def early_cohorts(
    ratings: DataFrame,
    first_n: int = FIRST_N,
    min_count: int = MIN_COUNT,
    threshold: float = HIGH_THRESHOLD,
    order: str = "numeric",
) -> DataFrame:
    """Per eligible movie: early mean and count, cohort, and all-time mean.

    Eligibility and the all-time mean come from one per-movie aggregation;
    the early mean from the bounded per-movie top-``first_n``.
    """
    early = (
        first_rows(ratings, first_n, order, tie_break_arrival=False)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("early_avg"), F.count("rating").alias("n_early"))
    )
    stats = _movie_stats(ratings).where(F.col("n_nonnull") >= min_count)
    return early.join(stats, "movie_id").select(
        "movie_id",
        "early_avg",
        "n_early",
        cohort_of(F.col("early_avg"), threshold).alias("cohort"),
        "final_avg",
    )


def cohort_persistence(cohorts: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """One row: high movies, those whose all-time mean stays at or above the threshold, and the ratio."""
    high = F.col("cohort") == "high"
    return cohorts.agg(
        F.count_if(high).alias("n_high"),
        F.count_if(high & (F.col("final_avg") >= threshold)).alias("n_still_high"),
    ).select(
        "n_high",
        "n_still_high",
        F.when(F.col("n_high") > 0, F.col("n_still_high") / F.col("n_high")).alias("ratio"),
    )


def cohort_summary(cohorts: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """One row: high and low counts, still-high count and ratio."""
    high = F.col("cohort") == "high"
    return cohorts.agg(
        F.count_if(high).alias("n_high"),
        F.count_if(F.col("cohort") == "low").alias("n_low"),
        F.count_if(high & (F.col("final_avg") >= threshold)).alias("n_still_high"),
    ).select(
        "n_high",
        "n_low",
        "n_still_high",
        F.when(F.col("n_high") > 0, F.col("n_still_high") / F.col("n_high")).alias("ratio"),
    )


def cohort_yearly_counts(ratings: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per UTC year of ``ts``: all rating rows of high and of low cohort movies.

    The log is first reduced to counts per (movie, year), so the join with
    the per-movie cohort table moves movie-year counts, not rating rows.
    """
    per_movie_year = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", utc_year_of_epoch(F.col("ts")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = cohorts.where(F.col("cohort").isNotNull()).select("movie_id", "cohort")
    return (
        per_movie_year.join(labelled, "movie_id")
        .groupBy("year")
        .agg(
            F.sum(F.when(F.col("cohort") == "high", F.col("n")).otherwise(0)).cast("bigint").alias("high_count"),
            F.sum(F.when(F.col("cohort") == "low", F.col("n")).otherwise(0)).cast("bigint").alias("low_count"),
        )
        .orderBy(F.asc_nulls_first("year"))
    )


def cohort_transitions(cohorts: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Movies per (early cohort, all-time cohort) pair."""
    final_cohort = F.when(F.col("final_avg") >= threshold, "high").otherwise("low")
    return (
        cohorts.where(F.col("cohort").isNotNull())
        .groupBy("cohort", final_cohort.alias("final_cohort"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
        .orderBy("cohort", "final_cohort")
    )


def yearly_top_rated(ratings: DataFrame, min_count: int = 20, k: int = 10) -> DataFrame:
    """Per UTC year: the ``k`` best-rated movies with at least ``min_count`` rows that year."""
    per = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_year_of_epoch(F.col("ts")).alias("year"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .where((F.col("n_ratings") >= min_count) & F.col("avg_rating").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "movie_id", "n_ratings", "avg_rating")
    )
