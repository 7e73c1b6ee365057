"""Named jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the ``ratings``, ``movies``
or ``rating_uploads`` table of that folder and returns a lazy DataFrame with
the job's documented columns. The caller decides whether to show, collect
or write it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reelstat.functions.columns import utc_year_of_epoch
from reelstat.operators import (
    approx,
    cohorts,
    core,
    drift,
    duplicates,
    genres,
    privacy,
    retention,
    sittings,
    summary,
)
from reelstat.plans.reports import Report
from reelstat.session import checkpoint_dir, stored
from reelstat.sources.tables import read_movies, read_ratings, read_uploads, table_path


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(data_dir, "ratings"))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movies(spark, table_path(data_dir, "movies"))


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_uploads(spark, table_path(data_dir, "rating_uploads"))


# Counts, means and distributions


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie (null id a group), most-rated first."""
    return summary.rating_counts(_ratings(spark, data_dir), "movie_id")


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per user, most active first."""
    return summary.rating_counts(_ratings(spark, data_dir), "user_id")


def mean_count_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating rows per movie group and the number of groups."""
    return summary.mean_count(_ratings(spark, data_dir), "movie_id")


def mean_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating rows per user and the number of users."""
    return summary.mean_count(_ratings(spark, data_dir), "user_id")


def movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-null ratings per movie."""
    return summary.mean_ratings(_ratings(spark, data_dir), "movie_id")


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-null ratings per user."""
    return summary.mean_ratings(_ratings(spark, data_dir), "user_id")


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies binned by mean rating in half stars, with the ratings behind each bin."""
    return summary.mean_rating_histogram(_ratings(spark, data_dir), "movie_id", count_name="n_movies")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users binned by mean rating in half stars, with the ratings behind each bin."""
    return summary.mean_rating_histogram(_ratings(spark, data_dir), "user_id", count_name="n_users")


def movie_rating_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each movie's ratings beside their count."""
    return summary.rating_dispersion(_ratings(spark, data_dir), "movie_id")


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies among those rated at least twenty times."""
    return summary.top_rated(_ratings(spark, data_dir))


# Dispersion against popularity


# Yearly trend and cohorts


def early_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty ratings in time order of every movie with at least ten ratings."""
    return cohorts.early_ratings(_ratings(spark, data_dir))


def early_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High or low label of each eligible movie by the mean of its first twenty ratings."""
    return cohorts.early_cohorts(_ratings(spark, data_dir))


def early_cohorts_string_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early cohorts with rating times ordered as text."""
    return cohorts.early_cohorts(_ratings(spark, data_dir), order="string")


def cohort_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of initially high movies whose all-time mean stays high."""
    return cohorts.cohort_persistence(cohorts.early_cohorts(_ratings(spark, data_dir)))


def cohort_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per year of initially high and initially low movies."""
    r = _ratings(spark, data_dir)
    return cohorts.cohort_yearly_counts(r, cohorts.early_cohorts(r))


def cohort_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per (early cohort, all-time cohort)."""
    return cohorts.cohort_transitions(cohorts.early_cohorts(_ratings(spark, data_dir)))


def yearly_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten best-rated movies rated at least twenty times that year."""
    return cohorts.yearly_top_rated(_ratings(spark, data_dir))


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per genre and UTC calendar year."""
    return genres.genre_yearly_trend(_ratings(spark, data_dir), _movies(spark, data_dir))


def user_genre_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that each user rates above or below what the movies and the user's other ratings suggest."""
    return genres.user_genre_tastes(_ratings(spark, data_dir), _movies(spark, data_dir))


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies listed under several ids, with their own and their pooled ratings."""
    return duplicates.duplicate_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings among users and movies that all have at least ten of them."""
    return core.core_ratings(_ratings(spark, data_dir))


def rating_session_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating by position in a sitting, beside the movies' usual means; every sitting is written to ``sittings``."""
    report = Report(spark, "rating_session_report", out_dir)
    placed = stored(sittings.sitting_positions(_ratings(spark, data_dir)), "sitting-positions")
    report.write(sittings.sittings(placed), "sittings")
    return sittings.position_means(placed)


def privacy_risk_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many facts about their ratings single each user out; the number of users per answer is logged and written as ``users_by_facts_needed``."""
    report = Report(spark, "privacy_risk_report", out_dir)
    users = report.write(privacy.privacy_risk(_ratings(spark, data_dir)), "user_privacy_risk")
    report.measure(users.groupBy("facts_needed").agg(F.count("*").alias("n_users")), "users_by_facts_needed")
    return users


def rating_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by position in each movie's history, beside the all-time mean."""
    return drift.rating_order_drift(_ratings(spark, data_dir))


# User activity


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users who started in each month that still rate in later months."""
    return retention.user_retention(_ratings(spark, data_dir))


# Quality and current state


# Uploads


# Densities and curves


# Approximate measures


def approx_movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie; movies with few raters are counted exactly."""
    est = approx.approx_distinct(_ratings(spark, data_dir), "movie_id", "user_id", rsd=0.01, name="est_users")
    return est.withColumnRenamed("k", "movie_id")


def approx_yearly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC calendar year."""
    r = _ratings(spark, data_dir)
    est = approx.approx_distinct(r, utc_year_of_epoch(F.col("ts")), "user_id", rsd=0.005, name="est_users")
    return est.select(F.col("k").alias("year"), "est_users")


def approx_median_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie within a bounded rank error."""
    return approx.approx_median(_ratings(spark, data_dir), "movie_id", "rating")


def approx_user_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and 99th percentile of ratings per user."""
    counts = _ratings(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return approx.approx_quantiles(counts, "n_ratings", approx.USER_COUNT_QUANTILES)


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least one percent of all rating rows."""
    return approx.heavy_hitters(_ratings(spark, data_dir), "movie_id", 0.01)


# Movie-by-user matrix


# The whole study
