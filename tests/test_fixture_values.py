"""Operators on a small hand-built rating log, against values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import fixture_movies, fixture_ratings
from reelstat.operators import cohorts, summary


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_counts_and_mean_counts(spark):
    r = fixture_ratings(spark)
    assert rows(summary.rating_counts(r, "movie_id"), "movie_id", "n_ratings") == [(10, 4), (20, 3), (30, 2), (40, 1)]
    assert rows(summary.rating_counts(r, "user_id"), "user_id", "n_ratings") == [(1, 4), (2, 3), (3, 2), (4, 1)]
    mc = summary.mean_count(r, "movie_id").first()
    assert mc["mean_count"] == 2.5 and mc["n_groups"] == 4


def test_means_and_histograms(spark):
    r = fixture_ratings(spark)
    means = dict(rows(summary.mean_ratings(r, "movie_id"), "movie_id", "avg_rating"))
    assert means == {10: 3.0, 20: 4.0, 30: 2.5, 40: 0.5}
    user_means = dict(rows(summary.mean_ratings(r, "user_id"), "user_id", "avg_rating"))
    assert user_means == {1: 2.75, 2: 3.5, 3: 3.0, 4: 2.0}
    hist = rows(summary.mean_rating_histogram(r, "movie_id"), "bin", "label", "total_ratings")
    assert hist == [(0.5, "0.5", 1), (2.5, "2.5", 2), (3.0, "3.0", 4), (4.0, "4.0", 3)]
    uhist = rows(summary.mean_rating_histogram(r, "user_id"), "bin", "total_ratings")
    assert uhist == [(2.0, 1), (2.5, 4), (3.0, 2), (3.5, 3)]


def test_top_rated_with_small_threshold(spark):
    top = rows(summary.top_rated(fixture_ratings(spark), min_count=2, k=2), "rank", "movie_id", "n_ratings", "avg_rating")
    assert top == [(1, 20, 3, 4.0), (2, 10, 4, 3.0)]


def test_early_cohorts_numeric_and_text_order(spark):
    r = fixture_ratings(spark)
    c = {m: (a, k) for m, a, k in rows(cohorts.early_cohorts(r, first_n=2, min_count=2), "movie_id", "early_avg", "cohort")}
    assert c == {10: (4.5, "high"), 20: (3.5, "high"), 30: (2.5, "low")}
    s = {m: (a, k) for m, a, k in rows(cohorts.early_cohorts(r, first_n=2, min_count=2, order="string"), "movie_id", "early_avg", "cohort")}
    assert s == {10: (1.5, "low"), 20: (4.25, "high"), 30: (2.5, "low")}
    early = cohorts.early_ratings(r, first_n=2, min_count=2)
    assert early.count() == 6


def test_cohort_persistence_and_yearly_counts(spark):
    r = fixture_ratings(spark)
    c = cohorts.early_cohorts(r, first_n=2, min_count=2)
    p = cohorts.cohort_persistence(c).first()
    assert (p["n_high"], p["n_still_high"], p["ratio"]) == (2, 1, 0.5)
    y = {yr: (h, lo) for yr, h, lo in rows(cohorts.cohort_yearly_counts(r, c), "year", "high_count", "low_count")}
    assert y == {1999: (1, 0), 2000: (1, 0), 2001: (2, 1), 2002: (1, 1), 2003: (2, 0)}


def test_no_high_movie_gives_null_ratio(spark):
    r = fixture_ratings(spark, [(1, 10, 1.0, 100), (2, 10, 1.0, 200)])
    p = cohorts.cohort_persistence(cohorts.early_cohorts(r, first_n=2, min_count=2)).first()
    assert p["n_high"] == 0 and p["ratio"] is None


def test_null_rating_counts_as_a_row_but_not_a_rating(spark):
    r = fixture_ratings(spark, [(1, 10, None, 100), (2, 10, 4.0, 200), (3, None, 2.0, 300)])
    counts = dict(rows(summary.rating_counts(r, "movie_id"), "movie_id", "n_ratings"))
    assert counts == {10: 2, None: 1}
    means = {m: (a, n) for m, a, n in rows(summary.mean_ratings(r, "movie_id"), "movie_id", "avg_rating", "n_ratings")}
    assert means[10] == (4.0, 1) and means[None] == (2.0, 1)
    top = summary.top_rated(r, min_count=1, k=5).collect()
    assert [t["movie_id"] for t in top] == [10]


def test_large_user_ids_stay_distinct(spark):
    r = fixture_ratings(spark, [(16777216, 10, 4.0, 100), (16777217, 10, 2.0, 200)])
    assert summary.rating_counts(r, "user_id").count() == 2


def test_equal_multisets_give_identical_stddev(spark):
    # The same five ratings in two movies, spread over many partitions.
    vals = [0.5, 5.0, 3.5, 3.5, 1.0]
    data = [(i, 1, v, i) for i, v in enumerate(vals)] + [(i + 100, 2, v, i) for i, v in enumerate(reversed(vals))]
    r = fixture_ratings(spark, data).repartition(7)
    d = dict(rows(summary.rating_dispersion(r, "movie_id"), "movie_id", "stddev"))
    assert d[1] == d[2]
    assert d[1] == pytest.approx(float(np.std(vals, ddof=1)))


def test_results_do_not_depend_on_partitioning(spark):
    r = fixture_ratings(spark)
    a = sorted(rows(cohorts.early_cohorts(r, first_n=2, min_count=2), "movie_id", "early_avg"))
    b = sorted(rows(cohorts.early_cohorts(r.repartition(5), first_n=2, min_count=2), "movie_id", "early_avg"))
    assert a == b


def test_histogram_totals_equal_non_null_ratings(spark):
    r = fixture_ratings(spark)
    total = summary.mean_rating_histogram(r, "movie_id").agg(F.sum("total_ratings")).first()[0]
    assert total == r.where(F.col("rating").isNotNull()).count()
    assert math.isclose(total, 10)
    assert fixture_movies(spark).count() == 5
