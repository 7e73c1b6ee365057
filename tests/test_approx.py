"""Approximate measures stay within their stated error bounds of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import duckdb_result
from reelstat.operators.approx import approx_distinct
from reelstat.plans import queries


def test_movie_raters_within_bounds(spark, sf001):
    got = queries.approx_movie_raters(spark, sf001).toPandas()
    exact = duckdb_result(sf001, "SELECT movie_id, count(DISTINCT user_id) AS x FROM ratings GROUP BY movie_id")
    m = got.merge(exact, on="movie_id", how="outer")
    assert len(m) == len(exact) == len(got)
    err = (m.est_users - m.x).abs() / m.x
    assert (err <= 0.05).mean() >= 0.99 and (err <= 0.2).all()
    small = m[m.x <= 100]
    assert (small.est_users == small.x).all()


def test_a_group_takes_no_more_memory_than_it_needs(spark):
    """HyperLogLog++ holds a full sketch for every group from its first row on, too much for very many groups."""
    log = spark.range(30_000).selectExpr("id % 3 AS movie_id", "id AS user_id")
    est = approx_distinct(log, "movie_id", "user_id", name="n")
    assert "approx_count_distinct" not in est._jdf.queryExecution().executedPlan().toString()
    assert all(abs(r.n - 10_000) <= 500 for r in est.collect())


def test_yearly_distinct_users_within_three_percent(spark, sf001):
    got = queries.approx_yearly_distinct_users(spark, sf001).toPandas()
    exact = duckdb_result(
        sf001, "SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(DISTINCT user_id) AS x FROM ratings GROUP BY 1"
    )
    m = got.merge(exact, on="year", how="outer")
    assert len(m) == len(exact)
    assert ((m.est_users - m.x).abs() <= 0.03 * m.x).all()


def _rank_ok(values: np.ndarray, v: float, target: float, slack: float) -> bool:
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    return lo - slack <= target <= hi + slack


def test_median_within_rank_error(spark, sf001):
    got = queries.approx_median_movie_rating(spark, sf001).toPandas()
    raw = duckdb_result(sf001, "SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL")
    for row in got.itertuples():
        vals = np.sort(raw[raw.movie_id == row.movie_id].rating.to_numpy() if row.movie_id == row.movie_id else raw[raw.movie_id.isna()].rating.to_numpy())
        n = len(vals)
        assert n == row.n_ratings
        assert row.median_rating in vals
        assert _rank_ok(vals, row.median_rating, n / 2, 0.01 * n + 1)


def test_user_count_quantiles(spark, sf001):
    got = queries.approx_user_count_quantiles(spark, sf001).toPandas()
    counts = np.sort(duckdb_result(sf001, "SELECT count(*) AS n FROM ratings GROUP BY user_id").n.to_numpy())
    k = len(counts)
    assert list(got.q) == pytest.approx([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99])
    assert list(got.value) == sorted(got.value)
    for row in got.itertuples():
        assert row.value in counts
        assert _rank_ok(counts, row.value, row.q * k, 0.005 * k + 1)


def test_heavy_hitters(spark, sf001):
    got = queries.approx_heavy_hitter_movies(spark, sf001).toPandas()
    exact = duckdb_result(sf001, "SELECT movie_id, count(*) AS x FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1")
    n = int(duckdb_result(sf001, "SELECT count(*) AS n FROM ratings").n[0])
    must = set(exact[exact.x >= 0.01 * n].movie_id)
    never = set(exact[exact.x < 0.009 * n].movie_id)
    assert must <= set(got.movie_id) and not (never & set(got.movie_id))
    m = got.merge(exact, on="movie_id")
    assert ((m.est_rows - m.x).abs() <= 0.001 * n).all()
