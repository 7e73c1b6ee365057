"""Physical plans: pruned scans, pushed filters, no cartesian products, bounded Python."""

from __future__ import annotations

import pytest

from reelstat.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(queries.movie_rating_counts(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_top_rated_pushes_the_null_filter_and_limits_early(spark, sf001):
    plan = plan_text(queries.top_rated_movies(spark, sf001))
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_early_ratings_limit_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(queries.early_ratings(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    [
        "yearly_top_rated",
    ],
)
def test_no_cartesian_products_or_python(spark, sf001, name):
    plan = plan_text(getattr(queries, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
