"""Lineage cuts and the size-checked broadcast."""

from __future__ import annotations

from reelstat.session import broadcast_budget, broadcast_if_small, checkpoint_dir, cut_lineage, dealt


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_budget(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    budget = broadcast_budget(spark)
    assert budget > 0
    hinted = big.join(broadcast_if_small(small, 10, 16), "k")
    assert "BroadcastHashJoin" in plan_text(hinted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = big.join(broadcast_if_small(small, budget, 16), "k")
        assert "BroadcastHashJoin" not in plan_text(plain)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df)
    assert cut.count() == 100
    assert "Scan ExistingRDD" in plan_text(cut) or "LogicalRDD" in cut._jdf.queryExecution().optimizedPlan().toString()
    assert checkpoint_dir(spark)


def test_tasks_are_dealt_a_bounded_number_of_rows(spark):
    parts = dealt(spark.range(20_000), "id", rows=100).rdd.glom().map(len).collect()
    assert sum(parts) == 20_000 and max(parts) < 200
