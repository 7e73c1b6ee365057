"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which take a few
bytes for a small group and a few kilobytes at most, so a task can meet very
many groups; groups whose estimate is small are recounted exactly, so small
groups carry no estimation error. Quantiles use ``percentile_approx`` (a mergeable
quantile summary with rank error 1/accuracy).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Deciles and the 99th percentile.
USER_COUNT_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)


def approx_distinct(
    df: DataFrame,
    key,
    value: str,
    rsd: float = 0.01,
    exact_below: int = 200,
    name: str = "est",
) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` group (null key a group), at least 1.

    Groups estimated at ``exact_below`` or less are recounted exactly from
    their own rows, a bounded amount of work per group.
    """
    key_col = key if not isinstance(key, str) else F.col(key)
    keyed = df.select(key_col.alias("k"), F.col(value).alias("v"))
    size = math.ceil(2 * math.log2(1.04 / rsd))
    est = keyed.groupBy("k").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", size)).alias("e"))
    small = est.where(F.col("e") <= exact_below).select(F.col("k").alias("sk"))
    exact = (
        keyed.join(small, keyed["k"].eqNullSafe(small["sk"]), "left_semi")
        .groupBy("k")
        .agg(F.count_distinct("v").alias("x"))
        .withColumnRenamed("k", "xk")
    )
    return est.join(exact, est["k"].eqNullSafe(exact["xk"]), "left").select(
        F.col("k"), F.greatest(F.coalesce(F.col("x"), F.col("e")), F.lit(1)).cast("bigint").alias(name)
    )


def approx_median(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per ``key`` with a non-null value: an approximate median value and the exact count."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(
            F.percentile_approx(value, 0.5, accuracy).alias("median_rating"),
            F.count(F.lit(1)).alias("n_ratings"),
        )
    )


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per ``q``: an approximate ``q``-quantile of ``value``, non-decreasing in ``q``."""
    qs = list(qs)
    arr = df.agg(F.percentile_approx(value, qs, accuracy).alias("vals"))
    return arr.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact from one partially aggregated grouping, so the
    estimates carry no error; the row total comes from the file footers.
    """
    total = df.count()
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .where(F.col("est_rows") >= F.lit(share * total))
    )
