"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar values are derived from epoch arithmetic, which makes them UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# A rating reaching the log more than this many seconds after it was made is late.
LATE_AFTER_SECONDS = 30 * SECONDS_PER_DAY

# The star scale: 0.5 to 5.0 in half-star steps.
SCALE_LOW = 0.5
SCALE_HIGH = 5.0


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column (null stays null)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year_of_epoch(seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds column, as int."""
    return F.year(utc_date_of_epoch(seconds))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    day = F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return F.date_from_unix_date(day.cast("int"))


def delay_micros(ingested_at: Column, ts_seconds: Column) -> Column:
    """Microseconds from the rating time to its arrival in the log."""
    return F.unix_micros(ingested_at) - ts_seconds * F.lit(MICROS_PER_SECOND)


def is_late(ingested_at: Column, ts_seconds: Column) -> Column:
    """True when a rating arrived more than 30 days after it was made."""
    return ts_seconds.isNotNull() & (
        delay_micros(ingested_at, ts_seconds) > F.lit(LATE_AFTER_SECONDS * MICROS_PER_SECOND)
    )


def on_scale(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; null for a null rating."""
    doubled = rating * F.lit(2.0)
    return (rating >= F.lit(SCALE_LOW)) & (rating <= F.lit(SCALE_HIGH)) & (doubled == F.floor(doubled))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fraction: 3.5 gives 3.0, -1.5 gives -1.0."""
    return value.cast("bigint").cast("double")


def bin_label(bin_value: Column) -> Column:
    """A bin written with exactly one decimal and no grouping, such as '3.5'."""
    return F.format_string("%.1f", bin_value)


def floor_bin(value: Column, width: float) -> Column:
    """Lower edge of the ``width``-wide bin holding ``value``."""
    return F.floor(value / F.lit(width)) * F.lit(width)
