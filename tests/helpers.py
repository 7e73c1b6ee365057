"""Small helpers: the hand-built fixture tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

# A tiny rating log: four users, four rated movies, times on both sides of
# 2001-09-09 so that 9- and 10-digit epoch seconds meet.
FIXTURE_RATINGS = [
    (1, 10, 5.0, 946684799),
    (2, 10, 4.0, 999999999),
    (3, 10, 1.0, 1000000000),
    (4, 10, 2.0, 1041379200),
    (1, 20, 3.5, 946684800),
    (2, 20, 3.5, 1009843200),
    (3, 20, 5.0, 1041379200),
    (1, 30, 2.0, 978307200),
    (2, 30, 3.0, 1009843200),
    (1, 40, 0.5, 1041379200),
]
FIXTURE_MOVIES = [
    (10, "Harbour, The (1999)", "Drama"),
    (20, "Second Light (2000)", "Comedy|Drama"),
    (30, "Third Rail (2001)", "Action"),
    (40, "Lone Vote (2003)", "Horror"),
    (50, "Never Rated (2003)", "Documentary"),
]
ARRIVAL = dt.datetime(2005, 1, 1, tzinfo=dt.timezone.utc)


def fixture_ratings(spark: SparkSession, rows=None) -> DataFrame:
    rows = FIXTURE_RATINGS if rows is None else rows
    full = [r if len(r) == 5 else (*r, ARRIVAL) for r in rows]
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def fixture_movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FIXTURE_MOVIES, MOVIES_SCHEMA)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ratings", "movies", "rating_uploads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within tolerance."""
    assert list(got.columns) == list(want.columns)
    cols = list(want.columns)
    g = sorted((tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want[cols].itertuples(index=False, name=None)), key=_sort_key)
    assert len(g) == len(w), f"row counts {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {a} / {b}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x!r} vs {y!r}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {a} / {b}"
