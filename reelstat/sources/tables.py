"""Readers for the rating log, the movie catalogue and raw upload lines.

Every reader returns a lazy DataFrame with the canonical column names and
types, so later projections and filters reach the Parquet scan
(``ReadSchema`` / ``PushedFilters``) and only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The rating log: ``user_id, movie_id, rating, ts, ingested_at``."""
    return _typed(spark.read.parquet(path), RATINGS_SCHEMA)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalogue as stored (repeated rows kept): ``movie_id, title, genres``."""
    return _typed(spark.read.parquet(path), MOVIES_SCHEMA)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Raw upload lines, every field a string, as delivered."""
    return _typed(spark.read.parquet(path), UPLOADS_SCHEMA)


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three tables of a data folder, keyed by table name."""
    return {
        "ratings": read_ratings(spark, table_path(data_dir, "ratings")),
        "movies": read_movies(spark, table_path(data_dir, "movies")),
        "rating_uploads": read_uploads(spark, table_path(data_dir, "rating_uploads")),
    }


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered ratings CSV (``userId, movieId, rating, timestamp``), typed.

    Columns are found by name, case-insensitively. Malformed values become
    null instead of failing the job, so one bad line cannot stop a load.
    ``ingested_at`` is null: a CSV export carries no arrival time.
    """
    raw = spark.read.option("header", "true").csv(path)
    names = {c.lower(): c for c in raw.columns}

    def field(name: str) -> Column:
        return F.col(f"`{names[name.lower()]}`")

    return raw.select(
        F.trim(field("userId")).try_cast("bigint").alias("user_id"),
        F.trim(field("movieId")).try_cast("bigint").alias("movie_id"),
        F.trim(field("rating")).try_cast("double").alias("rating"),
        F.trim(field("timestamp")).try_cast("bigint").alias("ts"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered movie catalogue CSV (``movieId, title, genres``), typed."""
    raw = spark.read.option("header", "true").option("escape", '"').csv(path)
    names = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.trim(F.col(f"`{names['movieid']}`")).try_cast("bigint").alias("movie_id"),
        F.col(f"`{names['title']}`").alias("title"),
        F.col(f"`{names['genres']}`").alias("genres"),
    )
