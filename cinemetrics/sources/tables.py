"""Typed readers for the stored Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads use the fixed
schemas of :mod:`cinemetrics.schemas`, so Catalyst can prune columns and push
filters into the Parquet scan without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A stored table read with its fixed schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue as stored: ``movie_id, title, genres`` (copies included)."""
    return read_table(spark, tables_dir, "movies", schemas.MOVIES)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings feed: ``user_id, movie_id, rating, rated_at``."""
    return read_table(spark, tables_dir, "ratings", schemas.RATINGS)


def read_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log of the service."""
    return read_table(spark, tables_dir, "lookups", schemas.LOOKUPS)


def read_rating_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered ratings CSV files."""
    return read_table(spark, tables_dir, "rating_csv_lines", schemas.CSV_LINES)


def read_movie_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered catalogue CSV files."""
    return read_table(spark, tables_dir, "movie_csv_lines", schemas.CSV_LINES)
