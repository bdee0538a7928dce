"""Helpers shared by the jobs: loading the two core tables and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.sources.tables import read_movies, read_ratings
from cinemetrics.storage import write_table

__all__ = ["load", "write_table"]


def load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(ratings, movies)`` read with their fixed schemas."""
    return read_ratings(spark, tables_dir), read_movies(spark, tables_dir)
