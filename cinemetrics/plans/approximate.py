"""Sketch-based estimates for monitoring at scale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import approx, periods
from cinemetrics.plans.common import load
from cinemetrics.sources.tables import read_ratings
from cinemetrics.storage import new_run_dir, read_parquet_or_none


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct users in the feed."""
    return approx.approx_distinct_raters(read_ratings(spark, tables_dir))


def approx_genre_audience_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per genre token."""
    ratings, movies = load(spark, tables_dir)
    return approx.approx_genre_audience_sizes(ratings, movies)


def approx_movie_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median score of each rated catalogue movie."""
    ratings, movies = load(spark, tables_dir)
    return approx.approx_movie_median_rating(ratings, movies)


def approx_top_movies_by_watches(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Movies holding at least ``support`` of all watches, with their watch counts."""
    ratings, movies = load(spark, tables_dir)
    return approx.approx_top_movies_by_watches(ratings, movies, support)


def audience_of_any_period(spark: SparkSession, tables_dir: str, spans: list[tuple[date, date]] | None = None,
                           store: str | None = None) -> DataFrame:
    """Estimated different viewers of each genre in each span of days, both ends included.

    Without ``spans``, all calendar months, quarters and years with a watch are
    answered. The answers come from daily summaries under ``store``. They are
    written when it has none; a later run with the same store doesn't read the ratings.
    """
    path = (store or new_run_dir(spark, "audience_of_any_period")) + "/daily_viewers"
    viewers = read_parquet_or_none(spark, path, periods.DAILY_VIEWERS)
    if viewers is None or viewers.isEmpty():
        periods.daily_viewers(*load(spark, tables_dir)).write.mode("overwrite").parquet(path)
        viewers = spark.read.schema(periods.DAILY_VIEWERS).parquet(path)
    asked = (periods.calendar_periods(viewers.select("day")) if spans is None
             else spark.createDataFrame(spans, "first_day date, last_day date"))
    return periods.audience_of_periods(viewers, asked)
