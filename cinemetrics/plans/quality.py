"""Data-quality reports and feed clean-up jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import catalogue, quality
from cinemetrics.plans.common import load, write_table
from cinemetrics.sources.tables import read_movies, read_ratings

CATALOGUE_QUALITY_REPORT_SQL = r"""
SELECT 'repeated_row' AS "check", CAST(coalesce((SELECT sum(c - 1) FROM (SELECT count(*) AS c FROM movies
  GROUP BY movie_id, title, genres)), 0) AS BIGINT) AS row_count
UNION ALL SELECT 'shared_title', CAST(coalesce((SELECT sum(n) FROM (SELECT count(DISTINCT movie_id) AS n
  FROM movies GROUP BY title) WHERE n >= 2), 0) AS BIGINT)
UNION ALL SELECT 'null_genres', (SELECT count(*) FROM movies WHERE genres IS NULL)
UNION ALL SELECT 'no_year', (SELECT count(*) FROM movies
  WHERE NOT regexp_matches(rtrim(title), '\((\d{4})(?:-\d{4})?\)\z'))
UNION ALL SELECT 'outer_space', (SELECT count(*) FROM movies WHERE starts_with(title, ' ') OR ends_with(title, ' '))
UNION ALL SELECT 'odd_token', (SELECT count(*) FROM movies WHERE genres IS NOT NULL AND len(list_filter(
  string_split(genres, '|'), lambda t: t <> '(no genres listed)' AND (t = '' OR contains(t, ' ')
  OR (lower(t[1]) = t[1] AND upper(t[1]) <> t[1])))) > 0)
"""

RATINGS_QUALITY_REPORT_SQL = r"""
SELECT 'null_movie_id' AS "check", (SELECT count(*) FROM ratings WHERE movie_id IS NULL) AS row_count
UNION ALL SELECT 'unknown_movie', (SELECT count(*) FROM ratings WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM movies))
UNION ALL SELECT 'null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)
UNION ALL SELECT 'off_grid_rating', (SELECT count(*) FROM ratings WHERE rating IS NOT NULL
  AND NOT (rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2))
UNION ALL SELECT 'null_rated_at', (SELECT count(*) FROM ratings WHERE rated_at IS NULL)
UNION ALL SELECT 'exact_repeat', CAST(coalesce((SELECT sum(c - 1) FROM (SELECT count(*) AS c FROM ratings
  GROUP BY user_id, movie_id, rating, rated_at)), 0) AS BIGINT)
UNION ALL SELECT 're_rating', CAST(coalesce((SELECT sum(c - 1) FROM (SELECT count(*) AS c FROM ratings
  WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id)), 0) AS BIGINT)
"""

DEDUPE_RATINGS_SQL = ("SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings "
                      "GROUP BY user_id, movie_id, rating, rated_at")

CURRENT_RATINGS_SQL = ("SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE movie_id IS NOT NULL "
                       "QUALIFY row_number() OVER (PARTITION BY user_id, movie_id "
                       "ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1")


def catalogue_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows failing each of the six data-quality checks."""
    return catalogue.catalogue_quality_report(read_movies(spark, tables_dir))


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows failing each of the seven data-quality checks."""
    ratings, movies = load(spark, tables_dir)
    return quality.ratings_quality_report(ratings, movies)


def dedupe_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated ratings table and return it."""
    return write_table(spark, quality.dedupe_ratings(read_ratings(spark, tables_dir)), "dedupe_ratings", out_dir)


def current_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-ratings table, keyed by user and movie, and return it."""
    return write_table(spark, quality.current_ratings(read_ratings(spark, tables_dir)), "current_ratings", out_dir)
