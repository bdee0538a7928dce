"""Catalogue search jobs and the service's listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import catalogue, history, listing
from cinemetrics.plans.common import load
from cinemetrics.sources.sinks import write_json_rows, write_listing_page
from cinemetrics.sources.tables import read_movies

# Default arguments: the searches the service's own demo runs.
YEAR = "2000"
GENRE = "Comedy"
GENRES = ["Action", "Comedy", "Drama", "Romance", "Horror", "Thriller"]
PREVIEW_USER = 1
PREVIEW_N = 20

CATALOGUE_CTE = "WITH m AS (SELECT DISTINCT movie_id, title, genres FROM movies)"

MOVIES_BY_YEAR_SQL = f"{CATALOGUE_CTE} SELECT title FROM m WHERE contains(title, '(' || '{YEAR}')"
MOVIES_IN_GENRE_SQL = f"{CATALOGUE_CTE} SELECT title FROM m WHERE contains(genres, '{GENRE}')"
MOVIES_IN_GENRES_SQL = (
    f"{CATALOGUE_CTE} SELECT g.genre, m.title FROM m, "
    "(VALUES ('Action'), ('Comedy'), ('Drama'), ('Romance'), ('Horror'), ('Thriller')) g(genre) "
    "WHERE contains(m.genres, g.genre)")
JSON_ROWS_SQL = (f"{CATALOGUE_CTE} SELECT CAST(json_object('title', title) AS VARCHAR) AS json_row "
                 f"FROM m WHERE contains(title, '(' || '{YEAR}')")
NUMBERED_LISTING_SQL = (f"{CATALOGUE_CTE} SELECT CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS row_no, title "
                        f"FROM m WHERE contains(title, '(' || '{YEAR}')")
PREVIEW_ROWS_SQL = (f"{CATALOGUE_CTE} SELECT r.user_id, m.title FROM ratings r JOIN m USING (movie_id) "
                    f"WHERE r.user_id = {PREVIEW_USER} ORDER BY m.title LIMIT {PREVIEW_N}")
YEAR_LISTING_PAGE_SQL = (
    f"{CATALOGUE_CTE} SELECT CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS row_no, title, "
    f"CAST(json_object('title', title) AS VARCHAR) AS json_row FROM m WHERE contains(title, '(' || '{YEAR}')")
GENRE_LISTING_PAGE_SQL = (
    f"{CATALOGUE_CTE} SELECT CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS row_no, title, "
    f"CAST(json_object('title', title) AS VARCHAR) AS json_row FROM m WHERE contains(genres, '{GENRE}')")
RELEASE_YEARS_SQL = (
    f"{CATALOGUE_CTE} SELECT movie_id, title, CAST(NULLIF(regexp_extract(rtrim(title), "
    r"'\((\d{4})(?:-\d{4})?\)\z', 1), '') AS INTEGER) AS release_year FROM m")
DUPLICATE_TITLES_SQL = (
    f"{CATALOGUE_CTE} SELECT title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids "
    "FROM m GROUP BY title HAVING count(*) >= 2")
GENRE_CATALOGUE_COUNTS_SQL = (
    f"{CATALOGUE_CTE} SELECT genre, count(*) AS movie_count FROM ("
    "SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre FROM m) "
    "GROUP BY genre")
UNRATED_MOVIES_SQL = (
    f"{CATALOGUE_CTE} SELECT movie_id, title, genres FROM m "
    "WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)")


def movies_by_year(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Catalogue titles containing "(" followed by the year text."""
    return catalogue.movies_by_year(read_movies(spark, tables_dir), year)


def movies_in_genre(spark: SparkSession, tables_dir: str, genre: str = GENRE) -> DataFrame:
    """Catalogue titles whose genre list contains the text."""
    return catalogue.movies_in_genre(read_movies(spark, tables_dir), genre)


def movies_in_genres(spark: SparkSession, tables_dir: str, genres=tuple(GENRES)) -> DataFrame:
    """The genre search for a list of texts in one scan, labelled by text."""
    return catalogue.movies_in_genres(read_movies(spark, tables_dir), genres)


def json_rows(spark: SparkSession, tables_dir: str, year: str = YEAR, out_dir: str | None = None) -> DataFrame:
    """A year search as JSON object texts, written as text lines to a folder."""
    rows = listing.json_rows(catalogue.movies_by_year(read_movies(spark, tables_dir), year))
    return write_json_rows(spark, rows, "json_rows", out_dir)


def preview_rows(spark: SparkSession, tables_dir: str, user_id: int = PREVIEW_USER, n: int = PREVIEW_N) -> DataFrame:
    """The first n titles of a user's history in title order."""
    ratings, movies = load(spark, tables_dir)
    return listing.preview_rows(history.user_movies(ratings, movies, user_id), n)


def numbered_listing(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """A year search numbered from 1 in title order."""
    return listing.numbered_listing(catalogue.movies_by_year(read_movies(spark, tables_dir), year))


def year_listing_page(spark: SparkSession, tables_dir: str, year: str = YEAR, out_dir: str | None = None) -> DataFrame:
    """The year page: read the catalogue, search, number, emit JSON rows, write them."""
    page = listing.listing_page(catalogue.movies_by_year(read_movies(spark, tables_dir), year))
    return write_listing_page(spark, page, "year_listing_page", out_dir)


def genre_listing_page(spark: SparkSession, tables_dir: str, genre: str = GENRE,
                       out_dir: str | None = None) -> DataFrame:
    """The genre page: read the catalogue, search, number, emit JSON rows, write them."""
    page = listing.listing_page(catalogue.movies_in_genre(read_movies(spark, tables_dir), genre))
    return write_listing_page(spark, page, "genre_listing_page", out_dir)


def movie_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year of every catalogue movie, from the end of its title."""
    return catalogue.movie_release_years(read_movies(spark, tables_dir))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that two or more movie ids carry."""
    return catalogue.duplicate_titles(read_movies(spark, tables_dir))


def genre_catalogue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies per genre token."""
    return catalogue.genre_catalogue_counts(read_movies(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies nobody rated."""
    ratings, movies = load(spark, tables_dir)
    return catalogue.unrated_movies(movies, ratings)

