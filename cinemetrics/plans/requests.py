"""Jobs answering the service's request log in one batch, route by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import lookups as ops
from cinemetrics.operators import suggestions, title_search
from cinemetrics.plans.common import load, write_table
from cinemetrics.plans.movies import STATS_CTE
from cinemetrics.plans.search import CATALOGUE_CTE
from cinemetrics.plans.users import PROFILES_CTE, WATCHED_CTE
from cinemetrics.sources.tables import read_lookups, read_movies

LOOKUP_MOVIES_BY_YEAR_SQL = (
    f"{CATALOGUE_CTE} SELECT q.lookup_id, m.title FROM lookups q JOIN m ON contains(m.title, '(' || q.year) "
    "WHERE q.route = 'movies_by_year' AND q.year IS NOT NULL")
LOOKUP_MOVIES_IN_GENRE_SQL = (
    f"{CATALOGUE_CTE} SELECT q.lookup_id, m.title FROM lookups q JOIN m ON contains(m.genres, q.genre) "
    "WHERE q.route = 'movies_in_genre' AND q.genre IS NOT NULL")
LOOKUP_MOVIE_STATS_SQL = (
    f"{STATS_CTE} SELECT q.lookup_id, s.movie_id, s.title, s.avg_rating, s.watch_count FROM lookups q "
    "JOIN stats s ON s.movie_id = q.movie_id WHERE q.route = 'movie_by_id' AND q.movie_id IS NOT NULL "
    "UNION ALL SELECT q.lookup_id, s.movie_id, s.title, s.avg_rating, s.watch_count FROM lookups q "
    "JOIN stats s ON s.title = q.title WHERE q.route = 'movie_by_title' AND q.title IS NOT NULL")
LOOKUP_USER_COUNTS_SQL = (
    f"{WATCHED_CTE} SELECT q.lookup_id, q.user_id, count(*) AS watch_count FROM lookups q "
    "JOIN watched w ON w.user_id = q.user_id WHERE q.route = 'user_watch_count' GROUP BY q.lookup_id, q.user_id "
    "UNION ALL SELECT q.lookup_id, q.user_id, count(*) AS watch_count FROM lookups q "
    "JOIN watched w ON w.user_id = q.user_id AND contains(w.genres, q.genre) "
    "WHERE q.route = 'user_genre_count' AND q.genre IS NOT NULL GROUP BY q.lookup_id, q.user_id")
LOOKUP_GENRE_PREFERENCES_SQL = (
    f"{PROFILES_CTE} SELECT q.lookup_id, p.user_id, p.favourite_genre, p.favourite_count, p.least_genres "
    "FROM lookups q JOIN profiles p ON p.user_id = q.user_id WHERE q.route = 'genre_preferences'")
LOOKUP_COMPARE_USERS_SQL = (
    f"{PROFILES_CTE} SELECT q.lookup_id, a.user_id AS user_id_a, a.watch_count AS watch_count_a, "
    "a.max_rating AS max_rating_a, a.favourite_genre AS favourite_genre_a, a.favourite_count AS favourite_count_a, "
    "a.least_genres AS least_genres_a, b.user_id AS user_id_b, b.watch_count AS watch_count_b, "
    "b.max_rating AS max_rating_b, b.favourite_genre AS favourite_genre_b, b.favourite_count AS favourite_count_b, "
    "b.least_genres AS least_genres_b, CASE WHEN a.user_id = b.user_id THEN NULL "
    "WHEN a.watch_count > b.watch_count THEN a.user_id WHEN b.watch_count > a.watch_count THEN b.user_id END "
    "AS heavier_viewer FROM lookups q JOIN profiles a ON a.user_id = q.user_id "
    "JOIN profiles b ON b.user_id = q.other_user_id WHERE q.route = 'compare_users'")
LOOKUP_TOP_BY_WATCHES_SQL = (
    f"{STATS_CTE}, ranked AS (SELECT row_number() OVER (ORDER BY watch_count DESC, movie_id) AS rank, "
    "movie_id, title, watch_count FROM stats) "
    "SELECT q.lookup_id, r.rank, r.movie_id, r.title, r.watch_count FROM lookups q "
    "JOIN ranked r ON r.rank <= q.top_n WHERE q.route = 'top_by_watches' AND q.top_n >= 1")
LOOKUP_USER_MOVIES_SQL = (
    f"{WATCHED_CTE}, top AS (SELECT user_id, max(rating) AS top FROM ratings GROUP BY user_id) "
    "SELECT q.lookup_id, w.title, w.rating FROM lookups q JOIN watched w ON w.user_id = q.user_id "
    "WHERE q.route = 'user_movies' UNION ALL "
    "SELECT q.lookup_id, w.title, w.rating FROM lookups q JOIN watched w ON w.user_id = q.user_id "
    "JOIN top t ON t.user_id = q.user_id WHERE q.route = 'highest_rated' AND w.rating = t.top")
LOOKUP_GENRE_AUDIENCE_SQL = (
    f"{WATCHED_CTE} SELECT DISTINCT q.lookup_id, w.user_id FROM lookups q "
    "JOIN watched w ON contains(w.genres, q.genre) WHERE q.route = 'genre_audience' AND q.genre IS NOT NULL")


def lookup_movies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year-search request of the log answered in one batch."""
    return ops.lookup_movies_by_year(read_lookups(spark, tables_dir), read_movies(spark, tables_dir))


def lookup_movies_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre-search request of the log answered in one batch."""
    return ops.lookup_movies_in_genre(read_lookups(spark, tables_dir), read_movies(spark, tables_dir))


def lookup_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie lookup (by id or exact title) of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_movie_stats(read_lookups(spark, tables_dir), ratings, movies)


def lookup_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watch-count request of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_user_counts(read_lookups(spark, tables_dir), ratings, movies)


def lookup_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre-preference request of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_genre_preferences(read_lookups(spark, tables_dir), ratings, movies)


def lookup_compare_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-user comparison request of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_compare_users(read_lookups(spark, tables_dir), ratings, movies)


def lookup_top_by_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every most-watched request of the log answered with its own number of movies."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_top_by_watches(read_lookups(spark, tables_dir), ratings, movies)


def lookup_user_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewing-history and highest-rated request of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_user_movies(read_lookups(spark, tables_dir), ratings, movies)


def lookup_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre-audience request of the log answered in one batch."""
    ratings, movies = load(spark, tables_dir)
    return ops.lookup_genre_audience(read_lookups(spark, tables_dir), ratings, movies)


def suggest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every title request that matches no movie, the closest titles of the catalogue."""
    return suggestions.suggest_titles(read_lookups(spark, tables_dir), read_movies(spark, tables_dir))


_WORDS = r"list_filter(string_split_regex(lower(title), '[\s\x0B\x{85}\pZ!-/:-@\[-`{-~]+'), lambda x: x <> '')"
RANKED_TITLE_SEARCH_SQL = (
    f"WITH m AS (SELECT DISTINCT * FROM movies), w AS (SELECT movie_id, {_WORDS} AS words FROM m), "
    "t AS (SELECT movie_id, len(words) AS l, unnest(words) AS word FROM w), "
    "f AS (SELECT movie_id, word, l, count(*) AS f FROM t GROUP BY ALL), "
    "n AS (SELECT word, count(*) AS n FROM f GROUP BY word), "
    "a AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM w), "
    f"q AS (SELECT lookup_id, unnest(list_distinct({_WORDS})) AS word FROM lookups "
    "WHERE route = 'movie_by_title' AND title IS NOT NULL), "
    "s AS (SELECT lookup_id, movie_id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / "
    "(f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score FROM q JOIN f USING (word) JOIN n USING (word) CROSS JOIN a "
    "GROUP BY lookup_id, movie_id) "
    "SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY score DESC, movie_id) AS rank, "
    "movie_id, title, score FROM s JOIN m USING (movie_id) QUALIFY rank <= 10")


def ranked_title_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every title request, the ``k`` movies whose titles fit the typed words best."""
    return title_search.ranked_title_search(read_lookups(spark, tables_dir), read_movies(spark, tables_dir), k)


def answer_lookups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole request log answered: ``lookup_id, route, status, answer`` (JSON per answer row).

    With ``out_dir`` the answers are written as a table under a fresh run
    folder there and returned read back.
    """
    ratings, movies = load(spark, tables_dir)
    answers = ops.answer_lookups(read_lookups(spark, tables_dir), ratings, movies)
    return answers if out_dir is None else write_table(spark, answers, "answer_lookups", out_dir)
