"""Per-user jobs: histories, counts, extremes, genre preferences and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import audience, coordination, history, taste
from cinemetrics.plans.common import load, write_table
from cinemetrics.plans.search import CATALOGUE_CTE
from cinemetrics.sources.tables import read_ratings

# Default arguments, after the service's demo: user 1 is the bulk account,
# the list mixes heavy and ordinary raters, 1 and 10 are compared.
USER = 1
USERS = [20, 1, 3, 10, 4, 5, 6]
COUNT_USER = 20
COUNT_GENRE = "Comedy"
TASTE_USER = 6
AUDIENCE_GENRE = "Action"
USER_A = 1
USER_B = 10
SIMILAR_K = 10

_USERS_SQL = ", ".join(str(u) for u in USERS)

WATCHED_CTE = f"{CATALOGUE_CTE}, watched AS (SELECT r.*, m.title, m.genres FROM ratings r JOIN m USING (movie_id))"
GENRE_COUNTS_CTE = (
    f"{WATCHED_CTE}, genre_counts AS (SELECT user_id, genre, count(*) AS watch_count FROM ("
    "SELECT user_id, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre "
    "FROM watched) GROUP BY user_id, genre), "
    "favourite AS (SELECT user_id, genre, watch_count FROM genre_counts QUALIFY row_number() OVER "
    "(PARTITION BY user_id ORDER BY watch_count DESC, genre) = 1), "
    "least_favourite AS (SELECT user_id, genre, watch_count FROM genre_counts "
    "QUALIFY watch_count = min(watch_count) OVER (PARTITION BY user_id))")
PROFILES_CTE = (
    f"{GENRE_COUNTS_CTE}, totals AS (SELECT user_id, count(*) AS watch_count FROM watched GROUP BY user_id), "
    "extremes AS (SELECT user_id, min(rating) AS min_rating, max(rating) AS max_rating FROM ratings GROUP BY user_id), "
    "profiles AS (SELECT user_id, t.watch_count, max_rating, f.genre AS favourite_genre, "
    "f.watch_count AS favourite_count, least_genres FROM totals t JOIN extremes USING (user_id) "
    "JOIN favourite f USING (user_id) JOIN (SELECT user_id, string_agg(genre, ', ' ORDER BY genre) AS least_genres "
    "FROM least_favourite GROUP BY user_id) USING (user_id))")
COMPARISON_CTE = (
    f"{PROFILES_CTE}, comparison AS (SELECT a.user_id AS user_id_a, a.watch_count AS watch_count_a, "
    "a.max_rating AS max_rating_a, a.favourite_genre AS favourite_genre_a, a.favourite_count AS favourite_count_a, "
    "a.least_genres AS least_genres_a, b.user_id AS user_id_b, b.watch_count AS watch_count_b, "
    "b.max_rating AS max_rating_b, b.favourite_genre AS favourite_genre_b, b.favourite_count AS favourite_count_b, "
    "b.least_genres AS least_genres_b, CASE WHEN a.user_id = b.user_id THEN NULL "
    "WHEN a.watch_count > b.watch_count THEN a.user_id WHEN b.watch_count > a.watch_count THEN b.user_id END "
    f"AS heavier_viewer FROM profiles a JOIN profiles b ON a.user_id = {USER_A} AND b.user_id = {USER_B})")

USER_EXISTS_SQL = (f"SELECT CAST({USER} AS BIGINT) AS user_id, count(*) > 0 AS found FROM ratings "
                   f"WHERE user_id = {USER}")
USER_MOVIES_SQL = f"{WATCHED_CTE} SELECT user_id, title FROM watched WHERE user_id = {USER}"
USERS_MOVIES_SQL = f"{WATCHED_CTE} SELECT user_id, title FROM watched WHERE user_id IN ({_USERS_SQL})"
USER_WATCH_COUNT_SQL = (f"{WATCHED_CTE} SELECT user_id, count(*) AS watch_count FROM watched "
                        f"WHERE user_id = {COUNT_USER} GROUP BY user_id")
USER_WATCH_COUNTS_SQL = f"{WATCHED_CTE} SELECT user_id, count(*) AS watch_count FROM watched GROUP BY user_id"
USER_GENRE_WATCH_COUNT_SQL = (
    f"{WATCHED_CTE} SELECT user_id, '{COUNT_GENRE}' AS genre, count(*) AS watch_count FROM watched "
    f"WHERE user_id = {COUNT_USER} AND contains(genres, '{COUNT_GENRE}') GROUP BY user_id")
USER_RATING_ACTIVITY_SQL = (
    "WITH d AS (SELECT user_id, count(DISTINCT floor(rated_at / 86400)) AS active_days FROM ratings "
    "WHERE rated_at IS NOT NULL GROUP BY user_id) "
    "SELECT r.user_id, count(*) AS rating_count, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, "
    "CAST(coalesce(any_value(d.active_days), 0) AS BIGINT) AS active_days, "
    "count(rated_at) / any_value(d.active_days) AS ratings_per_active_day "
    "FROM ratings r LEFT JOIN d USING (user_id) GROUP BY r.user_id")
USER_RATING_RANGE_SQL = ("SELECT user_id, min(rating) AS min_rating, max(rating) AS max_rating "
                         "FROM ratings GROUP BY user_id")
_EXTREMES = "(SELECT user_id, min(rating) AS min_rating, max(rating) AS max_rating FROM ratings GROUP BY user_id)"
USER_HIGHEST_RATED_SQL = (
    f"{WATCHED_CTE} SELECT w.user_id, w.title, w.rating FROM watched w JOIN {_EXTREMES} e USING (user_id) "
    f"WHERE w.user_id = {USER} AND w.rating = e.max_rating")
USER_LOWEST_RATED_SQL = (
    f"{WATCHED_CTE} SELECT w.user_id, w.title, w.rating FROM watched w JOIN {_EXTREMES} e USING (user_id) "
    f"WHERE w.user_id = {USER} AND w.rating = e.min_rating")
ALL_USERS_EXTREME_TITLES_SQL = (
    f"{WATCHED_CTE} SELECT w.user_id, 'high' AS \"end\", w.title, w.rating FROM watched w JOIN {_EXTREMES} e "
    "USING (user_id) WHERE w.rating = e.max_rating UNION ALL "
    f"SELECT w.user_id, 'low' AS \"end\", w.title, w.rating FROM watched w JOIN {_EXTREMES} e "
    "USING (user_id) WHERE w.rating = e.min_rating")
USER_GENRE_COUNTS_SQL = f"{GENRE_COUNTS_CTE} SELECT * FROM genre_counts WHERE user_id = {TASTE_USER}"
USER_FAVOURITE_GENRE_SQL = f"{GENRE_COUNTS_CTE} SELECT * FROM favourite WHERE user_id = {TASTE_USER}"
USER_LEAST_FAVOURITE_GENRES_SQL = f"{GENRE_COUNTS_CTE} SELECT * FROM least_favourite WHERE user_id = {TASTE_USER}"
USERS_FAVOURITE_GENRE_SQL = f"{GENRE_COUNTS_CTE} SELECT * FROM favourite WHERE user_id IN ({_USERS_SQL})"
USERS_LEAST_FAVOURITE_GENRES_SQL = (f"{GENRE_COUNTS_CTE} SELECT * FROM least_favourite "
                                    f"WHERE user_id IN ({_USERS_SQL})")
GENRE_AUDIENCE_SQL = (f"{WATCHED_CTE} SELECT DISTINCT user_id FROM watched "
                      f"WHERE contains(genres, '{AUDIENCE_GENRE}')")
USER_PROFILES_SQL = f"{PROFILES_CTE} SELECT * FROM profiles"
COMPARE_USERS_SQL = f"{COMPARISON_CTE} SELECT * FROM comparison"
COMPARE_USERS_REPORT_SQL = (
    f"{COMPARISON_CTE} SELECT user_id_a, user_id_b, concat_ws(' ', "
    "printf('User %d: %d watches, top score %s, favourite %s (%d), least watched %s.', user_id_a, watch_count_a, "
    "coalesce(printf('%.1f', max_rating_a), 'null'), favourite_genre_a, favourite_count_a, least_genres_a), "
    "printf('User %d: %d watches, top score %s, favourite %s (%d), least watched %s.', user_id_b, watch_count_b, "
    "coalesce(printf('%.1f', max_rating_b), 'null'), favourite_genre_b, favourite_count_b, least_genres_b), "
    "CASE WHEN heavier_viewer IS NULL THEN 'Both watched equally many.' "
    "ELSE printf('User %d watched more.', heavier_viewer) END) AS report FROM comparison")
SIMILAR_TASTE_USERS_SQL = (
    f"{GENRE_COUNTS_CTE}, mine AS (SELECT genre, watch_count AS w FROM genre_counts WHERE user_id = {USER}), "
    "my_norm AS (SELECT sqrt(sum(w * w)) AS n FROM mine), "
    f"norms AS (SELECT user_id, sqrt(sum(watch_count * watch_count)) AS norm FROM genre_counts "
    f"WHERE user_id <> {USER} GROUP BY user_id), "
    "dots AS (SELECT g.user_id, sum(g.watch_count * mine.w) AS dot FROM genre_counts g JOIN mine USING (genre) "
    f"WHERE g.user_id <> {USER} GROUP BY g.user_id), "
    "scored AS (SELECT norms.user_id, coalesce(dot, 0) / (norm * my_norm.n) AS similarity "
    "FROM norms LEFT JOIN dots USING (user_id), my_norm WHERE my_norm.n IS NOT NULL) "
    "SELECT user_id, similarity, row_number() OVER (ORDER BY round(similarity, 12) DESC, user_id) AS rank FROM scored "
    f"ORDER BY round(similarity, 12) DESC, user_id LIMIT {SIMILAR_K}")
VIEWER_RETENTION_SQL = (
    "WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_date(1970, 1, 1) "
    "+ CAST(floor(rated_at / 86400) AS INTEGER)) AS DATE) AS month FROM ratings WHERE rated_at IS NOT NULL), "
    "c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM u), "
    "s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1) "
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size, "
    "count(*) AS active_users FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size")


def user_exists(spark: SparkSession, tables_dir: str, user_id: int = USER) -> DataFrame:
    """Whether any ratings row carries the user id."""
    return history.user_exists(read_ratings(spark, tables_dir), user_id)


def user_movies(spark: SparkSession, tables_dir: str, user_id: int = USER) -> DataFrame:
    """A user's viewing history, one catalogued title per rating row."""
    ratings, movies = load(spark, tables_dir)
    return history.user_movies(ratings, movies, user_id)


def users_movies(spark: SparkSession, tables_dir: str, users=tuple(USERS)) -> DataFrame:
    """Viewing histories of a set of users in one result."""
    ratings, movies = load(spark, tables_dir)
    return history.users_movies(ratings, movies, users)


def user_watch_count(spark: SparkSession, tables_dir: str, user_id: int = COUNT_USER) -> DataFrame:
    """A user's watch count; no row when it is zero."""
    ratings, movies = load(spark, tables_dir)
    return history.user_watch_count(ratings, movies, user_id)


def user_watch_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-user watch counts table and return it."""
    ratings, movies = load(spark, tables_dir)
    return write_table(spark, history.user_watch_counts(ratings, movies), "user_watch_counts", out_dir)


def user_genre_watch_count(spark: SparkSession, tables_dir: str, user_id: int = COUNT_USER,
                           genre: str = COUNT_GENRE) -> DataFrame:
    """A user's watches of movies whose genre list contains the text."""
    ratings, movies = load(spark, tables_dir)
    return history.user_genre_watch_count(ratings, movies, user_id, genre)


def user_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's lowest and highest score over all their rows."""
    return history.user_rating_range(read_ratings(spark, tables_dir))


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, first and last rating time, active days and rows per active day."""
    return history.user_rating_activity(read_ratings(spark, tables_dir))


def user_highest_rated(spark: SparkSession, tables_dir: str, user_id: int = USER) -> DataFrame:
    """Every catalogued title the user gave their highest score."""
    ratings, movies = load(spark, tables_dir)
    return history.user_highest_rated(ratings, movies, user_id)


def user_lowest_rated(spark: SparkSession, tables_dir: str, user_id: int = USER) -> DataFrame:
    """Every catalogued title the user gave their lowest score."""
    ratings, movies = load(spark, tables_dir)
    return history.user_lowest_rated(ratings, movies, user_id)


def all_users_extreme_titles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-user extremes table (highest and lowest titles) and return it."""
    ratings, movies = load(spark, tables_dir)
    return write_table(spark, history.extreme_titles(ratings, movies), "all_users_extreme_titles", out_dir)


def user_genre_counts(spark: SparkSession, tables_dir: str, user_id: int = TASTE_USER) -> DataFrame:
    """A user's watches per genre token."""
    ratings, movies = load(spark, tables_dir)
    return taste.user_genre_counts(ratings, movies, [user_id])


def user_favourite_genre(spark: SparkSession, tables_dir: str, user_id: int = TASTE_USER) -> DataFrame:
    """A user's most-watched genre token (ties to the first in code-point order)."""
    ratings, movies = load(spark, tables_dir)
    return taste.user_favourite_genre(ratings, movies, user_id)


def user_least_favourite_genres(spark: SparkSession, tables_dir: str, user_id: int = TASTE_USER) -> DataFrame:
    """Every genre token a user watched the fewest times."""
    ratings, movies = load(spark, tables_dir)
    return taste.user_least_favourite_genres(ratings, movies, user_id)


def users_favourite_genre(spark: SparkSession, tables_dir: str, users=tuple(USERS)) -> DataFrame:
    """The favourite genre of each user of a set, each judged alone."""
    ratings, movies = load(spark, tables_dir)
    return taste.users_favourite_genre(ratings, movies, users)


def users_least_favourite_genres(spark: SparkSession, tables_dir: str, users=tuple(USERS)) -> DataFrame:
    """The least-watched genres of each user of a set, each judged alone."""
    ratings, movies = load(spark, tables_dir)
    return taste.users_least_favourite_genres(ratings, movies, users)


def genre_audience(spark: SparkSession, tables_dir: str, genre: str = AUDIENCE_GENRE) -> DataFrame:
    """Distinct users who watched a movie whose genre list contains the text."""
    ratings, movies = load(spark, tables_dir)
    return taste.genre_audience(ratings, movies, genre)


def user_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the taste-profile table of every user and return it."""
    ratings, movies = load(spark, tables_dir)
    return write_table(spark, taste.user_profiles(ratings, movies), "user_profiles", out_dir)


def compare_users(spark: SparkSession, tables_dir: str, user_a: int = USER_A, user_b: int = USER_B) -> DataFrame:
    """Two users' taste profiles side by side and who watched more."""
    ratings, movies = load(spark, tables_dir)
    return taste.compare_users(ratings, movies, user_a, user_b)


def compare_users_report(spark: SparkSession, tables_dir: str, user_a: int = USER_A,
                         user_b: int = USER_B) -> DataFrame:
    """The two-user comparison as a short prose report."""
    ratings, movies = load(spark, tables_dir)
    return taste.compare_users_report(ratings, movies, user_a, user_b)


def similar_taste_users(spark: SparkSession, tables_dir: str, user_id: int = USER, k: int = SIMILAR_K) -> DataFrame:
    """The k users whose genre watch mix is most like the given user's (cosine)."""
    ratings, movies = load(spark, tables_dir)
    return taste.similar_taste_users(ratings, movies, user_id, k)


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who began in a month still rated in each later month."""
    return audience.viewer_retention(read_ratings(spark, tables_dir))


def coordinated_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that rate the same movies at the same times."""
    return coordination.coordinated_raters(read_ratings(spark, tables_dir))


COORDINATED_RATERS_SQL = (
    "WITH RECURSIVE r AS (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings "
    "WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL), "
    "n AS (SELECT user_id, count(DISTINCT movie_id) AS movies FROM r GROUP BY user_id), "
    "met AS (SELECT a.user_id AS u, b.user_id AS v, count(DISTINCT a.movie_id) AS met FROM r a JOIN r b "
    "ON a.movie_id = b.movie_id AND a.user_id <> b.user_id AND abs(a.rated_at - b.rated_at) <= 3600 GROUP BY 1, 2), "
    "links AS (SELECT u, v FROM met JOIN n a ON a.user_id = u JOIN n b ON b.user_id = v "
    "WHERE met >= 5 AND 2 * met >= least(a.movies, b.movies)), "
    "users AS (SELECT DISTINCT user_id FROM ratings), "
    "reached AS (SELECT user_id AS u, user_id AS v FROM users "
    "UNION SELECT reached.u, links.v FROM reached JOIN links ON reached.v = links.u) "
    "SELECT u AS user_id, min(v) AS group_id, count(*) AS group_size, "
    "(SELECT count(*) FROM links WHERE links.u = reached.u) AS linked_users FROM reached GROUP BY u")
