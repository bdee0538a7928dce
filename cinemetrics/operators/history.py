"""Viewing histories, watch counts and per-user score extremes.

Per-user operators take an optional set of user ids: one id, a list, or
``None`` for every user. The same plan therefore serves a single request and
a whole-table batch; the id filter is pushed into the ratings scan.

The feed is heavily skewed by user (a bulk-import account can hold a large
share of all rows), so nothing here partitions raw ratings by user inside a
window. Per-user figures come from grouped aggregates, whose map-side partial
aggregation absorbs the skew, and rows are matched back to them with joins
that adaptive execution can split when one user's partition is oversized.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import genre_contains, unix_day
from cinemetrics.operators.catalogue import catalogue_ids, distinct_movies


# Parts that each user's ratings are dealt to when they meet the user's extremes.
EXTREME_SALTS = 8


def _as_ids(users) -> list[int] | None:
    if users is None:
        return None
    if isinstance(users, int):
        return [users]
    return sorted({int(u) for u in users})


def select_users(ratings: DataFrame, users: int | Iterable[int] | None) -> DataFrame:
    """Ratings of the given users (all rows when ``users`` is None)."""
    ids = _as_ids(users)
    if ids is None:
        return ratings
    if len(ids) == 1:
        return ratings.where(F.col("user_id") == F.lit(ids[0]))
    return ratings.where(F.col("user_id").isin(ids))


def watches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows whose movie is catalogued."""
    return ratings.join(catalogue_ids(movies), "movie_id", "left_semi")


def user_exists(ratings: DataFrame, user_id: int) -> DataFrame:
    """One row: the user id and whether any ratings row carries it.

    The id test is pushed into the Parquet scan, so row groups whose id range
    excludes the user are skipped; the answer is one global aggregate.
    """
    matches = ratings.where(F.col("user_id") == F.lit(user_id))
    return matches.agg((F.count(F.lit(1)) > 0).alias("found")).select(
        F.lit(user_id).cast("long").alias("user_id"), "found")


def users_movies(ratings: DataFrame, movies: DataFrame, users) -> DataFrame:
    """``(user_id, title)`` per ratings row of the users whose movie is catalogued."""
    titles = distinct_movies(movies).select("movie_id", "title")
    return select_users(ratings, users).join(titles, "movie_id").select("user_id", "title")


def user_movies(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """A user's viewing history, one title per rating row."""
    return users_movies(ratings, movies, [user_id])


def user_watch_counts(ratings: DataFrame, movies: DataFrame, users=None) -> DataFrame:
    """Watches per user (users with none have no row)."""
    return (watches(select_users(ratings, users), movies)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("watch_count")))


def user_watch_count(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """One row with the user's watch count, or no row when it is zero."""
    return user_watch_counts(ratings, movies, [user_id])


def user_genre_watch_count(ratings: DataFrame, movies: DataFrame, user_id: int, genre: str) -> DataFrame:
    """How many of the user's watches fall on movies whose genres contain the text."""
    matching = distinct_movies(movies).where(genre_contains(genre)).select("movie_id")
    return (select_users(ratings, [user_id]).join(matching, "movie_id", "left_semi")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("watch_count"))
            .select("user_id", F.lit(genre).alias("genre"), "watch_count"))


def user_rating_range(ratings: DataFrame, users=None) -> DataFrame:
    """Lowest and highest non-null score per user, over all their rows."""
    return (select_users(ratings, users).groupBy("user_id")
            .agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))


def extreme_titles(ratings: DataFrame, movies: DataFrame, users=None) -> DataFrame:
    """``(user_id, end, title, rating)`` for every catalogued row at a user's extreme.

    The extremes are taken over all the user's rows before the catalogue match,
    so a user whose top-scored rows all name unknown movies has no "high" rows.
    A row equal to both extremes appears under both ends.
    """
    chosen = select_users(ratings, users)
    ranges = user_rating_range(chosen)
    titles = distinct_movies(movies).select("movie_id", "title")
    ends = F.filter(F.array(F.when(F.col("rating") == F.col("max_rating"), F.lit("high")),
                            F.when(F.col("rating") == F.col("min_rating"), F.lit("low"))),
                    lambda e: e.isNotNull())
    # The ranges are repeated under each salt, so that Spark can split a heavy rater's rows.
    ranges = ranges.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(EXTREME_SALTS - 1))))
    salted = chosen.where(F.col("rating").isNotNull()).withColumn(
        "salt", F.pmod(F.xxhash64("movie_id"), F.lit(EXTREME_SALTS)).cast("int"))
    at_extreme = (salted.join(ranges, ["user_id", "salt"]).drop("salt")
                  .where((F.col("rating") == F.col("max_rating")) | (F.col("rating") == F.col("min_rating"))))
    return (at_extreme.join(titles, "movie_id")
            .select("user_id", F.explode(ends).alias("end"), "title", "rating"))


def user_highest_rated(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """Every catalogued title the user gave their highest score."""
    return (extreme_titles(ratings, movies, [user_id]).where(F.col("end") == "high")
            .select("user_id", "title", "rating"))


def user_lowest_rated(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """Every catalogued title the user gave their lowest score."""
    return (extreme_titles(ratings, movies, [user_id]).where(F.col("end") == "low")
            .select("user_id", "title", "rating"))


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """How each user rates over time: rows, first and last rating time, distinct
    UTC days with a rating, and rows per active day (null when no row has a time).

    Every ratings row counts, catalogued or not. Active days come from distinct
    (user, day) pairs, deduplicated map-side, so a bulk account does not
    concentrate its rows in one task.
    """
    day = unix_day("rated_at")
    rows = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count("rated_at").alias("timed"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))
    days = (ratings.where(F.col("rated_at").isNotNull()).select("user_id", day.alias("day")).distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days")))
    return (rows.join(days, "user_id", "left")
            .select("user_id", "rating_count", "first_rated_at", "last_rated_at",
                    F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
                    (F.col("timed") / F.col("active_days")).alias("ratings_per_active_day")))
