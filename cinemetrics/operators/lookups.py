"""Answering the service's request log in one batch.

Each route's requests are answered together by one plan: the request rows
are joined to the per-movie or per-user figures they ask about, which are
computed once for all of them (and only for the users the log asks about).
Text searches use the substring expansion of :mod:`cinemetrics.functions.substrings`
so that a log of any size is matched by equi-joins. Each different question is
answered once. Answers are repeated for the requests that share a question in
the last step, after every shuffle (:func:`for_each_request`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions.substrings import substrings_upto
from cinemetrics.operators.catalogue import catalogue_ids, distinct_movies
from cinemetrics.operators.numbering import numbered
from cinemetrics.operators.stats import movie_stats
from cinemetrics.operators.taste import PROFILE_COLUMNS, heavier_viewer, user_profiles
from cinemetrics.storage import write_table

LIST_LENGTH = 256
PARTS = 256
BLOCKS = 512


def route(lookups: DataFrame, name: str, *required: str) -> DataFrame:
    """The requests of one route that carry every required argument."""
    cond = F.col("route") == F.lit(name)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return lookups.where(cond)


def _request_lists(requests: DataFrame, *question: str, length: int = LIST_LENGTH) -> DataFrame:
    """``question`` and ``lookup_ids``: the requests asking it, in lists of up to ``length``.

    Sorted requests are cut by their place in their task, so that lists are full
    and no group holds all requests of a popular question.
    """
    order = [*question, "lookup_id"]
    placed = (requests.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("list", F.floor(F.monotonically_increasing_id() / length)))
    return placed.groupBy(*question, "list").agg(F.collect_list("lookup_id").alias("lookup_ids")).drop("list")


def _tasks(df: DataFrame) -> int:
    # Spark would join tasks with few answers, however many rows they stand for, so their number is given.
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def for_each_request(answers: DataFrame, requests: DataFrame, *question: str) -> DataFrame:
    """``lookup_id`` and the other columns of ``answers``, once for every request with the same ``question``.

    A log often asks the same, so there can be far more rows than answers. They
    come from lists of requests and are not shuffled. The answers to a question
    are dealt over ``PARTS`` parts which each get all its lists, so that no task
    has to make all rows of a popular question.
    """
    tasks = _tasks(answers)
    key = [*question, "part"]
    lists = _request_lists(requests, *question).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = answers.withColumn("part", F.pmod(F.xxhash64(*answers.columns), F.lit(PARTS)).cast("int"))
    return dealt.repartition(tasks, *key).join(lists.repartition(tasks, *key).hint("merge"), key).select(
        F.explode("lookup_ids").alias("lookup_id"), *(c for c in answers.columns if c not in question))


def _text_matches(haystack: DataFrame, text_col: str, needles: DataFrame, start_char: str | None = None):
    """``(needle, haystack columns...)`` for every haystack row containing a needle."""
    longest = needles.agg(F.max(F.length("needle"))).scalar()
    expanded = (haystack.withColumn("_longest", longest)
                .select("*", F.explode(substrings_upto(F.col(text_col), F.col("_longest"), start_char)).alias("needle"))
                .drop("_longest"))
    return expanded.join(needles.select("needle").distinct(), "needle")


def _year_requests(lookups: DataFrame) -> DataFrame:
    return route(lookups, "movies_by_year", "year").select("lookup_id", F.concat(F.lit("("), F.col("year")).alias("needle"))


def _titles_of_years(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """``needle, title`` for every asked year and matching movie."""
    titles = distinct_movies(movies).select("movie_id", "title")
    return _text_matches(titles, "title", requests, start_char="(").select("needle", "title")


def lookup_movies_by_year(lookups: DataFrame, movies: DataFrame) -> DataFrame:
    """``(lookup_id, title)`` for every year-search request and matching movie."""
    requests = _year_requests(lookups)
    return for_each_request(_titles_of_years(requests, movies), requests, "needle")


def genre_list_matches(movies: DataFrame, needles: DataFrame) -> DataFrame:
    """``(needle, genres)`` for every distinct genre list of the catalogue containing a needle.

    Many movies share a genre list, so the substring expansion runs over the
    distinct lists only.
    """
    lists = distinct_movies(movies).where(F.col("genres").isNotNull()).select("genres").distinct()
    return _text_matches(lists, "genres", needles)


def genre_matches(movies: DataFrame, needles: DataFrame, list_matches: DataFrame | None = None) -> DataFrame:
    """``(needle, movie_id, title)`` for every catalogue movie whose genres contain a needle."""
    titles = distinct_movies(movies).select("movie_id", "title", "genres")
    if list_matches is None:
        list_matches = genre_list_matches(movies, needles)
    return list_matches.join(titles, "genres").select("needle", "movie_id", "title")


GENRE_ROUTES = ["movies_in_genre", "user_genre_count", "genre_audience"]


def genre_needles(lookups: DataFrame) -> DataFrame:
    """Every distinct genre text the log searches for, on any genre route."""
    return (lookups.where(F.col("route").isin(*GENRE_ROUTES) & F.col("genre").isNotNull())
            .select(F.col("genre").alias("needle")).distinct())


def _watches_per_genre_list(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Feed rows of catalogued movies reduced to ``(user_id, genres, n)``, counted map-side."""
    lists = distinct_movies(movies).where(F.col("genres").isNotNull()).select("movie_id", "genres")
    return (ratings.select("user_id", "movie_id").join(lists, "movie_id")
            .groupBy("user_id", "genres").agg(F.count(F.lit(1)).alias("n")))


def _genre_requests(lookups: DataFrame, name: str) -> DataFrame:
    return route(lookups, name, "genre").select("lookup_id", F.col("genre").alias("needle"))


def lookup_movies_in_genre(lookups: DataFrame, movies: DataFrame) -> DataFrame:
    """``(lookup_id, title)`` for every genre-search request and matching movie."""
    requests = _genre_requests(lookups, "movies_in_genre")
    return for_each_request(genre_matches(movies, requests).select("needle", "title"), requests, "needle")


def lookup_movie_stats(lookups: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie lookups by id or exact title, answered with mean score and watch count."""
    stats = movie_stats(ratings, movies)
    by_id = route(lookups, "movie_by_id", "movie_id").select("lookup_id", "movie_id").join(stats, "movie_id")
    by_title = route(lookups, "movie_by_title", "title").select("lookup_id", "title").join(stats, "title")
    cols = ["lookup_id", "movie_id", "title", "avg_rating", "watch_count"]
    return by_id.select(*cols).unionByName(by_title.select(*cols))


def _requested_ratings(ratings: DataFrame, user_ids: DataFrame) -> DataFrame:
    # Not reduced to distinct ids: Spark splits a hot user only where both sides were shuffled for this join.
    return ratings.join(user_ids.select("user_id"), "user_id", "left_semi")


def lookup_user_counts(lookups: DataFrame, ratings: DataFrame, movies: DataFrame,
                       list_matches: DataFrame | None = None) -> DataFrame:
    """Watch-count requests, overall or within a genre text; zero counts give no row."""
    overall = route(lookups, "user_watch_count", "user_id").select("lookup_id", "user_id")
    in_genre = route(lookups, "user_genre_count", "user_id", "genre").select(
        "lookup_id", "user_id", F.col("genre").alias("needle"))
    asked = overall.select("user_id").unionByName(in_genre.select("user_id"))
    watched = (_requested_ratings(ratings, asked).join(catalogue_ids(movies), "movie_id", "left_semi")
               .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n")))
    totals = watched.groupBy("user_id").agg(F.sum("n").alias("watch_count"))
    answered_overall = overall.join(totals, "user_id")
    pairs = in_genre.select("user_id", "needle").distinct()
    per_list = _watches_per_genre_list(_requested_ratings(ratings, in_genre), movies)
    if list_matches is None:
        list_matches = genre_list_matches(movies, in_genre)
    per_pair = (per_list.join(pairs, "user_id").join(list_matches, ["needle", "genres"])
                .groupBy("user_id", "needle").agg(F.sum("n").alias("watch_count")))
    answered_genre = in_genre.join(per_pair, ["user_id", "needle"])
    cols = ["lookup_id", "user_id", F.col("watch_count").cast("long").alias("watch_count")]
    return answered_overall.select(*cols).unionByName(answered_genre.select(*cols))


def _profiles_of(lookups_users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return user_profiles(_requested_ratings(ratings, lookups_users), movies)


def _profile_users(lookups: DataFrame) -> DataFrame:
    """Every user a genre-preference or comparison request asks about."""
    prefs = route(lookups, "genre_preferences", "user_id").select("user_id")
    pairs = route(lookups, "compare_users", "user_id", "other_user_id")
    return (prefs.unionByName(pairs.select("user_id"))
            .unionByName(pairs.select(F.col("other_user_id").alias("user_id"))))


def lookup_genre_preferences(lookups: DataFrame, ratings: DataFrame, movies: DataFrame,
                             profiles: DataFrame | None = None) -> DataFrame:
    """Genre-preference requests answered from the asked users' taste profiles
    (computed here unless the caller passes profiles covering those users)."""
    requests = route(lookups, "genre_preferences", "user_id").select("lookup_id", "user_id")
    if profiles is None:
        profiles = _profiles_of(requests, ratings, movies)
    return requests.join(profiles, "user_id").select(
        "lookup_id", "user_id", "favourite_genre", "favourite_count", "least_genres")


def lookup_compare_users(lookups: DataFrame, ratings: DataFrame, movies: DataFrame,
                         profiles: DataFrame | None = None) -> DataFrame:
    """Two-user comparison requests answered from the asked users' taste profiles
    (computed here unless the caller passes profiles covering those users)."""
    requests = route(lookups, "compare_users", "user_id", "other_user_id").select(
        "lookup_id", F.col("user_id").alias("user_id_a"), F.col("other_user_id").alias("user_id_b"))
    if profiles is None:
        asked = requests.select(F.col("user_id_a").alias("user_id")).unionByName(
            requests.select(F.col("user_id_b").alias("user_id")))
        profiles = _profiles_of(asked, ratings, movies)
    a = profiles.select(*[F.col(c).alias(f"{c}_a") for c in PROFILE_COLUMNS])
    b = profiles.select(*[F.col(c).alias(f"{c}_b") for c in PROFILE_COLUMNS])
    cols = [f"{c}_a" for c in PROFILE_COLUMNS] + [f"{c}_b" for c in PROFILE_COLUMNS]
    return (requests.join(a, "user_id_a").join(b, "user_id_b")
            .select("lookup_id", *cols, heavier_viewer().alias("heavier_viewer")))


def lookup_top_by_watches(lookups: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(lookup_id, rank, movie_id, title, watch_count)`` for every most-watched request.

    Movies are ranked once, range by range in separate tasks; each request is
    expanded to its own ranks and joined on the rank.
    """
    requests = route(lookups, "top_by_watches", "top_n").where(F.col("top_n") >= 1).select("lookup_id", "top_n")
    stats = movie_stats(ratings, movies).withColumn("minus_watches", -F.col("watch_count"))
    ranked = numbered(stats, "minus_watches", "movie_id", name="rank").select("rank", "movie_id", "title", "watch_count")
    available = ranked.agg(F.count(F.lit(1)).cast("int")).scalar()
    bounded = requests.withColumn("wanted", F.least(F.col("top_n"), available)).where(F.col("wanted") >= 1)
    expanded = (bounded.select("lookup_id", F.explode(F.sequence(F.lit(1), F.col("wanted"))).alias("rank"))
                .withColumn("rank", F.col("rank").cast("long")))
    return expanded.join(ranked, "rank").select("lookup_id", "rank", "movie_id", "title", "watch_count")


def _history_requests(lookups: DataFrame) -> DataFrame:
    return (lookups.where(F.col("route").isin("user_movies", "highest_rated") & F.col("user_id").isNotNull())
            .select("lookup_id", "route", "user_id"))


def _histories(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``route, user_id, title, rating``: the asked users' catalogued rows, and again those with their highest score."""
    # Of all users: grouping the chosen rows by user would keep Spark from splitting a hot user in the join before.
    top = ratings.groupBy("user_id").agg(F.max("rating").alias("top"))
    titles = distinct_movies(movies).select("movie_id", "title")
    watched = (_requested_ratings(ratings, requests).join(titles, "movie_id")
               .join(_requested_ratings(top, requests), "user_id"))
    routes = F.when(F.col("rating") == F.col("top"), F.array(F.lit("user_movies"), F.lit("highest_rated"))).otherwise(
        F.array(F.lit("user_movies")))
    return watched.select(F.explode(routes).alias("route"), "user_id", "title", "rating")


def lookup_user_movies(lookups: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(lookup_id, title, rating)`` for history and highest-rated requests."""
    requests = _history_requests(lookups)
    return for_each_request(_histories(requests, ratings, movies), requests, "route", "user_id")


def _audiences(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
               list_matches: DataFrame | None = None) -> DataFrame:
    """``block, needle, user_id`` for every asked genre text and user who watched a matching movie.

    The feed is first reduced to the genre lists each user watched, by number.
    These are shuffled by blocks of users, so that the texts they match, which are
    many more, stay where they are. The lists and texts themselves go to every task.
    """
    if list_matches is None:
        list_matches = genre_list_matches(movies, requests)
    asked = requests.select("needle").distinct()
    matches = list_matches.join(asked, "needle", "left_semi").withColumn("list_no", F.xxhash64("genres"))
    lists = distinct_movies(movies).where(F.col("genres").isNotNull()).select("movie_id", F.xxhash64("genres").alias("list_no"))
    watched = ratings.select("user_id", "movie_id").join(lists, "movie_id").select("user_id", "list_no").distinct()
    blocks = watched.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(BLOCKS))).repartition(_tasks(ratings), "block")
    return (blocks.join(F.broadcast(matches.select("list_no", "needle")), "list_no")
            .select("block", "needle", "user_id").distinct())


def lookup_genre_audience(lookups: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(lookup_id, user_id)`` for every genre-audience request and matching viewer.

    A row is made for each of many requests and viewers, so the viewers stay in
    their block, as lists, and the lists of requests go to every task. A request
    is followed by a whole list of viewers, and the next one by the same list:
    stored as Parquet, such rows take little room.
    """
    requests = _genre_requests(lookups, "genre_audience")
    viewers = (_audiences(requests, ratings, movies).groupBy("block", "needle").agg(F.collect_list("user_id").alias("all"))
               .select("needle", F.explode(F.transform(
                   F.sequence(F.lit(1), F.size("all"), F.lit(LIST_LENGTH)),
                   lambda first: F.slice("all", first, LIST_LENGTH))).alias("user_ids")))
    # Spark holds all rows made from one row of a step. Coalescing ends the step, so these are the rows of one pair of
    # lists, not of all requests for a text. The number of tasks stays as it is.
    pairs = viewers.join(F.broadcast(_request_lists(requests, "needle", length=16)), "needle").coalesce(_tasks(ratings))
    return (pairs.select(F.explode("lookup_ids").alias("lookup_id"), "user_ids")
            .select("lookup_id", F.explode("user_ids").alias("user_id")))


def answer_lookups(lookups: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every request of the log answered by its route.

    One row per answer row: ``lookup_id``, ``route``, ``status`` and ``answer``,
    the route's answer row as compact JSON, nulls included. A request without
    one (no match, a zero count, a missing argument) has a single row with the
    status ``nothing found``. The answers to each different question are written
    once, before they are repeated for every request that asks it.
    """
    # One set of taste profiles serves both routes that need them, and one
    # substring match of all genre texts serves the three genre routes.
    profiles = _profiles_of(_profile_users(lookups), ratings, movies)
    list_matches = genre_list_matches(movies, genre_needles(lookups))
    years, genres, histories, audiences = (
        _year_requests(lookups), _genre_requests(lookups, "movies_in_genre"), _history_requests(lookups),
        _genre_requests(lookups, "genre_audience"))
    # A question is the text or user asked about, or the request itself where each has one row or its own number of rows.
    texts = F.when(F.col("route") == "movies_by_year", F.concat(F.lit("("), F.col("year"))).when(
        F.col("route").isin("movies_in_genre", "genre_audience"), F.col("genre")).when(
        F.col("route").isin("user_movies", "highest_rated"), F.col("user_id").cast("string")).otherwise(
        F.col("lookup_id").cast("string"))
    requests = lookups.select("lookup_id", "route", texts.alias("question"))

    def answers(df: DataFrame, question: str, name: str | None = None) -> DataFrame:
        values = [c for c in df.columns if c not in ("route", "lookup_id", "needle")
                  and not (c == "user_id" and question == "user_id")]
        return df.select(F.col("route") if name is None else F.lit(name).alias("route"),
                         F.col(question).cast("string").alias("question"),
                         F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("answer"))

    kinds = lookups.select("lookup_id", "route")
    matched = list_matches.join(genres.select("needle").distinct(), "needle", "left_semi")
    parts = [
        answers(_titles_of_years(years, movies), "needle", "movies_by_year"),
        answers(genre_matches(movies, genres, matched).select("needle", "title"), "needle", "movies_in_genre"),
        answers(lookup_movie_stats(lookups, ratings, movies).join(kinds, "lookup_id"), "lookup_id"),
        answers(lookup_user_counts(lookups, ratings, movies, list_matches).join(kinds, "lookup_id"), "lookup_id"),
        answers(lookup_genre_preferences(lookups, ratings, movies, profiles), "lookup_id", "genre_preferences"),
        answers(lookup_compare_users(lookups, ratings, movies, profiles), "lookup_id", "compare_users"),
        answers(lookup_top_by_watches(lookups, ratings, movies), "lookup_id", "top_by_watches"),
        answers(_histories(histories, ratings, movies), "user_id"),
        answers(_audiences(audiences, ratings, movies, list_matches).drop("block"), "needle", "genre_audience"),
    ]
    answered = write_table(lookups.sparkSession, reduce(DataFrame.unionByName, parts), "lookup_answers")
    missing = requests.join(answered.select("route", "question").distinct(), ["route", "question"], "left_anti")
    found = for_each_request(answered.withColumn("kind", F.col("route")), requests, "route", "question")
    return found.select("lookup_id", F.col("kind").alias("route"), F.lit("answered").alias("status"), "answer").unionByName(
        missing.select("lookup_id", "route", F.lit("nothing found").alias("status"),
                       F.lit(None).cast("string").alias("answer")))
