"""Hand-checked answers on a tiny catalogue and feed built around the tricky cases.

The movies and ratings below are made up for the test: a title with a comma, a
title with quotes, a bracketed "(2000 Miles)", two movies sharing a title, a
movie without genres, ratings of an unknown movie (99), a repeated rating and
user id 0.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cinemetrics.operators import catalogue, history
from cinemetrics.sources.csv_files import read_movies_csv

MOVIES = [
    (1, "Paper Moons (1995)", "Adventure|Comedy"),
    (2, "Harbour, The (1995)", "Comedy|Romance"),
    (3, "Iron Orbit (2000)", "Action|Sci-Fi"),
    (4, "Café Noir (2000)", "Drama|Film-Noir"),
    (5, "Long Road (2000 Miles) (1987)", "Drama"),
    (6, "Twin Title (2010)", "Comedy"),
    (7, "Twin Title (2010)", "Horror"),
    (8, "Untitled Reel", "(no genres listed)"),
    (9, 'The "Quiet" One (2001)', "Thriller"),
]
RATINGS = [
    (1, 1, 5.0, 1000000001), (1, 2, 5.0, 1000000002), (1, 3, 2.0, 1000000003), (1, 6, 4.0, 1000000004),
    (10, 1, 4.0, 1000000005), (10, 4, 0.5, 1000000006), (10, 5, 3.0, 1000000007), (10, 7, 4.0, 1000000008),
    (20, 1, 3.0, 1000000009), (20, 1, 4.0, 1000000010), (20, 99, 5.0, 1000000011), (0, 8, 2.5, 1000000012),
    (35, 99, 1.0, 1000000013),
]
TITLE = {movie_id: title for movie_id, title, _ in MOVIES}


@pytest.fixture(scope="module")
def data(spark):
    movies = spark.createDataFrame(MOVIES + MOVIES[:2], "movie_id long, title string, genres string")
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, rated_at long")
    return ratings, movies


def titles(df):
    return sorted(r["title"] for r in df.collect())


def test_catalogue_search(data):
    _, movies = data
    assert titles(catalogue.movies_by_year(movies, "2000")) == sorted(TITLE[i] for i in (3, 4, 5))
    assert titles(catalogue.movies_in_genre(movies, "Fi")) == sorted(TITLE[i] for i in (3, 4))
    assert catalogue.movies_in_genre(movies, "comedy").count() == 0


def test_histories_and_extremes(data):
    ratings, movies = data
    assert [r["found"] for r in history.user_exists(ratings, 3).collect()] == [False]
    assert [r["found"] for r in history.user_exists(ratings, 35).collect()] == [True]
    assert titles(history.user_movies(ratings, movies, 20)) == [TITLE[1], TITLE[1]]
    assert [r["watch_count"] for r in history.user_watch_count(ratings, movies, 20).collect()] == [2]
    assert history.user_watch_count(ratings, movies, 35).count() == 0
    assert [r["watch_count"] for r in history.user_genre_watch_count(ratings, movies, 1, "Comedy").collect()] == [3]
    assert history.user_genre_watch_count(ratings, movies, 1, "Horror").count() == 0
    [rng] = history.user_rating_range(ratings, [20]).collect()
    assert (rng["min_rating"], rng["max_rating"]) == (3.0, 5.0)
    assert titles(history.user_highest_rated(ratings, movies, 1)) == sorted([TITLE[1], TITLE[2]])
    assert history.user_highest_rated(ratings, movies, 20).count() == 0
    assert [tuple(r) for r in history.user_lowest_rated(ratings, movies, 10).collect()] == [(10, TITLE[4], 0.5)]


def test_movies_csv_keeps_quoting(spark):
    folder = tempfile.mkdtemp(prefix="golden-csv-")
    with open(os.path.join(folder, "movies.csv"), "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n2,"Harbour, The (1995)",Comedy|Romance\n9,"The ""Quiet"" One (2001)",\n')
    rows = sorted(tuple(r) for r in read_movies_csv(spark, folder).collect())
    assert rows == [(2, "Harbour, The (1995)", "Comedy|Romance"), (9, 'The "Quiet" One (2001)', None)]
