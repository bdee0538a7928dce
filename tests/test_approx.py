"""Sketch estimates checked against exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from cinemetrics.plans import approximate
from tests.conftest import data_dir, duck

CATALOGUE = "(SELECT DISTINCT movie_id, title, genres FROM movies)"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_raters_within_two_percent(spark, tables):
    got = approximate.approx_distinct_raters(spark, data_dir(tables)).collect()
    exact = duck(data_dir(tables)).execute("SELECT count(DISTINCT user_id) FROM ratings").fetchall()[0][0]
    assert len(got) == 1
    assert abs(got[0]["rater_estimate"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_genre_audience_sizes(spark, tables):
    got = {r["genre"]: r["user_count_estimate"]
           for r in approximate.approx_genre_audience_sizes(spark, data_dir(tables)).collect()}
    exact = dict(duck(data_dir(tables)).execute(
        f"SELECT genre, count(DISTINCT user_id) FROM ratings r JOIN (SELECT movie_id, unnest(list_distinct("
        f"list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre FROM {CATALOGUE}) USING (movie_id) "
        "GROUP BY genre").fetchall())
    assert set(got) == set(exact)
    for g, n in exact.items():
        tolerance = 1 if n < 100 else 0.05 * n
        assert abs(got[g] - n) <= tolerance, g


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_median_is_a_score_near_the_middle(spark, tables):
    got = {r["movie_id"]: r["median_estimate"]
           for r in approximate.approx_movie_median_rating(spark, data_dir(tables)).collect()}
    scores = {}
    for movie_id, rating in duck(data_dir(tables)).execute(
            f"SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL "
            f"AND movie_id IN (SELECT movie_id FROM movies)").fetchall():
        scores.setdefault(movie_id, []).append(rating)
    assert set(got) == set(scores)
    for movie_id, values in scores.items():
        values.sort()
        est = got[movie_id]
        assert est in values
        n = len(values)
        lo = values.index(est) + 1
        hi = n - values[::-1].index(est)
        middle = n / 2
        slack = max(1, 0.01 * n)
        assert lo - slack <= middle <= hi + slack, movie_id


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters(spark, tables):
    got = {r["movie_id"]: r["watch_estimate"]
           for r in approximate.approx_top_movies_by_watches(spark, data_dir(tables)).collect()}
    exact = dict(duck(data_dir(tables)).execute(
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies) "
        "GROUP BY movie_id").fetchall())
    total = sum(exact.values())
    for movie_id, n in exact.items():
        if n >= 0.01 * total:
            assert movie_id in got
        if n < 0.005 * total:
            assert movie_id not in got
    for movie_id, est in got.items():
        assert exact[movie_id] <= est <= exact[movie_id] + 0.001 * total
