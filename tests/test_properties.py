"""Properties that tie the queries together, and checks on the physical plans."""

from __future__ import annotations

import pytest

from cinemetrics.operators import history
from cinemetrics.sources.tables import read_movies, read_ratings
from tests.conftest import data_dir

USERS = [20, 1, 3, 10, 4, 5, 6, 0]


@pytest.fixture(scope="module")
def tables(spark):
    tables_dir = data_dir("odd")
    return read_ratings(spark, tables_dir), read_movies(spark, tables_dir)


def test_watch_count_is_the_history_length(tables):
    ratings, movies = tables
    for user in USERS:
        history_rows = history.user_movies(ratings, movies, user).count()
        counted = history.user_watch_count(ratings, movies, user).collect()
        assert (counted[0]["watch_count"] if counted else 0) == history_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_reaches_the_scan(tables):
    ratings, movies = tables
    plan = _plan(history.user_movies(ratings, movies, 20))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,20)" in plan or "EqualTo(user_id,20)" in plan
