"""History, search and ranking jobs on the stored tables and on rows made up for the tests."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from cinemetrics import schemas
from cinemetrics.operators.hindsight import score_against_mean_then
from cinemetrics.operators.preference import preference_ranking, without_habits
from cinemetrics.operators.title_search import likely_titles, ranked_title_search, title_index
from cinemetrics.plans import approximate, quality
from cinemetrics.plans.common import load
from cinemetrics.storage import write_table
from tests.conftest import data_dir, duck, rows_of_spark


def test_scores_of_the_same_second_do_not_see_each_other(spark):
    rows = [(1, 1, 4.0, 86_399), (2, 1, 2.0, 86_399), (2, 1, 2.0, 86_399), (1, 2, 3.0, 86_400), (2, 1, 5.0, 200_000),
            (1, 1, None, 5), (1, None, 1.0, 5), (1, 1, 1.0, None)]
    found = score_against_mean_then(spark.createDataFrame(rows, schemas.RATINGS)).drop("rating").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 86_399, 0, None, 0, None), (1, 2, 86_400, 0, None, 1, 4.0),
                                         (2, 1, 86_399, 0, None, 0, None), (2, 1, 200_000, 2, 3.0, 1, 2.0)]


def test_the_feed_is_not_shuffled_for_joins(spark):
    """Only the two shuffles by movie and by user move whole scores; all that joins them is short."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = score_against_mean_then(load(spark, data_dir("sf0.01"))[0])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_COL") == 2


def test_steps_to_preferences_do_not_shuffle_scores(spark):
    """Numbers per user and movie come to the scores, whatever the size up to which Spark does so by itself."""
    scores = load(spark, data_dir("sf0.01"))[0].dropna()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = without_habits(scores, "rating", 10.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_common_words_lose_no_title(spark):
    """With almost every word held to be common, the answers stay the same."""
    lookups = spark.read.parquet(data_dir("sf0.01") + "/lookups.parquet")
    _, catalogue = load(spark, data_dir("sf0.01"))
    usual, few = (rows_of_spark(ranked_title_search(lookups, catalogue, common=n)) for n in (10 ** 9, 3))
    assert usual and sorted(usual, key=repr) == sorted(few, key=repr)


def test_common_words_alone_bring_few_titles(spark):
    """Made-up titles that all hold one of two common words; the texts ask for both and for an unknown one."""
    movies = spark.range(400).selectExpr("id AS movie_id", "concat(if(id % 2 = 0, 'river ', 'road '), id) AS title", "'x' AS genres")
    texts = spark.range(50).selectExpr("array('river', 'road', concat('z', id)) AS words")
    index = write_table(spark, title_index(movies), "title_index")
    assert likely_titles(texts, index, 10, 100).count() == 50 * 2 * 10


def test_preferences_solve_the_least_squares_problem(spark):
    ratings, catalogue = load(spark, data_dir("odd"))
    found = preference_ranking(ratings, catalogue).orderBy("rank").collect()
    scores = duck(data_dir("odd")).execute(
        f"SELECT user_id, movie_id, rating FROM ({quality.CURRENT_RATINGS_SQL}) "
        "WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)").fetchall()
    users, items = ({key: i for i, key in enumerate(sorted({s[c] for s in scores}))} for c in (0, 1))
    level, habit, merit = 0.0, np.zeros(len(users)), np.zeros(len(items))
    u, m = (np.array([index[s[c]] for s in scores]) for c, index in ((0, users), (1, items)))
    r = np.array([s[2] for s in scores])
    for _ in range(3000):  # one set of numbers after the other, until nothing changes
        level = np.mean(r - habit[u] - merit[m])
        habit = np.bincount(u, r - level - merit[m]) / (np.bincount(u) + 10)
        merit = np.bincount(m, r - level - habit[u]) / (np.bincount(m) + 10)
    assert [f.movie_id for f in found if f.movie_id not in items] == []
    assert len(found) == len(items)
    assert max(abs(f.adjusted_score - level - merit[items[f.movie_id]]) for f in found) < 1e-6
    assert [f["rank"] for f in found] == list(range(1, len(found) + 1))
    assert all(a.adjusted_score >= b.adjusted_score for a, b in zip(found, found[1:]))
    assert preference_ranking(ratings.limit(0), catalogue).count() == 0


def test_audiences_are_near_the_exact_numbers(spark, tmp_path):
    store = str(tmp_path)
    found = approximate.audience_of_any_period(spark, data_dir("sf0.01"), store=store).collect()
    exact = duck(data_dir("sf0.01")).execute(
        "WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies), "
        "w AS (SELECT user_id, genre, CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings "
        "JOIN g USING (movie_id) WHERE genre <> '' AND rated_at IS NOT NULL) "
        "SELECT CAST(date_trunc(unit, day) AS DATE), CAST(date_trunc(unit, day) + CASE unit WHEN 'month' THEN INTERVAL 1 MONTH "
        "WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END - INTERVAL 1 DAY AS DATE), genre, "
        "count(DISTINCT user_id) FROM w, (VALUES ('month'), ('quarter'), ('year')) AS u(unit) GROUP BY ALL").fetchall()
    exact = {row[:3]: row[3] for row in exact}
    assert {(f.first_day, f.last_day, f.genre) for f in found} == exact.keys()
    for f in found:
        n = exact[f.first_day, f.last_day, f.genre]
        assert abs(f.viewers_estimate - n) <= (1 if n < 100 else 0.05 * n)
    span = (date(2010, 3, 5), date(2012, 7, 8))
    again = approximate.audience_of_any_period(spark, "/nowhere", [span, span], store)
    assert len({r.genre for r in again.collect()}) == again.count() > 0
