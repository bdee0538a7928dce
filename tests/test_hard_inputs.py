"""Inputs that are rare in the stored tables: split files, large ids, wrong times, ties and hot keys."""

from __future__ import annotations

import os
import tempfile

import pytest
from cinemetrics.functions import release_year
from cinemetrics.operators import approx, history, lookups
from cinemetrics.operators.numbering import numbered
from cinemetrics.sources import csv_files
from cinemetrics.sources.tables import read_lookups, read_movies, read_ratings
from tests.conftest import data_dir


def test_small_audiences_are_counted_exactly(spark):
    movies = spark.range(300).selectExpr("id AS movie_id", "'x' AS title", "concat('g', id) AS genres")
    ratings = spark.range(300 * 97).selectExpr("id AS user_id", "id % 300 AS movie_id", "3D AS rating", "0L AS rated_at")
    sizes = approx.approx_genre_audience_sizes(ratings, movies)
    assert {r.user_count_estimate for r in sizes.collect()} == {97.0}


def test_a_year_must_end_the_title(spark):
    titles = spark.createDataFrame([("A (1995)",), ("A (1995)\n",), ("A (1995) ",)], "title string")
    assert [r[0] for r in titles.select(release_year("title")).collect()] == [1995, None, 1995]


def test_numbers_follow_the_order(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 AS v").repartition(7)
    assert sorted((r.row_no, r.v) for r in numbered(rows, "v").collect()) == [(i + 1, i) for i in range(1000)]
    assert numbered(rows.limit(0), "v").count() == 0


def test_csv_readers_are_strict(spark):
    def written(text: str) -> str:
        folder = tempfile.mkdtemp(prefix="csv-")
        with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as file:
            file.write(text)
        return folder

    swapped = csv_files.read_ratings_csv(spark, written("movieId,userId,timestamp,rating\n2,1,4,3.5\n"))
    assert [tuple(r) for r in swapped.collect()] == [(1, 2, 3.5, 4)]
    with pytest.raises(Exception):
        csv_files.read_ratings_csv(spark, written("USERID,movieid,Rating,timestamp\n1,2,3,4\n")).count()
    with pytest.raises(Exception):
        csv_files.read_ratings_csv(spark, written("userId,movieId,rating,timestamp\n1,2,four,4\n")).count()


def test_hot_keys_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.shuffle.partitions": "40",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    folder = tempfile.mkdtemp(prefix="feed-") + "/ratings"
    read_ratings(spark, data_dir("sf0.1")).repartition(8).write.parquet(folder)
    feed, movies = spark.read.parquet(folder), read_movies(spark, data_dir("sf0.1"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        asked = read_lookups(spark, data_dir("sf0.1"))
        for result in (history.extreme_titles(feed, movies), history.user_watch_counts(feed, movies),
                       lookups.lookup_user_movies(asked, feed, movies), lookups.lookup_user_counts(asked, feed, movies)):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
