"""What was known of a movie and of a user when a score was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.operators.quality import RATING_COLUMNS

# A movie or user with more than one in LARGE of all scores is summed in spans of SPAN seconds.
LARGE, SPAN = 1000, 90 * 86400


def in_spans(scores: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """``scores`` shuffled by ``key`` and ``span``, which is null for all keys but the ``large`` ones."""
    span = F.when(F.col("large"), F.floor(F.col("rated_at") / SPAN))
    return scores.join(F.broadcast(large), key, "left").withColumn("span", span).drop("large").repartition(key, "span")


def large_keys(scores: DataFrame, key: str) -> DataFrame:
    """``key, large``: the keys with so many scores that one task should not sum them, fewer than ``LARGE``."""
    counts = scores.groupBy(key).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") > counts.agg(F.sum("n") / LARGE).scalar()).select(key, F.lit(True).alias("large"))


def with_figures_before(placed: DataFrame, scores: DataFrame, large: DataFrame, key: str, prefix: str) -> DataFrame:
    """``placed`` (see :func:`in_spans`) with number and mean of the key's scores of earlier seconds.

    Scores are summed where they lie, within their span. What the earlier spans
    of a large key add is a short table that goes to every task.
    """
    def earlier(value: Column, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    across = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (scores.join(F.broadcast(large), key, "left_semi").distinct()
             .groupBy(key, F.floor(F.col("rated_at") / SPAN).alias("span"))
             .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
             .select(key, "span", earlier(F.col("n"), across).alias("spans_n"),
                     earlier(F.col("total"), across).alias("spans_total")))
    within = Window.partitionBy(key, "span").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({"n": F.count("*").over(within), "total": earlier(F.col("rating"), within)})
    n = F.col("n") + F.coalesce("spans_n", F.lit(0))
    total = F.col("total") + F.coalesce("spans_total", F.lit(0))
    return (summed.join(F.broadcast(spans), [key, "span"], "left")
            .withColumns({f"{prefix}_scores_before": n, f"{prefix}_mean_before": F.when(n > 0, total / n)})
            .drop("span", "n", "total", "spans_n", "spans_total"))


def score_against_mean_then(ratings: DataFrame) -> DataFrame:
    """Each different score with what was known when it was given.

    ``movie_scores_before`` and ``movie_mean_before`` count and average the
    movie's scores of earlier seconds, ``user_scores_before`` and
    ``user_mean_before`` the user's. Rows without a user, movie, score or time are
    left out; the catalogue plays no part. The feed is shuffled twice, by movie
    and by user.
    """
    scores = ratings.select(*RATING_COLUMNS).dropna()
    movies, users = large_keys(scores, "movie_id"), large_keys(scores, "user_id")
    # Copies of a row have the same movie and time, so they meet in the shuffle by movie.
    by_movie = with_figures_before(in_spans(scores, movies, "movie_id").distinct(), scores, movies, "movie_id", "movie")
    return with_figures_before(in_spans(by_movie, users, "user_id"), scores, users, "user_id", "user").select(
        "user_id", "movie_id", "rated_at", "rating", "movie_scores_before", "movie_mean_before",
        "user_scores_before", "user_mean_before")
