"""A ranking of movies that strict and generous raters do not skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.operators.catalogue import distinct_movies
from cinemetrics.operators.numbering import numbered
from cinemetrics.operators.quality import current_ratings
from cinemetrics.storage import write_table


def without_habits(scores: DataFrame, value: str, shrink: float) -> DataFrame:
    """Sums of ``value`` per movie and in all, after taking off what is each user's own.

    A user's own part is the sum of the user's values over their number plus
    ``shrink``. Returns ``key, amount``, where a null key has the sum of all.
    """
    habits = scores.groupBy("user_id").agg((F.sum(value) / (F.count("*") + shrink)).alias("habit"))
    left = scores.join(F.broadcast(habits), "user_id").groupBy("movie_id").agg(F.sum(F.col(value) - F.col("habit")).alias("amount"))
    left = left.withColumnRenamed("movie_id", "key")
    return left.unionByName(left.agg(F.sum("amount").alias("amount")).select(F.lit(None).cast("long").alias("key"), "amount"))


def adjusted_scores(scores: DataFrame, shrink: float = 10.0, tolerance: float = 1e-10, steps: int = 200) -> DataFrame:
    """``movie_id, score_count, adjusted_score`` from ``user_id, movie_id, rating``.

    A score is taken as the sum of an overall level, the user's habit and the
    movie's merit. These minimise the squared differences plus ``shrink`` times
    all squared habits and merits; the adjusted score is level plus merit.

    Habits follow from the other numbers, so conjugate gradients search for
    level and merits only. Each step sends one number per movie and one per
    user to every task, so the scores themselves are not shuffled. If each user's
    scores lie together, little more than one sum per user is. A step ends the
    search when the squared error has fallen by ``tolerance`` squared.
    """
    spark = scores.sparkSession
    counts = scores.groupBy(F.col("movie_id").alias("key")).agg(F.count("*").alias("n"))
    counts = counts.unionByName(counts.agg(F.sum("n").alias("n")).select(F.lit(None).cast("long").alias("key"), "n"))
    same = F.col("key").eqNullSafe(F.col("other"))

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.withColumnRenamed("key", "other"), same).drop("other")

    penalty = F.when(F.col("key").isNull(), 0.0).otherwise(shrink)
    state = beside(counts, without_habits(scores, "rating", shrink)).select(
        "key", "n", (F.col("n") + penalty).alias("scale"), F.lit(0.0).alias("x"), F.col("amount").alias("r")).withColumn(
        "p", F.col("r") / F.col("scale"))
    state = write_table(spark, state, "preference")
    error = first = state.agg(F.sum(F.col("r") * F.col("p"))).first()[0] or 0.0
    for _ in range(steps):
        if error <= first * tolerance ** 2:
            break
        level = state.where("key IS NULL").select("p").first()[0]
        directed = scores.join(F.broadcast(state.select(F.col("key").alias("movie_id"), "p")), "movie_id").withColumn(
            "along", F.col("p") + F.lit(level))
        state = write_table(spark, beside(state, without_habits(directed, "along", shrink)).withColumn(
            "q", F.col("amount") + penalty * F.col("p")).drop("amount"), "preference")
        step = error / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before, error = error, state.agg(F.sum(F.col("r") * F.col("r") / F.col("scale"))).first()[0]
        state = state.withColumn("p", F.col("r") / F.col("scale") + error / before * F.col("p"))
    level = state.where("key IS NULL").select("x").first()
    return state.where("key IS NOT NULL").select(
        F.col("key").alias("movie_id"), F.col("n").alias("score_count"),
        (F.col("x") + F.lit(level[0] if level else 0.0)).alias("adjusted_score"))


def preference_ranking(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title, score_count, adjusted_score, rank`` of every catalogue movie with a current score."""
    titles = distinct_movies(movies).select("movie_id", "title")
    scores = current_ratings(ratings).where("rating IS NOT NULL AND user_id IS NOT NULL").join(
        titles, "movie_id", "left_semi").select("user_id", "movie_id", "rating").repartition("user_id")
    scores = write_table(ratings.sparkSession, scores, "preference_scores")
    ranked = numbered(adjusted_scores(scores).withColumn("below", -F.col("adjusted_score")), "below", "movie_id", name="rank")
    return ranked.join(titles, "movie_id").select("movie_id", "title", "score_count", "adjusted_score", "rank")
