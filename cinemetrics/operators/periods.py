"""Audiences of any span of days, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import unix_day
from cinemetrics.operators.catalogue import movie_genres

# Entries of a summary, as a power of two. Smaller audiences are exact; the standard error of others is 0.8%.
SKETCH_BITS = 14
DAILY_VIEWERS = "day date, genre string, viewers binary"


def daily_viewers(ratings: DataFrame, movies: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``day, genre, viewers``: a summary of the different users who watched a genre on a day."""
    dated = ratings.where("movie_id IS NOT NULL").select("user_id", "movie_id", unix_day("rated_at").alias("day"))
    watched = dated.where("day IS NOT NULL").distinct().join(movie_genres(movies), "movie_id")
    return watched.groupBy("day", "genre").agg(F.theta_sketch_agg("user_id", sketch_bits).alias("viewers"))


def calendar_periods(days: DataFrame) -> DataFrame:
    """``first_day, last_day`` of every month, quarter and year that holds one of the days."""
    months = days.select(F.trunc("day", "month").alias("month")).distinct()
    spans = [F.struct(F.trunc("month", unit).alias("first_day"),
                      F.date_sub(F.add_months(F.trunc("month", unit), length), 1).alias("last_day"))
             for unit, length in (("month", 1), ("quarter", 3), ("year", 12))]
    return months.select(F.explode(F.array(*spans)).alias("span")).select("span.*").distinct()


def audience_of_periods(viewers: DataFrame, periods: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``first_day, last_day, genre, viewers_estimate`` for each period with a watch.

    Reads the output of :func:`daily_viewers` only. A period is listed by its
    days, as many as it has, so that they join by equality.
    """
    listed = periods.select("first_day", "last_day").where("first_day <= last_day").distinct()
    days = listed.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return viewers.join(days, "day").groupBy("first_day", "last_day", "genre").agg(
        F.theta_sketch_estimate(F.theta_union_agg("viewers", sketch_bits)).cast("double").alias("viewers_estimate"))
