"""Approximate aggregates that stay cheap at any scale.

Distinct counts use HyperLogLog++ and theta sketches, and medians use Greenwald-Khanna
quantile summaries; both are mergeable partial aggregates, so each map task
ships a fixed-size sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.operators.catalogue import catalogue_ids, movie_genres

# Relative standard deviation of the HyperLogLog++ sketch of the whole feed.
DISTINCT_RSD = 0.005
# Theta sketches of 2^14 entries: exact up to that many users, then within about 1%.
GROUP_SKETCH_BITS = 14
# Accuracy of the quantile summaries: relative rank error is 1 / accuracy.
MEDIAN_ACCURACY = 10000


def approx_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct users in the feed."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("rater_estimate"))


def approx_genre_audience_sizes(ratings: DataFrame, movies: DataFrame, sketch_bits: int = GROUP_SKETCH_BITS) -> DataFrame:
    """Estimated distinct viewers per genre token."""
    return (ratings.select("user_id", "movie_id").join(movie_genres(movies), "movie_id")
            .groupBy("genre")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", sketch_bits)).cast("double")
                 .alias("user_count_estimate")))


def approx_movie_median_rating(ratings: DataFrame, movies: DataFrame,
                               accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Estimated median score of each catalogue movie with a non-null score.

    The estimate is always one of the movie's own scores.
    """
    medians = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
               .groupBy("movie_id")
               .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_estimate")))
    return medians.join(catalogue_ids(movies), "movie_id", "left_semi")


def approx_top_movies_by_watches(ratings: DataFrame, movies: DataFrame, support: float = 0.01) -> DataFrame:
    """Movies holding at least ``support`` of all watches, with their watch counts.

    Movie ids are bounded by the catalogue, so the per-movie counts of one
    partial-aggregated pass are exact; the total is a scalar subquery summing
    that same per-movie table, whose shuffle Spark reuses.
    """
    counts = (ratings.join(catalogue_ids(movies), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("watches")))
    total = counts.agg(F.sum("watches")).scalar()
    return (counts.where(F.col("watches") >= total * F.lit(support))
            .select("movie_id", F.col("watches").cast("double").alias("watch_estimate")))
