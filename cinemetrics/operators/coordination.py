"""Accounts that rate the same movies at the same times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.operators.components import connected_components
from cinemetrics.storage import write_table

# How many slots of time are counted together.
SLOTS = 64


def _company(ratings: DataFrame, seconds: int, least_movies: int, least_share: float) -> DataFrame:
    """Where users may have met others: one row per user, movie and slot of time that has other users near.

    ``movies`` is how many movies the user rated, ``needed`` on how many of them
    a link takes a meeting, and ``crowd`` how many rows are in or next to the slot.
    Ratings are shuffled once, by movie and stretch of time. Slots at the edge of
    a stretch are also counted in the next one, so that all have their neighbours.
    """
    width = seconds + 1
    stretch = SLOTS * width
    timed = ratings.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
    slots = (timed.select("user_id", "movie_id", "rated_at", F.explode(F.expr(
                f"array_distinct(transform(array(-{width}, 0, {width}), near -> "
                f"rated_at + near - pmod(rated_at + near, {stretch})))")).alias("stretch"))
             .repartition("movie_id", "stretch")
             .withColumn("slot", F.col("rated_at") - F.pmod("rated_at", F.lit(width)))
             .groupBy("user_id", "movie_id", "stretch", "slot")
             .agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")))
    near = Window.partitionBy("movie_id", "stretch").orderBy("slot").rangeBetween(-width, width)
    crowded = (slots.withColumn("crowd", F.count(F.lit(1)).over(near))
               .where((F.col("crowd") > 1) & (F.col("slot") - F.pmod("slot", F.lit(stretch)) == F.col("stretch")))
               .drop("stretch"))
    # The small allowance keeps a share like 0.1 of 30 at 3 in binary fractions.
    users = (timed.groupBy("user_id").agg(F.count_distinct("movie_id").alias("movies"))
             .withColumn("needed", F.greatest(F.lit(least_movies), F.ceil(F.col("movies") * least_share - 1e-6)))
             .where(F.col("movies") >= least_movies))
    return crowded.join(users, "user_id")


def linked_raters(ratings: DataFrame, seconds: int = 3600, least_movies: int = 5,
                  least_share: float = 0.5) -> DataFrame:
    """``user_id, other_user_id``: each pair of linked users once, the one with fewer movies first.

    Two users meet on a movie when they rated it at most ``seconds`` apart. A
    link takes meetings on ``least_movies`` movies, which are also
    ``least_share`` of the movies of the user with fewer. Of the m movies where
    a user with fewer may have met others, all but ``needed - 1`` hold at least
    one meeting of every link. So partners are looked for where the fewest
    others are, and crowded premieres are read only to count the meetings of
    the pairs found.
    """
    spark = ratings.sparkSession
    cells = write_table(spark, _company(ratings, seconds, least_movies, least_share), "rated_in_company")
    places = (cells.groupBy("user_id", "movie_id", "needed").agg(F.sum("crowd").alias("crowd"))
              .withColumn("place", F.expr("row_number() OVER (PARTITION BY user_id ORDER BY crowd, movie_id)"))
              .withColumn("m", F.expr("count(*) OVER (PARTITION BY user_id)"))
              .where("place <= m - needed + 1").select("user_id", "movie_id"))
    # Places and pairs are mostly few. Written first, they go to the ratings instead of having these shuffled.
    places = write_table(spark, places, "meeting_places")
    width = seconds + 1

    def around(some: DataFrame) -> DataFrame:
        return some.drop("crowd").withColumn("slot", F.explode(F.expr(f"array(slot - {width}, slot, slot + {width})")))

    others = cells.select("movie_id", "slot", *(F.col(c).alias(f"other_{c}")
                                                for c in ["user_id", "movies", "first_at", "last_at"]))
    near = F.expr(f"other_first_at - last_at <= {seconds} AND first_at - other_last_at <= {seconds}")
    fewer = F.expr("struct(movies, user_id) < struct(other_movies, other_user_id)")
    pair = ["user_id", "other_user_id"]
    found = (around(cells.join(places, ["user_id", "movie_id"], "left_semi"))
             .join(others.join(places.select("movie_id").distinct(), "movie_id", "left_semi"), ["movie_id", "slot"])
             .where(near & fewer).select(*pair).distinct())
    found = write_table(spark, found, "possible_links")
    theirs = others.join(found.select("other_user_id"), "other_user_id", "left_semi")
    met = (around(found.join(cells, "user_id")).join(theirs, ["other_user_id", "movie_id", "slot"]).where(near)
           .groupBy(*pair, "needed").agg(F.count_distinct("movie_id").alias("met")))
    return met.where("met >= needed").select(*pair)


def coordinated_raters(ratings: DataFrame, seconds: int = 3600, least_movies: int = 5,
                       least_share: float = 0.5) -> DataFrame:
    """Every user with the group that links lead to: its smallest user id, its size, and the user's own links.

    See :func:`linked_raters` for what links two users. A user without links is
    a group of one.
    """
    if seconds < 0 or least_movies < 1 or not 0 <= least_share <= 1:
        raise ValueError("seconds can't be negative, least_movies is at least 1 and least_share a share")
    links = write_table(ratings.sparkSession, linked_raters(ratings, seconds, least_movies, least_share), "rater_links")
    roots = connected_components(links.toDF("node", "near"))
    linked = (links.select(F.explode(F.array("user_id", "other_user_id")).alias("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("linked_users")))
    members = (linked.join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
               .select("user_id", F.coalesce("root", "user_id").alias("group_id"), "linked_users"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (ratings.select("user_id").distinct().join(members.join(sizes, "group_id"), "user_id", "left")
            .select("user_id", F.coalesce("group_id", "user_id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("linked_users", F.lit(0)).cast("long").alias("linked_users")))
