"""Rating sessions: runs of a user's ratings without a long pause.

Time is cut into slots no longer than the pause that ends a session, so all
ratings of a user within a slot belong together whatever else arrives. What is
kept of a slot is a few numbers per movie, which add up in any order; sessions
are then found among a user's slots instead of among the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOT_KEYS = ["user_id", "slot", "movie_id"]
SLOTS = T.StructType([T.StructField(name, T.LongType()) for name in [*SLOT_KEYS, "first_at", "last_at", "rows"]])


def rating_slots(ratings: DataFrame, gap: int) -> DataFrame:
    """First and last time and number of ratings per user, slot and movie; ratings without a time are left out."""
    return (ratings.where(F.col("rated_at").isNotNull())
            .withColumn("slot", F.col("rated_at") - F.pmod("rated_at", F.lit(gap + 1)))
            .groupBy(*SLOT_KEYS).agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"),
                                     F.count(F.lit(1)).alias("rows")))


def merged_slot():
    """The numbers of a slot whose parts arrived separately, as an aggregate over a struct ``v``."""
    return F.struct(F.min("v.first_at").alias("first_at"), F.max("v.last_at").alias("last_at"),
                    F.sum("v.rows").alias("rows"))


def sessions_of_slots(slots: DataFrame, gap: int) -> DataFrame:
    """``user_id, started_at, ended_at, rating_count, movie_count`` of each session.

    A session ends when the user's next rating is more than ``gap`` seconds
    later. The sort per user meets one row per slot, however many ratings the
    user has. Ratings without a movie count as ratings only.
    """
    spans = slots.groupBy("user_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = "OVER (PARTITION BY user_id ORDER BY slot)"
    starts = (spans.withColumn("before", F.expr(f"lag(last_at) {in_order}"))
              .withColumn("opens", F.expr(f"if(first_at - before <= {gap}, null, first_at)"))
              .select("user_id", "slot", F.expr(f"last_value(opens, true) {in_order}").alias("started_at")))
    return (slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "started_at")
            .agg(F.max("last_at").alias("ended_at"), F.sum("rows").alias("rating_count"),
                 F.count_distinct("movie_id").alias("movie_count")))
