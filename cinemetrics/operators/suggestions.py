"""Titles that a user most likely meant, for requests that match none exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.operators.lookups import route

FARTHEST = 2  # changed characters at which a title still counts as meant
PARTS = FARTHEST + 1


def _compared(title: str) -> Column:
    return F.lower(F.trim(title))


def _cut(length: str) -> list[Column]:
    """Where each of the parts of a text of that length begins and ends."""
    return [F.expr(f"{length} * {step} div {PARTS}").cast("int").alias(name)
            for step, name in (("part", "first"), ("(part + 1)", "last"))]


def close_texts(typed: DataFrame, titles: DataFrame) -> DataFrame:
    """``typed, text, distance`` for texts at most ``FARTHEST`` changes apart.

    Both tables have one column of distinct texts, ``typed`` and ``text``. Cut
    in one part more than there are changes, a title has a part that stands
    unchanged in the typed text, moved by no more places than there are
    changes. An equi-join on such parts finds the pairs to measure.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    pieces = (titles.select("text", F.char_length("text").alias("length"), parts)
              .select("*", *_cut("length"))
              .select("text", "length", "part", F.expr("substring(text, first + 1, last - first)").alias("piece")))
    probes = (typed.withColumn("typed_length", F.char_length("typed"))
              .select("*", F.explode(F.expr(f"sequence(greatest(typed_length - {FARTHEST}, 0), typed_length + {FARTHEST})"))
                      .alias("length"))
              .select("*", parts).select("*", *_cut("length"))
              .select("*", F.explode(F.expr(f"sequence(first - {FARTHEST}, first + {FARTHEST})")).alias("at"))
              .where("at >= 0 AND at + last - first <= typed_length")
              .select("typed", "length", "part", F.expr("substring(typed, at + 1, last - first)").alias("piece"))
              .distinct())
    return (probes.join(pieces, ["length", "part", "piece"]).select("typed", "text").distinct()
            .withColumn("distance", F.levenshtein("typed", "text", FARTHEST)).where("distance >= 0"))


def suggest_titles(lookups: DataFrame, movies: DataFrame) -> DataFrame:
    """``lookup_id, typed_title, suggested_title, distance``: the closest catalogue titles.

    Outer spaces and case don't count as changes. Every title at the smallest
    distance is given; requests with no title near enough have no row.
    """
    titles = movies.select("title").distinct()
    asked = route(lookups, "movie_by_title", "title").select("lookup_id", "title").join(
        titles, "title", "left_anti").withColumn("typed", _compared("title"))
    known = titles.withColumn("text", _compared("title"))
    near = close_texts(asked.select("typed").distinct(), known.select("text").distinct())
    nearest = near.withColumn("least", F.expr("min(distance) OVER (PARTITION BY typed)")).where("distance = least")
    return (asked.withColumnRenamed("title", "typed_title").join(nearest, "typed")
            .join(known.withColumnRenamed("title", "suggested_title"), "text")
            .select("lookup_id", "typed_title", "suggested_title", "distance"))
