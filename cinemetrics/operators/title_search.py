"""Titles ranked by how well they fit typed words (the BM25 formula)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.operators.catalogue import distinct_movies
from cinemetrics.operators.lookups import route
from cinemetrics.storage import write_table

SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: str) -> Column:
    """The lower-case words of a text, cut at white space and ASCII punctuation."""
    return F.filter(F.split(F.lower(text), r"[\p{IsWhite_Space}\p{Punct}]+"), lambda word: word != "")


def title_index(movies: DataFrame) -> DataFrame:
    """``word, movie_id, weight, n_titles``: what each word of a title adds to its score, and how many titles have it."""
    listed = distinct_movies(movies).select("movie_id", words("title").alias("words"))
    whole = listed.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean_length"))
    counted = (listed.select("movie_id", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("movie_id", "word", "length").agg(F.count("*").alias("f")))
    titles = counted.groupBy("word").agg(F.count("*").alias("n_titles"))
    n, mean_length = (whole.select(c).scalar() for c in ("n", "mean_length"))
    rarity = F.log(1 + (n - F.col("n_titles") + 0.5) / (F.col("n_titles") + 0.5))
    frequency = F.col("f") * (SATURATION + 1) / (F.col("f") + SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length))
    return counted.join(titles, "word").select("word", "movie_id", (rarity * frequency).alias("weight"), "n_titles")


def best(scored: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` highest scores per key with their ``rank``, ties to the smaller movie_id."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "movie_id")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)


def word_pairs(texts: DataFrame, key: str, words: str) -> DataFrame:
    """``key, first, second``: each two different words of a text's word set, in order."""
    firsts = texts.select(key, words, F.explode(words).alias("first"))
    return firsts.select(key, "first", F.explode(F.filter(words, lambda word: word > F.col("first"))).alias("second"))


def likely_titles(texts: DataFrame, index: DataFrame, k: int, common: int) -> DataFrame:
    """``words, movie_id``: for each text's set of ``words``, titles that hold its best ``k``.

    A word that more than ``common`` titles have, such as "the", would pair its
    texts with much of the catalogue. So a title is taken only if it shares a
    rarer word or two common ones with the text, or if it is among the best
    ``k`` titles of a common word. That loses none: any other title shares one
    common word, and the best ``k`` of that word come before it.
    """
    kinds = index.groupBy("word").agg(F.max("n_titles").alias("n_titles"))
    known = texts.select("words", F.explode("words").alias("word")).join(kinds, "word")
    rare = known.where(F.col("n_titles") <= common).join(index.select("word", "movie_id"), "word").select("words", "movie_id")
    usual = known.where(F.col("n_titles") > common).select("words", "word")
    usual_index = index.where(F.col("n_titles") > common).join(usual.select("word"), "word", "left_semi")
    leading = best(usual_index.withColumn("score", F.round("weight", 6)), "word", k)
    asked_pairs = word_pairs(usual.groupBy("words").agg(F.collect_set("word").alias("usual")), "words", "usual")
    title_pairs = word_pairs(usual_index.groupBy("movie_id").agg(F.collect_set("word").alias("usual")), "movie_id", "usual")
    return (rare.unionByName(usual.join(leading, "word").select("words", "movie_id"))
            .unionByName(asked_pairs.join(title_pairs, ["first", "second"]).select("words", "movie_id")).distinct())


def ranked_title_search(lookups: DataFrame, movies: DataFrame, k: int = 10, common: int = 1000) -> DataFrame:
    """``lookup_id, rank, movie_id, title, score``: the ``k`` titles that fit each title request best.

    Requests with the same words are answered once, from the titles that
    :func:`likely_titles` finds for them.
    """
    index = write_table(movies.sparkSession, title_index(movies), "title_index")
    asked = route(lookups, "movie_by_title", "title").select(
        "lookup_id", F.array_sort(F.array_distinct(words("title"))).alias("words"))
    candidates = likely_titles(asked.select("words").distinct(), index, k, common)

    weights = index.groupBy("movie_id").agg(F.collect_list(F.struct("word", "weight")).alias("weights"))
    shared = F.filter("weights", lambda entry: F.array_contains("words", entry["word"]))
    score = F.aggregate(shared, F.lit(0.0), lambda total, entry: total + entry["weight"])
    scored = candidates.join(weights, "movie_id").select("words", "movie_id", F.round(score, 6).alias("score"))
    titles = distinct_movies(movies).select("movie_id", "title")
    return asked.join(best(scored, "words", k), "words").join(titles, "movie_id").select(
        "lookup_id", "rank", "movie_id", "title", "score")
