"""Catalogue search and catalogue-only reports.

The catalogue is a dimension table: copies of a row share the movie id, so
``distinct_movies`` keeps one row per id. Searches are literal, case-sensitive
substring tests, exactly as the service has always answered them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import bracket_year_match, genre_contains, genre_tokens, release_year


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id: stored copies of a row are identical in every
    column, so a plain distinct collapses them with a hash aggregate."""
    return movies.distinct()


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """The distinct movie ids of the catalogue, the key set of a watch.

    Taken from whole distinct rows: an aggregate on ``movie_id`` alone would fix
    the partitions of a later join, and Spark could not split its hot ids."""
    return distinct_movies(movies).select("movie_id")


def movies_by_year(movies: DataFrame, year: str) -> DataFrame:
    """Titles containing "(" followed by the year text; one row per movie."""
    return distinct_movies(movies).where(bracket_year_match(str(year))).select("title")


def movies_in_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Titles whose genre list contains the text; one row per movie."""
    return distinct_movies(movies).where(genre_contains(genre)).select("title")


def movies_in_genres(movies: DataFrame, genres: Iterable[str]) -> DataFrame:
    """The genre search for every text of a list at once, labelled by the text.

    The list is a set. Each catalogue row is expanded once per listed text and
    filtered, so the catalogue is scanned once whatever the list length.
    """
    texts = sorted(set(genres))
    if not texts:
        return distinct_movies(movies).select(F.lit(None).cast("string").alias("genre"), "title").limit(0)
    expanded = distinct_movies(movies).select(
        "title", "genres", F.explode(F.array(*[F.lit(t) for t in texts])).alias("genre"))
    return expanded.where(genre_contains(F.col("genre"))).select("genre", "title")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)``: one row per distinct token of each movie."""
    return distinct_movies(movies).select(
        "movie_id", F.explode(genre_tokens("genres")).alias("genre"))


def genre_catalogue_counts(movies: DataFrame) -> DataFrame:
    """How many catalogue movies carry each genre token."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Each movie's release year from the bracketed year ending its title."""
    return distinct_movies(movies).select("movie_id", "title", release_year("title").alias("release_year"))


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more movie ids, with those ids ascending.

    The id list of a title is bounded by how many remakes share it; the
    aggregation is partial, so even a very common title is combined map-side.
    """
    return (distinct_movies(movies)
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movie_count") >= 2))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no ratings row names.

    The feed is first reduced to its distinct movie ids (a partial aggregate,
    so popular movies never skew the shuffle); only that small set meets the
    catalogue in the anti join.
    """
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return distinct_movies(movies).join(rated, "movie_id", "left_anti").select("movie_id", "title", "genres")


def _one_check(name: str, df: DataFrame, count_col) -> DataFrame:
    return df.agg(F.coalesce(count_col, F.lit(0)).cast("long").alias("row_count")).select(
        F.lit(name).alias("check"), "row_count")


def catalogue_quality_report(movies: DataFrame) -> DataFrame:
    """Rows of the catalogue, as stored, that fail each data-quality check.

    Always six rows: ``repeated_row``, ``shared_title``, ``null_genres``,
    ``no_year``, ``outer_space`` and ``odd_token``.
    """
    repeated = movies.groupBy("movie_id", "title", "genres").count()
    shared = movies.groupBy("title").agg(F.countDistinct("movie_id").alias("ids"))
    tokens = F.split(F.col("genres"), r"\|", -1)
    odd_token = F.exists(tokens, lambda t: (t != F.lit("(no genres listed)")) & (
        (t == F.lit(""))
        | t.contains(" ")
        | ((F.lower(F.substring(t, 1, 1)) == F.substring(t, 1, 1))
           & (F.upper(F.substring(t, 1, 1)) != F.substring(t, 1, 1)))))
    flags = movies.agg(
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(release_year("title").isNull()).alias("no_year"),
        F.count_if(F.col("title").startswith(" ") | F.col("title").endswith(" ")).alias("outer_space"),
        F.count_if(F.coalesce(odd_token, F.lit(False))).alias("odd_token"),
    )
    per_flag = flags.unpivot([], ["null_genres", "no_year", "outer_space", "odd_token"],
                             "check", "row_count").select("check", F.col("row_count").cast("long"))
    return (_one_check("repeated_row", repeated, F.sum(F.col("count") - 1))
            .unionByName(_one_check("shared_title", shared, F.sum(F.when(F.col("ids") >= 2, F.col("ids")))))
            .unionByName(per_flag))


def catalogue_history(movies: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Every title and genre list a movie has had, and the deliveries that set and replaced it.

    ``parsed_lines`` has ``movie_id, title, genres, file_name, line_no``. Files
    apply in the order of their names, and the last line on a movie counts. The
    catalogue's own row comes before all files, with a null ``valid_from``.
    """
    delivered = parsed_lines.groupBy("movie_id", "file_name").agg(
        F.max(F.struct("line_no", "title", "genres")).alias("line")).select(
        "movie_id", "line.title", "line.genres", "file_name")
    states = distinct_movies(movies).withColumn("file_name", F.lit(None).cast("string")).unionByName(delivered)
    order = Window.partitionBy("movie_id").orderBy("file_name")
    state = F.struct("title", "genres")
    return (states.withColumn("before", F.lag(state).over(order)).where(~F.col("before").eqNullSafe(state))
            .select("movie_id", F.row_number().over(order).cast("long").alias("version"), "title", "genres",
                    F.col("file_name").alias("valid_from"), F.lead("file_name").over(order).alias("valid_until")))
