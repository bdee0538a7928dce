"""Readers for ratings and catalogue CSV files with a header row.

The header must hold exactly the expected names, in any order, which all files
of a folder share. Reading fails on the first row that does not parse, even if
the rows are only counted. The columns get the library's names. The
catalogue reader honours CSV quoting: a quoted field may hold commas, and a
doubled quote inside stands for one quote. An empty field reads as null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_CSV = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES_CSV = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

_STRICT = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def _header(spark: SparkSession, path: str, fields: T.StructType) -> list[str]:
    """The header that all files under ``path`` share.

    Spark itself compares headers without regard to case. So the first line of
    every file is read here, each by a job of its own that reads no more than that.
    """
    def names(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**_STRICT).csv(file).columns)

    files = spark.read.options(**_STRICT).csv(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(files, pool.map(names, files)))
    wrong = {file: header for file, header in headers.items()
             if sorted(header) != sorted(fields.fieldNames()) or header != headers[files[0]]}
    if wrong or not files:
        raise ValueError(f"expected the header {fields.fieldNames()} in {path}, in the same order in all files; found {wrong}")
    return list(headers[files[0]])


def _read(spark: SparkSession, path: str, fields: T.StructType) -> DataFrame:
    header = _header(spark, path, fields)
    rows = spark.read.options(**_STRICT).schema(T.StructType([fields[name] for name in header])).csv(path)
    # True for every row; it needs all fields, so each one is parsed whatever is selected later.
    return rows.where(F.length(F.concat_ws("", *(F.col(name).cast("string") for name in header))) >= 0)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from ratings CSV files under ``path``."""
    df = _read(spark, path, RATINGS_CSV)
    return df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                     "rating", F.col("timestamp").alias("rated_at"))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, title, genres`` from catalogue CSV files under ``path``."""
    df = _read(spark, path, MOVIES_CSV)
    return df.select(F.col("movieId").alias("movie_id"), "title", "genres")
