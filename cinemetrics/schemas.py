"""Fixed schemas of the stored tables.

Every reader passes an explicit schema, so no job pays for inference and a
table whose columns drift fails at read time instead of producing wrong types.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("other_user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("asked_at", T.TimestampType()),
])

# Column names of the ratings and catalogue CSV files as delivered.
RATINGS_CSV_HEADER = ["userId", "movieId", "rating", "timestamp"]
MOVIES_CSV_HEADER = ["movieId", "title", "genres"]

# Typed rows parsed out of delivered CSV lines.
PARSED_RATINGS = T.StructType(RATINGS.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

PARSED_MOVIES = T.StructType(MOVIES.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
