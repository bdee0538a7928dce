"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are equal when they match after removing white space. The index holds one
row per different text, under the 64-bit hash of the text:

1. A directory of hash prefixes starts with one bucket and splits wherever a
   bucket would hold more than ``bucket_rows`` different hashes.
2. The directory sends every row to its bucket. There Spark groups the rows by
   hash and whitespace-free text. It combines copies before it shuffles them, so
   a text that makes up a third of the corpus costs one row per task, and it
   compares the bytes of texts whose hashes collide.
3. Tasks each take a range of the buckets and write it, sorted, to the shared
   folder. Different texts under one hash follow each other as a chain.
4. Every row of the input is then looked up in its bucket.

The text of a row is shuffled once; all other steps carry hashes and ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.row_ids import with_row_ids
from cinemetrics.plans.common import write_table

# The directory goes to every task. Beyond this number, buckets grow instead of getting more.
MOST_BUCKETS = 1 << 16

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def directory(keys: DataFrame, bucket_rows: int) -> DataFrame:
    """``prefix, bucket, depth``: the bucket of each prefix of ``depth`` bits in use.

    A bucket is the shortest prefix under which at most ``bucket_rows`` of the
    keys lie. The directory has some sixteen times as many entries as there are
    buckets, at most a million; for that, buckets are larger in a very large corpus.
    """
    n_keys = max(1, keys.count())
    bucket_rows = max(bucket_rows, math.ceil(n_keys / MOST_BUCKETS))
    depth = max(4, math.ceil(math.log2(n_keys / bucket_rows)) + 4)
    counts = keys.groupBy(F.shiftrightunsigned("text_key", 64 - depth).alias("prefix")).agg(F.count("*").alias("n"))
    bucket = F.coalesce(
        *(F.expr(f"CASE WHEN sum(n) OVER (PARTITION BY shiftrightunsigned(prefix, {depth - d})) <= {bucket_rows} "
                 f"THEN {1 << d} + shiftrightunsigned(prefix, {depth - d}) END") for d in range(depth)),
        F.lit(1 << depth) + F.col("prefix"))
    return counts.coalesce(1).select("prefix", bucket.alias("bucket"), F.lit(depth).alias("depth"))


def in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` to which the directory sends their ``text_key``."""
    depth = buckets.select("depth").first()
    prefix = F.shiftrightunsigned("text_key", 64 - (depth[0] if depth else 4))
    # The directory has a few entries per bucket, so every task gets it whole.
    return rows.withColumn("prefix", prefix).join(F.broadcast(buckets.drop("depth")), "prefix").drop("prefix")


def text_index(rows: DataFrame) -> DataFrame:
    """A row per different text of each bucket, with the document that stays for it."""
    # The greatest (length, minus id) is the longest text with the smallest id.
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id")))
    return rows.groupBy("bucket", "text_key", "plain").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "bucket", "text_key", F.unhex(F.sha2("plain", 256)).alias("digest"), (-F.col("best.minus_id")).alias("keep_id"),
        "group_size")


def exact_duplicates(docs: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: the document that stays for its text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the one
    with the most characters stays, then the smallest id. Null and blank texts
    are equal to each other. Repeated rows count as copies, and all rows with
    the id that stays are kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    plain = without_white_space(F.col("text"))
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), plain.alias("plain"))
    rows = rows.withColumn("text_key", F.xxhash64("plain"))
    keys = write_table(spark, rows.select("text_key").distinct(), "exact_dedup_keys")
    rows = in_buckets(rows, write_table(spark, directory(keys, bucket_rows), "exact_dedup_directory"))
    # Written before it is dealt out, as finding the ranges would group the texts once more.
    index = write_table(spark, text_index(rows), "exact_dedup_texts")
    index = write_table(spark, index.repartitionByRange("bucket", "text_key").sortWithinPartitions(
        "bucket", "text_key", "digest"), "exact_dedup_index")

    entries = rows.select("doc_id", "bucket", "text_key", F.unhex(F.sha2("plain", 256)).alias("digest"))
    return entries.join(index, ["bucket", "text_key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns."""
    rows = with_row_ids(docs)
    found = exact_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), bucket_rows)
    dropped = found.filter("NOT kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").drop("row_id")
