"""Turning counted rows back into repeated rows without building huge arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies produced from one array.
CHUNK = 4096


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (dropping the count column).

    Callers pre-aggregate repeated rows into counts so that joins and shuffles
    move one row per distinct value; this restores the repeats at the end. A
    count is first split into chunks of at most ``chunk`` copies, the chunks
    are spread across partitions, and only then expanded, so a value repeated
    billions of times is neither one giant array nor one task's work.
    """
    n = F.col(count_col)
    chunks = df.select("*", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk"))
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return (spread.select("*", F.explode(F.array_repeat(F.lit(True), size)).alias("_copy"))
            .drop("_copy", "_chunk", count_col))
