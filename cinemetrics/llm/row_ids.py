"""An id of its own for every different row of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.plans.common import write_table


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The different rows of ``docs`` with all their columns and a unique ``row_id``.

    Rows with the same ``doc_id`` and text, as from a file loaded twice, are one
    row. ``row_id`` is the ``doc_id``; where other texts have that id too, all but
    one of them get a large number made from id and text.
    """
    version = F.xxhash64("text")
    repeated = write_table(docs.sparkSession, (
        docs.groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count("*").alias("n"), F.min(version).alias("repeated_text"))
        .filter("n > 1 OR repeated_id IS NULL").drop("n")), "repeated_ids")
    if repeated.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    same_id = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    large = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    own = F.when(F.col("doc_id").isNotNull() & (version == F.col("repeated_text")), F.col("doc_id")).otherwise(large)
    others = docs.join(repeated, same_id, "left_anti").withColumn("row_id", F.col("doc_id"))
    return others.unionByName(docs.join(repeated, same_id).withColumn("row_id", own).drop("repeated_id", "repeated_text")
                              .dropDuplicates(["row_id"]))
