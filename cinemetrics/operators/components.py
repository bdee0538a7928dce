"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.storage import write_table

SALTS = 16


def with_smallest(pairs: DataFrame) -> DataFrame:
    """``node, near, smallest``: the smallest id around each node, itself included.

    The smallest ids are repeated under every salt and the pairs are spread over
    the salts, so that a node with very many neighbours is no single task's.
    """
    smallest = pairs.groupBy("node").agg(F.min("near").alias("smallest"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("near"), F.lit(SALTS)).cast("int"))
    return salted.join(smallest, ["node", "salt"]).select(
        "node", "near", F.least("node", "smallest").alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each linked node but the root, the smallest id it is connected with.

    ``links`` has ``node`` and ``near``. Rounds of two steps re-hang every node
    from smaller and smaller ids until all hang from their root. Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links = write_table(spark, links.filter("node != near").select(
        F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct(), "components")
    while True:
        # Done when no node has two parents and no parent has one itself.
        parents = links.select(F.col("near").alias("node")).distinct()
        if (links.join(parents, "node", "left_semi").isEmpty()
                and links.groupBy("node").count().filter("count > 1").isEmpty()):
            return links.withColumnRenamed("near", "root")
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = with_smallest(both).filter("near > node").select(
            F.col("near").alias("node"), F.col("smallest").alias("near")).filter("node != near").distinct()
        around = with_smallest(larger)
        smaller = around.select(F.col("near").alias("node"), F.col("smallest").alias("near")).unionByName(
            around.select("node", F.col("smallest").alias("near")))
        links = write_table(spark, smaller.filter("node != near").distinct(), "components")
