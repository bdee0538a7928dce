"""Numbers for the rows of a table in a global order, without sorting in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.storage import new_run_dir


def numbered(rows: DataFrame, *order: str, name: str = "row_no") -> DataFrame:
    """``rows`` with ``name``, their place from 1 in the order of the given columns.

    Tasks sort and count ranges of rows; the driver adds up one count per task.
    The ranges are written once, so that counts and rows agree after a retry.
    """
    spark = rows.sparkSession
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()))
    path = new_run_dir(spark, "numbered")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    # The upper bits of a place are the task's number, the lower 33 count its rows.
    task = F.shiftright("place", 33)
    counts = sorted(placed.groupBy(task.alias("task")).count().collect())
    before = accumulate([n for _, n in counts], initial=1)
    first = F.create_map(*(F.lit(v) for (t, _), b in zip(counts, before) for v in (t, b)))
    in_task = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    number = (first[task] + in_task if counts else F.lit(0)).cast("long")
    return placed.withColumn(name, number).drop("place")
