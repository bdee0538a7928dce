"""The places of turns in their conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.operators.numbering import numbered


def counted(rows: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """``rows`` with their place from 1 in their conversation, and ``n_rows``, the number of its rows.

    All rows are sorted together, so that many tasks share a long conversation.
    """
    placed = numbered(rows, "conv_id", *order)
    sizes = placed.groupBy("conv_id").agg(F.min("row_no").alias("first"), F.count("*").alias("n_rows"))
    return placed.join(sizes, "conv_id").withColumn(name, F.expr("row_no - first + 1")).drop("row_no", "first")


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, n_rows, position``: the turns of each conversation, counted from 1.

    They follow each other by ``turn``, nulls first, and equal ones by role and
    text. A null role or text is empty; rows without a conv_id are left out.
    """
    kept = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return counted(kept, "turn", "role", "text")
