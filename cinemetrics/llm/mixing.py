"""Mixing a corpus to target shares of source, language and topic.

Iterative proportional fitting works on the table of (source, language, topic)
cells, which has a row per combination that occurs and not per document. Each
sweep scales the wanted tokens of all cells to the target share of each source,
then of each language, then of each topic. A cell never wants more tokens than
it has. Documents are then drawn with the probability wanted / available of
their cell, by a hash of their id, so that a rerun draws the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.plans.common import write_table

MARGINS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic: the first of these marks that a text has."""
    return (F.when(text.rlike(r"(?i)\blicen[sc]e"), "licensed")
            .when(text.rlike(r"\d"), "figures")
            .when(text.contains("|"), "tables")
            .otherwise("prose"))


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the margins and the tokens, counted as words; an empty text counts as one. ``row`` has all columns."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", topic_of(text).alias("topic"),
                       F.size(F.split(text, r"\s+")).cast("long").alias("tokens"))


def fit_cells(cells: DataFrame, keep: float, temperature: float, sweeps: int) -> DataFrame:
    """``source, lang, topic, tokens, wanted`` from cells with their ``tokens``.

    The target share of a value is its present share to the power of
    ``temperature``, scaled to a sum of one: 1 keeps the mix and 0 makes all
    values equal. ``keep`` is the part of all tokens to draw.
    """
    cells = cells.coalesce(1)
    for m in MARGINS:
        cells = (cells
                 .withColumn("pull", F.expr(f"power(sum(tokens) OVER (PARTITION BY {m}), {temperature})"))
                 .withColumn("pulls", F.expr(f"pull / count(*) OVER (PARTITION BY {m})"))
                 .withColumn(f"{m}_goal", F.expr(f"{keep} * sum(tokens) OVER () * pull / sum(pulls) OVER ()")))
    cells = cells.withColumn("wanted", F.col("tokens") * F.lit(float(keep)))
    for _ in range(sweeps):
        for m in MARGINS:
            cells = cells.withColumn("wanted", F.expr(
                f"least(tokens, wanted * {m}_goal / sum(wanted) OVER (PARTITION BY {m}))"))
    return cells.select(*MARGINS, "tokens", "wanted")


def with_draws(docs: DataFrame, keep: float = 0.8, temperature: float = 0.8, sweeps: int = 8) -> DataFrame:
    """The rows of :func:`described` with ``probability`` and ``drawn``."""
    rows = described(docs)
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    fitted = write_table(docs.sparkSession, fit_cells(cells, keep, temperature, sweeps), "mixing_cells").select(
        *(F.col(m).alias(f"cell_{m}") for m in MARGINS), (F.col("wanted") / F.col("tokens")).alias("probability"))
    same_cell = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), "doc_id"), 11) / F.lit(float(1 << 53))
    return rows.join(fitted, same_cell).withColumn("drawn", draw < F.col("probability"))


def mix_to_targets(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``, with its probability and whether it is drawn.

    Reads ``doc_id, text, source, lang``; other columns are ignored. Returns
    ``doc_id, source, lang, topic, tokens, probability, drawn``. Null sources
    and languages are values of their own, a null text counts as empty, and
    rows that share an id share their draw. An empty table gives an empty result.
    ``keep``, ``temperature`` and ``sweeps`` are those of :func:`fit_cells`.
    """
    return with_draws(docs, **options).select("doc_id", *MARGINS, "tokens", "probability", "drawn")


def draw_mixture(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns. Options as for :func:`mix_to_targets`."""
    return with_draws(docs, **options).filter("drawn").select("row.*")
