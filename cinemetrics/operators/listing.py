"""Result shaping for the service's pages: previews, numbering and JSON rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import json_title
from cinemetrics.operators.numbering import numbered


def preview_rows(history: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in title order, values untruncated (a distributed top-k)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return history.orderBy(F.asc("title")).limit(n)


def numbered_listing(titles: DataFrame) -> DataFrame:
    """Number a title list from 1 in code-point order of title.

    Ranges of titles are sorted and numbered by separate tasks, so a search
    that matches most of the catalogue spreads like any other.
    """
    return numbered(titles.select("title"), "title").select("row_no", "title").orderBy("row_no")


def json_rows(titles: DataFrame) -> DataFrame:
    """Each title as the compact JSON object text the service returns."""
    return titles.select(json_title("title").alias("json_row"))


def listing_page(titles: DataFrame) -> DataFrame:
    """Numbered titles with their JSON rows, as a listing page shows them."""
    return numbered_listing(titles).select("row_no", "title", json_title("title").alias("json_row"))
