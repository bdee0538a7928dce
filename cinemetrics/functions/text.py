"""Text expressions over titles and genre lists.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles end in a bracketed four-digit year, or a bracketed range of two
# four-digit years whose first year counts, as in "(1995)" or "(1995-1998)".
RELEASE_YEAR_PATTERN = r"\((\d{4})(?:-\d{4})?\)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracket_year_match(year: str | Column, title="title") -> Column:
    """True when the title contains "(" followed by the year text, literally.

    There is deliberately no closing bracket: "19" matches every 19xx year and
    "2000" also matches "(2000 Miles)".
    """
    needle = F.concat(F.lit("("), year if isinstance(year, Column) else F.lit(year))
    return _col(title).contains(needle)


def genre_contains(text: str | Column, genres="genres") -> Column:
    """Literal, case-sensitive substring test on the pipe-delimited genre list.

    A null genre list never matches (the result is null, which filters out);
    an empty text matches every non-null list.
    """
    return _col(genres).contains(text if isinstance(text, Column) else F.lit(text))


def genre_tokens(genres="genres") -> Column:
    """Distinct genre tokens of a movie: the list split on the pipe, kept exactly
    as written, with empty tokens dropped. Null lists give null (no tokens)."""
    parts = F.split(_col(genres), r"\|", -1)
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def release_year(title="title") -> Column:
    """Release year from the bracketed year at the end of the title, trailing
    spaces ignored; null when the title does not end in one."""
    digits = F.regexp_extract(F.rtrim(_col(title)), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.cast("int"))


def json_title(title="title") -> Column:
    """Compact JSON object text ``{"title":...}``; only quote, backslash and
    control characters are escaped."""
    return F.to_json(F.struct(_col(title).alias("title")))


def unix_day(seconds="rated_at") -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).try_cast("int"))
