"""Column expressions shared by the queries; all built from Spark's own functions."""

from cinemetrics.functions.text import (
    bracket_year_match,
    genre_contains,
    genre_tokens,
    json_title,
    release_year,
    unix_day,
)
