"""Shared audiences and suggested titles, compared with brute force on small rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cinemetrics import schemas
from cinemetrics.operators.suggestions import close_texts, suggest_titles


def changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_texts_against_brute_force(spark):
    pick = random.Random(3)
    texts = sorted({"".join(pick.choices("ab é", k=pick.randint(0, 9))) for _ in range(300)})
    typed, known = texts[::2], texts[1::2] + texts[:20]
    got = close_texts(spark.createDataFrame([(t,) for t in typed], "typed string"),
                      spark.createDataFrame([(t,) for t in set(known)], "text string")).collect()
    expected = {(a, b, changes(a, b)) for a in typed for b in known if changes(a, b) <= 2}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_suggested_titles(spark):
    movies = spark.createDataFrame([(i, t, None) for i, t in enumerate(
        ["Heat (1995)", "HEAT (1995) ", "Heat (1995)", "Heap (1995)", "Stone Harbour (2003)"])], schemas.MOVIES)
    typed = ["heat (1995)", "Heat (1995)", "Stne Harbor (2003)", "Unknown", None, "heat (1995)"]
    lookups = spark.createDataFrame([(i, "movie_by_title", t) for i, t in enumerate(typed)],
                                    "lookup_id long, route string, title string")
    got = sorted((r.lookup_id, r.suggested_title, r.distance) for r in suggest_titles(lookups, movies).collect())
    assert got == [(0, "HEAT (1995) ", 0), (0, "Heat (1995)", 0), (2, "Stone Harbour (2003)", 2),
                   (5, "HEAT (1995) ", 0), (5, "Heat (1995)", 0)]
