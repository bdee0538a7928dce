"""Small tables that the corpus tests build. All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, rank string, words string"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilnorst", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, ties, nulls, blanks, a long text, a repeated row and clashing column names."""
    plain = sentence(1)
    texts = [plain, plain, " " + plain + "\n", plain.replace(" ", "  ", 1), plain + " and one more word",
             sentence(2), None, "", " \t\n", "one", "!!! ???", "x" * 200_000, sentence(3, 30_000),
             "Released under the MIT License.", "mail a.b@example.com or +1 (017) 555-7713, later (017) 555-7713"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([(*row, 1, "r", "w") for row in [*rows, rows[5]]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
