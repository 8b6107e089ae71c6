"""Small document tables, made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids, tabs and other alphabets."""
    return [
        (1, sentence(1, 120), "en", "a"),
        (1, sentence(1, 120), "en", "a"),
        (2, sentence(1, 119) + " other", "en", "b"),
        (3, None, None, None),
        (None, sentence(3, 60), "en", None),
        (4, "", "en", "a"),
        (5, " \t\n\r\x0b\x0c ", "en", "a"),
        (6, "one", "en", "c"),
        (6, "été où là  naïve\n\nfin ", "fr", "c"),
        (7, sentence(7, 20_000), "en", "a"),
        (8, "word " * 200, "en", "b"),
        (9, "12345 !!! 😀", None, "b"),
    ]


@pytest.fixture()
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
