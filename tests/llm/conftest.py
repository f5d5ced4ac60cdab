"""Small document tables; every text in them is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, Kept string"


def sentence(seed: int, n: int, words: str = "the river runs over old stones while birds call from far trees and wind moves grass") -> str:
    draw = random.Random(seed)
    pool = words.split()
    return " ".join(draw.choice(pool) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, ties, a repeated row, a very long text, near and partial copies."""
    base, passage = sentence(1, 120), sentence(2, 70)
    words = base.split()
    rows = [
        (5, base, "en", "a", "x"), (3, base.upper(), "en", "a", None), (9, " ".join([*words[:60], "changed", *words[61:]]), "en", "b", "x"),
        (11, sentence(3, 40) + "\n" + passage + " tail", None, None, "x"), (2, passage + "\t" + sentence(4, 30), "en", "b", "x"),
        (20, None, None, None, None), (21, "", "en", "a", "x"), (22, " \n\t ", "fr", "c", "x"), (None, passage, "en", "c", "x"),
        (30, "one two", "en", "c", "x"), (31, "One  TWO", "en", "c", "x"), (40, "###!! 123 $$$", "en", "a", "x"),
        (50, sentence(5, 60000), "en", "b", "x"), (60, "a" * 3000 + " <|endoftext|> é👩‍👧", "fr", "a", "x"), (60, "a" * 3000 + " <|endoftext|> é👩‍👧", "fr", "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
