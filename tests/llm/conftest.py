"""Small documents, with odd rows, for the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def odd_documents(spark):
    """Null, empty and blank texts, a repeated row and a very long text, with extra columns of clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two three"), (4, "one two three"), (5, "word " * 30_000),
            (6, "Ünïcode 😀 text, with signs!")]
    return spark.createDataFrame(
        [(i, t, "x", 1, "y") for i, t in rows], "doc_id long, text string, digest string, n long, keys string")


@pytest.fixture()
def prose():
    """A function giving invented sentences from a seed."""
    def make(seed: int, words: int) -> str:
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice(["ba", "lo", "ri", "tu", "ne"]) for _ in range(rnd.randrange(1, 5))) for _ in range(words))
    return make
