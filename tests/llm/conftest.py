"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

from caseload.llm.tokens import default_tokenizer_file

SCHEMA = "doc_id long, text string, source string, row long, label string"


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table from (doc_id, text) pairs or (doc_id, text, source) triples. It
    also has columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "a", 7, "x") for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Makes repeatable invented prose of a number of words, in lines of twelve."""

    def make(seed, n_words):
        draw = random.Random(seed)
        words = ["".join(draw.choices("abdefghiklmnoprstuvw", k=draw.randint(2, 8))) for _ in range(n_words)]
        return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Nulls, empty and blank texts, repeated rows, a very long word and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n "),
        (4, prose(4, 90)),
        (4, prose(4, 90)),
        (5, "x" * 50_000),
        (6, prose(6, 30_000)),
        (None, "no id\r\n\n  here 🙂 東京 'tis"),
    ]
