"""Small documents, made up for the tests, that cover what texts can hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, words string, found string, key string, score string, kept string")


def prose(seed: int, words: int) -> str:
    """Invented prose over a small vocabulary, with lines of eight words."""
    chance = random.Random(seed)
    vocabulary = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("na", "te", "so") for c in ("", "l", "n", "r")]
    chosen = [chance.choice(vocabulary) for _ in range(words)]
    return "\n".join(" ".join(chosen[i:i + 8]) for i in range(0, words, 8))


TEXTS = [
    None, "", "   \n\t ", "one", "One TWO", prose(1, 30), prose(1, 30), prose(1, 30) + " more", prose(2, 400),
    "a b c d e " * 6, "line\nline\nLine\n\nline ", "### $$$ & <b> | %", "é 漢字 😀 ▁ ſ K İ x", "x" * 5000,
    prose(3, 20_000), "\u00a0non\u00a0breaking\u2003spaces\x00nul", prose(4, 60), prose(5, 60),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every text once, one row twice, a null and a repeated key, and columns with inconvenient names."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"site{i % 2}", len(t or ""),
             *["taken"] * 6) for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, TEXTS[8], None, None, None, *[None] * 6), (7, "another text of key seven", *rows[7][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
