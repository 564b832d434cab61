"""Small document tables that the tests of the corpus operators build."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, size long, label string, bits long, key string"

# Invented words, so that the texts say nothing.
SYLLABLES = ("ka", "lo", "mi", "ren", "tas", "vu", "zel", "por", "ina", "esh")


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose with sentences and lines."""
    out = []
    for i in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
        out.append(word + (".\n" if i % 23 == 22 else "." if i % 11 == 10 else ""))
    return " ".join(out)


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, la, s, 5, "x", 7, "k") for i, t, la, s in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated, equal-but-for-case, near-equal and very long texts."""
    rng = random.Random(4)
    base = prose(rng, 300)
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, "  \n\t ", "en", "a"), (4, base, "en", "a"),
        (5, base.upper(), "en", None), (6, base + " kalo", "en", "b"), (7, base, "de", "a"), (7, base, "de", "a"),
        (8, prose(rng, 60_000), "en", "a"), (9, "Ünï ça 漢字 😀", "fr", "b"), (10, "kalo", "en", "b"), (11, "KALO", "en", "b"),
        *((i, prose(rng, 40), "en", "a") for i in range(20, 40)),
    ]
    return table(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
