"""Documents made up for the tests, with the odd rows that every corpus job must take."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \t\r\n", "one", "Ünï çødé\x0bwords\x0cand\x85more", "A" * 5000, "same text here", "SAME text here"]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, print string, row int, host string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, prose, exact and near copies, and a passage that several documents share."""
    rng = random.Random(5)
    prose = [words(rng, rng.randint(20, 300)) for _ in range(40)]
    passage = words(rng, 80)
    shared = [f"{words(rng, 30)}\n{passage}\n{words(rng, 25)}" for _ in range(6)]
    near = [f"{prose[0]} {w}" for w in ("x", "y", "z")]
    return ODD_TEXTS + prose + shared + near + [prose[1]] * 5 + [prose[2].upper()]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row per text, then a repeated row, a repeated id and a row without id; names clash with inner ones."""
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "p", 1, "h") for i, t in enumerate(texts)]
    rows += [rows[20], (21, "another text under a known id", None, None, None, None, None, None),
             (None, texts[22], None, "s1", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
