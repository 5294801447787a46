"""Small document tables the tests build, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n_words long, rep long"

# Texts made up for the tests: NULL, empty, blank-only, repeated and very long ones.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = prose(120, 1)
    return [None, "", " \n\t ", "one", "two words", base, base, base.replace("alpha", "ALPHA"),
            base + " more", prose(120, 2), "é日本 🙂\n\nx  y ", prose(30_000, 3), "a\nb\na\na\n\n"]


def documents(spark, texts=None):
    """One row per text, a fully repeated row, and columns whose names operators use."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", 7, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
