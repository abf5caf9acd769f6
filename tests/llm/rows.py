"""Small made-up document and page tables for the corpus tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "do", "fi", "gu", "ke", "lo") for b in ("ra", "ti", "mo", "se", "nu", "wa", "pe")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark):
    """Copies, near copies, nulls, an empty and a very long text, repeated rows, and columns with common names."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        (0, " ".join(base), "en", "a"),
        (1, " ".join(base), "en", "a"),
        (2, " ".join(near), "en", None),
        (3, None, None, "b"),
        (4, "", "en", "b"),
        (5, " \n\t ", "en", "b"),
        (6, "Two words", "en", "b"),
        (7, "two words", "en", "c"),
        (8, " ".join(prose(2, 60_000)), "en", "c"),
        (9, "é" * 50 + " " + " ".join(prose(3, 80)), "fr", "c"),
        (9, "é" * 50 + " " + " ".join(prose(3, 80)), "fr", "c"),
        (None, " ".join(prose(4, 70)), "en", "a"),
    ]
    rows = [(*t, *range(6)) for t in texts]
    clashing = "component long, copies long, row long, word long, n long, band long"
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {clashing}")
