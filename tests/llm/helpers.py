"""Small tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, fingerprint string, score double, row long, slot int, path string"


def documents(spark, rows):
    """A documents table with extra columns whose names clash with those the operators use."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else None, None, "x", "y", 9.0, 7, 3, None) for r in rows]
    return spark.createDataFrame(full, DOCS)


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(words))
