"""Made-up documents with odd rows: null, empty, blank, repeated and long texts."""

from __future__ import annotations

import os
import random

WORDS = "the river moves stone by stone and nobody asks why it came here before winter".split()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(count: int = 60, seed: int = 3) -> list[str | None]:
    pick = random.Random(seed)
    plain = [" ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(pick.randint(1, 120))) for _ in range(count)]
    odd = [None, "", "   ", "\n\t \n", "é中 \x1f 　x", "a" * 5000, "word " * 6000, "<|endoftext|> don't", plain[0], plain[0]]
    return plain + odd


def documents(spark, rows: list[str | None] | None = None):
    """doc_id, text and columns whose names an operator might use itself."""
    rows = texts() if rows is None else rows
    data = [(i, text, "x", i, i * 0.5) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, print string, score int, length double")
