"""Rows with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import random

SCHEMA = "doc_id BIGINT, text STRING, n_words STRING, score STRING, shard STRING"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "en", "sal", "mo", "di"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty and white-space texts, a very long one, repeated rows, and columns that clash with results."""
    long = prose(1, 30_000)
    texts = [None, "", " \n\t ", "one", "Two words", long, prose(2, 120), prose(2, 120), prose(3, 80) + "\r\n  x  ",
             "ß ▁ é ü  　<s> <|endoftext|> \U0001f600\x01", "same " * 400, "***### $$$ 123", "a\n\nb \n c"]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, "no id here", None, None, None), (None, None, None, None, None)]
