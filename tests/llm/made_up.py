"""Made-up texts for the tests: invented words, and rows with nulls, repeats and odd names."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns of the input that are called like those that operators work with or return.
EXTRAS = (
    "id", "row", "node", "key", "score", "spans", "items", "n_hit", "state", "part", "shard",
    "slot", "removed_lines", "licence", "found", "first", "cut", "text_hash", "start", "class_id",
)


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioustnrl", k=draw.randint(2, 9))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids, and ties."""
    passage = "\n".join(sentence(n, 30) for n in range(3))
    texts = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, None),
        (4, ""),
        (5, " \n\t\n"),
        (6, sentence(60, 40_000)),
        (7, "x" * 200_000),
        (8, "é漢字 😀 \x00 word"),
        (8, sentence(80, 90)),
        (None, sentence(90, 80)),
        (None, sentence(91, 80)),
        (None, None),
    ]
    rows = [(id, text, "en", "made-up", None if text is None else len(text)) for id, text in texts]
    return [*rows, (9, sentence(92, 12), None, None, None)]


def odd_documents(spark, empty: bool = False):
    """``odd_rows`` with further columns whose names clash."""
    rows = [] if empty else [row + ("extra",) * len(EXTRAS) for row in odd_rows()]
    return spark.createDataFrame(rows, DOCUMENTS + "".join(f", {name} string" for name in EXTRAS))
